"""unistats: Spark jobs over exam records, a result feed and co-authorship data.

The package turns raw, delimited text lines (exam records and publication
records) and a feed of recorded exam results into typed DataFrames, and
answers questions about grades, subjects, students and the collaboration
graph. Every operator is a lazy ``DataFrame -> DataFrame`` transformation
built from Spark SQL expressions, so Catalyst plans it and the same code runs
on a laptop or a cluster.

Layout:

* ``functions``  - column expressions (splitting, strict integer parsing).
* ``sources``    - table readers with explicit schemas, text scans, report sink.
* ``operators``  - ingest, grade, collaboration, graph, feed, sketch and
  learning operators.
* ``plans``      - end-to-end jobs that read tables from a folder, run the
  operators and return or write the result.
* ``streaming``  - Structured Streaming jobs over the result feed.
"""

__version__ = "0.1.0"
