"""Every corpus operator and pipeline stage on empty tables, null columns, repeated rows and clashing names.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from unistats.llm import order_minhash, queries

# Columns that no operator asks for, named as some of them name their own.
CLASHING = ["row", "row_no", "size", "tie", "copies", "copy", "fingerprint", "cell", "block", "digest", "payload", "host", "path"]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [(1, "one two three four five", "en", "a", 23), (1, "one two three four five", "en", "a", 23), (2, None, None, None, None)]
        + [(3, "", "en", "b", 0), (None, "x " * 30_000, "en", "a", 60_000), (None, None, None, None, None), (5, "mail a@b.org", "en", "c", 12)],
    ),
    "labels": ("doc_id long, quality int, toxic int", [(1, 1, 0), (2, None, None), (None, 0, 1), (5, 0, 1), (5, 0, 1)]),
    "pages": ("page_id long, url string, html string", [(1, None, None), (1, None, None), (None, "http://a/", "<p>x"), (2, "u", "")]),
    "embeddings": ("vec_id long, embedding array<float>", [(0, [0.5, 1.0]), (0, [0.5, 1.0]), (1, None), (None, [1.0, 1.0]), (2, []), (100, [1.0, None]), (3, [0.5, -1.0])]),
}
QUERIES = {
    "pages": [queries.archived_pages, queries.page_texts],
    "embeddings": [queries.nearest_vectors],
    "documents": [
        queries.encoded_documents, queries.token_file_index, queries.toxicity_scores, queries.personal_data_spans,
        queries.source_mix, queries.document_fingerprints, queries.near_duplicates,
    ],
}
CASES = [(table, query) for table, found in QUERIES.items() for query in found]


def write_tables(spark, folder, rows):
    for name, (schema, given) in TABLES.items():
        table = spark.createDataFrame(given if rows else [], schema)
        table.select("*", *(F.lit("own").alias(c) for c in CLASHING)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(autouse=True)
def tokenizers():
    if not os.path.isdir(os.environ.get("TOKENIZER_DIR", "")):
        pytest.skip("TOKENIZER_DIR does not name a folder with tokenizer files")


def test_every_row_of_odd_tables_has_a_result(spark, scratch):
    tables = write_tables(spark, f"{scratch}/odd", rows=True)
    for table, query in CASES:
        if table != "embeddings":
            assert len(query(spark, tables).collect()) == len(TABLES[table][1]), query.__name__
    best = [(r.query_id, r.rank, r.vec_id, r.score) for r in queries.nearest_vectors(spark, tables).collect()]
    assert best == [(0, 1, 3, 512 * 512 - 1024 * 1024)] * 2


def test_empty_tables_have_empty_results(spark, scratch):
    tables = write_tables(spark, f"{scratch}/none", rows=False)
    for _, query in CASES:
        assert query(spark, tables).collect() == [], query.__name__
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_pipeline_stages_keep_columns_and_clean_documents(spark, scratch):
    tables = write_tables(spark, f"{scratch}/odd", rows=True)
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id IS NULL OR doc_id <> 5")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0, name
    # The two equal documents and the three without words leave one each.
    assert corpus_pipeline.drop_near_duplicates(spark, docs, tables).count() == 3


@pytest.mark.parametrize("most", [1024, 2])
def test_cells_stay_small_where_numbers_lie_in_clumps(spark, monkeypatch, most):
    monkeypatch.setattr(order_minhash, "MOST_QUANTILES", most)
    ids = spark.range(20_000).select(F.when(F.col("id") < 10, F.col("id") - (1 << 50)).when(F.col("id") > 19_990, F.col("id") + (1 << 50)).otherwise(F.col("id")).alias("doc_id"))
    docs = ids.withColumn("text", F.col("doc_id").cast("string"))
    rows, order = order_minhash.in_cells(docs)
    counts = [r["count"] for r in rows.groupBy("cell").count().collect()]
    assert max(counts) < 2 * order_minhash.CELL_ROWS
    following = rows.withColumn("next", F.lead("text").over(order)).where("NOT guest").collect()
    ordered = sorted((r.doc_id for r in following), reverse=True)
    assert {r.doc_id: r.next for r in following} == {a: str(b) for a, b in zip(ordered, [*ordered[1:], ordered[0]], strict=True)}
