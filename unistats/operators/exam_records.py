"""Ingest of raw exam record lines.

A line is ``student TAB subject,term,grade;subject,term,grade;...``. The
student is the text before the first tab (the whole line if there is none),
the exam list the text between the first and second tab; later tab fields are
ignored. The list splits on ``;`` and each entry on ``,``, dropping trailing
empty pieces. Fields one to three are subject, term and grade text; later
fields are ignored.

A line is bad when it is only tabs, or when an entry has fewer than three
fields (an empty entry counts) or a grade text that is not an optional sign
and ASCII digits within 32-bit range. Bad lines never fail a job: they go to a
quarantine with the first reason found, in line order.

Parsing is one narrow projection per line (no shuffle); the good records, the
quarantine and the per-file summary all come from the same parsed frame. The
parsed columns leave the parse through a one-row outer generator: filters on
them (``reason IS NULL``, or the non-empty check Catalyst infers for an
explode) then stay above the parse instead of being pushed below it with the
parse expressions substituted in, which would evaluate the parse again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unistats.functions.records import grade_value
from unistats.functions.text import (
    drop_trailing_cr,
    field_after_first,
    field_before_first,
    is_int32_text,
    split_dropping_trailing_empty,
)

ONLY_TABS = "only_tabs"
SHORT_ENTRY = "short_entry"
BAD_GRADE = "bad_grade"

LOAD_COLUMNS = ["line_id", "source_file", "line_no", "line", "loaded_at"]


def parse_exam_lines(lines: DataFrame) -> DataFrame:
    """Parse every line, keeping the load columns.

    Adds ``student``, ``n_entries``, ``reason`` (NULL on good lines) and
    ``exams`` (NULL on bad lines), an array of
    ``struct<subject, term, grade INT, grade_text>`` in line order.
    """
    body = drop_trailing_cr(F.col("line"))
    exam_list = F.coalesce(field_after_first(body, "\t"), F.lit(""))
    entries = split_dropping_trailing_empty(exam_list, ";")
    staged = lines.select(
        *LOAD_COLUMNS,
        field_before_first(body, "\t").alias("student"),
        body.rlike("^\t+\\z").alias("_only_tabs"),
        F.transform(entries, lambda e: split_dropping_trailing_empty(e, ",")).alias("_fields"),
    )
    problems = F.transform(
        "_fields",
        lambda f: F.when(F.size(f) < 3, F.lit(SHORT_ENTRY)).when(
            ~is_int32_text(F.get(f, 2)), F.lit(BAD_GRADE)
        ),
    )
    reason = F.when(F.col("_only_tabs"), F.lit(ONLY_TABS)).otherwise(
        F.get(F.filter(problems, lambda r: r.isNotNull()), 0)
    )
    exams = F.transform(
        "_fields",
        lambda f: F.struct(
            F.get(f, 0).alias("subject"),
            F.get(f, 1).alias("term"),
            grade_value(F.get(f, 2)).alias("grade"),
            F.get(f, 2).alias("grade_text"),
        ),
    )
    with_reason = staged.select(
        *LOAD_COLUMNS,
        "student",
        "_fields",
        F.size("_fields").alias("n_entries"),
        reason.alias("reason"),
    )
    parsed = F.struct(
        F.col("n_entries"),
        F.col("reason"),
        F.when(F.col("reason").isNull(), exams).alias("exams"),
    )
    return with_reason.select(*LOAD_COLUMNS, "student", F.inline_outer(F.array(parsed)))


def ingest_exam_records(lines: DataFrame) -> DataFrame:
    """Good lines as typed nested records: line_id, student, exams.

    Repeated lines and repeated students are kept; a line without a tab or
    with an empty list has ``exams = []``.
    """
    return good_exam_records(parse_exam_lines(lines))


def good_exam_records(parsed: DataFrame) -> DataFrame:
    """The good records of an already parsed frame."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "student", "exams")


def exam_line_quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines with the first reason: line_id, source_file, line_no, line, reason."""
    return quarantined_exam_lines(parse_exam_lines(lines))


def quarantined_exam_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines of an already parsed frame."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "line", "reason"
    )


def render_exam_lines(records: DataFrame) -> DataFrame:
    """Record lines again from nested records: line_id, line.

    Each exam renders as ``subject,term,grade_text`` (extra fields are gone),
    exams join with ``;`` after one tab. An empty owner without exams renders
    as an empty line, since a lone tab would read back as a bad line. Parsing
    the output gives the same records, so cleaned records can be delivered
    again as text.
    """
    entries = F.array_join(
        F.transform("exams", lambda e: F.concat_ws(",", e["subject"], e["term"], e["grade_text"])), ";"
    )
    line = F.when((F.col("student") == "") & (F.size("exams") == 0), F.lit("")).otherwise(
        F.concat(F.col("student"), F.lit("\t"), entries)
    )
    return records.select("line_id", line.alias("line"))


def unnest_exams(records: DataFrame, *carried: str) -> DataFrame:
    """One row per exam sitting of nested records.

    Columns: line_id, position (1-based place in its line), student, subject,
    term, grade, grade_text, and the ``carried`` ones of the records. Lines with
    ``exams = []`` give no rows.
    """
    exploded = records.select(
        "line_id", "student", *carried, F.posexplode_outer("exams").alias("_pos", "_exam")
    )
    return exploded.where(F.col("_pos").isNotNull()).select(
        "line_id",
        (F.col("_pos") + 1).alias("position"),
        "student",
        "_exam.subject",
        "_exam.term",
        "_exam.grade",
        "_exam.grade_text",
        *carried,
    )


def exam_sittings(lines: DataFrame) -> DataFrame:
    """The sittings fact table of raw exam lines (good lines only)."""
    return unnest_exams(ingest_exam_records(lines))


def exam_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per source file: lines, good, bad, empty records, sittings, load window.

    One shuffle on ``source_file`` after a map-side partial aggregate, so a
    file holding most lines costs no more than the others.
    """
    parsed = parse_exam_lines(lines)
    good = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.count_if(~good).alias("n_bad"),
        F.count_if(good & (F.col("n_entries") == 0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(good, F.col("n_entries").cast("bigint"))), F.lit(0))
        .cast("bigint")
        .alias("n_sittings"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text (one trailing CR ignored).

    Keeps the copy with the smallest line_id (its line_id, source_file,
    line_no and line as stored) and counts the copies. ``min`` over a struct
    led by line_id is a partial aggregate, so a text repeated in a large share
    of all lines is combined map-side before the shuffle.
    """
    first = F.min(F.struct("line_id", "source_file", "line_no", "line"))
    return (
        lines.groupBy(drop_trailing_cr(F.col("line")).alias("_text"))
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
        .select("_first.line_id", "_first.source_file", "_first.line_no", "_first.line", "n_copies")
    )


def merged_student_records(lines: DataFrame) -> DataFrame:
    """One record per student over their distinct good lines.

    Lines with equal text (one trailing CR ignored) count once, via the copy
    with the smallest line_id. Columns: student, n_lines, n_sittings, exams
    ordered by line_id then position. The per-line exam arrays are collected
    (not single sittings) and sorted by line_id, then flattened.
    """
    kept = dedup_lines(lines).select(*LOAD_COLUMNS[:4], F.lit(None).cast("timestamp").alias("loaded_at"))
    records = ingest_exam_records(kept)
    merged = records.groupBy("student").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("exams")).cast("bigint").alias("n_sittings"),
        F.array_sort(F.collect_list(F.struct("line_id", "exams"))).alias("_lines"),
    )
    return merged.select(
        "student",
        "n_lines",
        "n_sittings",
        F.flatten(F.transform("_lines", lambda r: r["exams"])).alias("exams"),
    )


# DuckDB SQL over a view named ``exam_lines``, stating the same parsing rules
# independently; the test suite compares the operators above with it.
EXAM_LINES_PARSED_SQL = r"""
WITH bodies AS (
  SELECT line_id, source_file, line_no, line, loaded_at,
         regexp_replace(line, '\r$', '') AS body
  FROM exam_lines
), halves AS (
  SELECT *,
         split_part(body, chr(9), 1) AS student,
         regexp_full_match(body, '\t+') AS only_tabs,
         CASE WHEN strpos(body, chr(9)) > 0 THEN split_part(body, chr(9), 2) ELSE '' END AS exam_list
  FROM bodies
), split_entries AS (
  SELECT *,
         list_transform(
           CASE WHEN regexp_replace(exam_list, ';+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(exam_list, ';+$', ''), ';') END,
           lambda e: CASE WHEN regexp_replace(e, ',+$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(e, ',+$', ''), ',') END) AS fields
  FROM halves
)
SELECT line_id, source_file, line_no, line, loaded_at, student, fields,
       CAST(len(fields) AS INTEGER) AS n_entries,
       CASE WHEN only_tabs THEN 'only_tabs'
            ELSE list_filter(
                   list_transform(fields, lambda f:
                     CASE WHEN len(f) < 3 THEN 'short_entry'
                          WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+')
                               OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'bad_grade' END),
                   lambda r: r IS NOT NULL)[1]
       END AS reason
FROM split_entries
"""

EXAM_SITTINGS_SQL = f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL}),
exploded AS (
  SELECT line_id, student, unnest(fields) AS f, unnest(range(1, len(fields) + 1)) AS i
  FROM parsed WHERE reason IS NULL
)
SELECT line_id, CAST(i AS INTEGER) AS position, student,
       f[1] AS subject, f[2] AS term, CAST(f[3] AS INTEGER) AS grade, f[3] AS grade_text
FROM exploded
"""

EXAM_LINE_QUARANTINE_SQL = f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL})
SELECT line_id, source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

EXAM_INGEST_SUMMARY_SQL = f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL})
SELECT source_file,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_good,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE reason IS NULL AND n_entries = 0) AS BIGINT) AS n_empty,
       CAST(coalesce(sum(n_entries) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS n_sittings,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM parsed GROUP BY source_file
"""

DEDUP_EXAM_LINES_SQL = r"""
SELECT arg_min(line_id, line_id) AS line_id,
       arg_min(source_file, line_id) AS source_file,
       arg_min(line_no, line_id) AS line_no,
       arg_min(line, line_id) AS line,
       CAST(count(*) AS BIGINT) AS n_copies
FROM exam_lines
GROUP BY regexp_replace(line, '\r$', '')
"""

INGEST_EXAM_RECORDS_SQL = f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL})
SELECT line_id, student,
       list_transform(fields, lambda f: {{'subject': f[1], 'term': f[2],
                                          'grade': CAST(f[3] AS INTEGER), 'grade_text': f[3]}}) AS exams
FROM parsed WHERE reason IS NULL
"""

MERGED_STUDENT_RECORDS_SQL = f"""
WITH kept_lines AS (
  SELECT * FROM exam_lines
  WHERE line_id IN (SELECT min(line_id) FROM exam_lines GROUP BY regexp_replace(line, '\\r$', ''))
),
parsed AS ({EXAM_LINES_PARSED_SQL.replace("FROM exam_lines", "FROM kept_lines")}),
good AS (SELECT * FROM parsed WHERE reason IS NULL),
sittings AS (
  SELECT line_id, student, unnest(fields) AS f, unnest(range(1, len(fields) + 1)) AS i FROM good
)
SELECT g.student, CAST(count(DISTINCT g.line_id) AS BIGINT) AS n_lines,
       CAST(coalesce(max(s.n), 0) AS BIGINT) AS n_sittings,
       coalesce(max(s.exams), []) AS exams
FROM good g
LEFT JOIN (
  SELECT student, count(*) AS n,
         list({{'subject': f[1], 'term': f[2], 'grade': CAST(f[3] AS INTEGER), 'grade_text': f[3]}}
              ORDER BY line_id, i) AS exams
  FROM sittings GROUP BY student
) s ON s.student = g.student
GROUP BY g.student
"""
