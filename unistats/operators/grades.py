"""Grade queries over exam sittings and exam records.

Most queries read the flat sittings table (``exam_sittings``); the term
exclusion queries read the nested records, because a student is excluded per
record line and the nested form decides that without a shuffle.

Every aggregate is a partial plus final hash aggregate, so a subject that
holds a large share of all sittings is combined map-side before the shuffle.
Means are an integer sum divided by a count, as unrounded doubles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unistats.functions.records import grade_indicator
from unistats.operators.exam_records import EXAM_LINES_PARSED_SQL, EXAM_SITTINGS_SQL
from unistats.operators.relational import (
    rank_desc,
    top_k_per_group,
    top_one,
    top_one_k,
    top_with_ties,
)
from unistats.operators.subject_sets import frequent_sets
from unistats.session import ensure_checkpoint_dir

GRADE_BUCKETS = (6, 7, 8, 9, 10)


def _mean(col: str) -> F.Column:
    return (F.sum(col) / F.count(F.lit(1))).cast("double")


def grade_stats(sittings: DataFrame) -> DataFrame:
    """Highest, lowest and mean grade per (subject, term)."""
    return sittings.groupBy("subject", "term").agg(
        F.max("grade").alias("max_grade"),
        F.min("grade").alias("min_grade"),
        _mean("grade").alias("avg_grade"),
    )


def grade_histogram(sittings: DataFrame) -> DataFrame:
    """Sittings in total and per grade 6..10 per (subject, term).

    A grade outside 6..10 counts in ``total`` only; empty buckets are 0.
    """
    buckets = [F.sum(grade_indicator(F.col("grade"), g)).cast("bigint").alias(f"g{g}") for g in GRADE_BUCKETS]
    return sittings.groupBy("subject", "term").agg(F.count(F.lit(1)).alias("total"), *buckets)


def _has_sitting(term: str, grade_text: str):
    return lambda e: (e["term"] == F.lit(term)) & (e["grade_text"] == F.lit(grade_text))


def excluded_records(records: DataFrame, term: str, grade_text: str) -> DataFrame:
    """Record lines holding a sitting with this term and grade text (exact text).

    Columns: line_id, student, n_sittings (all entries of the line).
    """
    return records.where(F.exists("exams", _has_sitting(term, grade_text))).select(
        "line_id", "student", F.size("exams").alias("n_sittings")
    )


def term_subject_counts(records: DataFrame, term: str, grade_text: str) -> DataFrame:
    """Sittings per subject in ``term`` after dropping excluded record lines.

    A line is dropped as a whole when one of its sittings has this term and
    grade text; other lines of the same student are judged on their own. Only
    the term's sittings are unnested, so the filter runs before the shuffle.
    """
    kept = records.where(~F.exists("exams", _has_sitting(term, grade_text)))
    in_term = kept.select(
        F.explode(F.filter("exams", lambda e: e["term"] == F.lit(term))).alias("_exam")
    )
    return in_term.groupBy(F.col("_exam.subject").alias("subject")).agg(
        F.count(F.lit(1)).alias("n_exams")
    )


def busiest_subject(records: DataFrame, term: str = "12", grade_text: str = "8") -> DataFrame:
    """The subject with most sittings in ``term`` after the exclusion; 0 or 1 row.

    A tie goes to the smallest subject in code-point order.
    """
    return top_one(term_subject_counts(records, term, grade_text), "n_exams", ["subject"])


def busiest_subject_with_ties(
    records: DataFrame, term: str = "12", grade_text: str = "8"
) -> DataFrame:
    """Every subject tied for most sittings in ``term`` after the exclusion."""
    return top_with_ties(term_subject_counts(records, term, grade_text), "n_exams")


def term_subject_ranking(records: DataFrame, term: str = "12", grade_text: str = "8") -> DataFrame:
    """Every subject of ``term`` with its sittings and competition rank."""
    return rank_desc(term_subject_counts(records, term, grade_text), "n_exams").select(
        "subject", "n_exams", "rank"
    )


def subject_means(sittings: DataFrame) -> DataFrame:
    """Sittings and mean grade per subject over all terms."""
    return sittings.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_sittings"), _mean("grade").alias("avg_grade")
    )


def best_average_subjects(sittings: DataFrame, min_exams: int = 3000) -> DataFrame:
    """Subjects tied for the best mean among those with at least ``min_exams`` sittings.

    The threshold applies before the best mean is found; ties are exact.
    """
    kept = subject_means(sittings).where(F.col("n_sittings") >= min_exams)
    return top_with_ties(kept, "avg_grade").select("subject", "avg_grade")


def subject_summary(sittings: DataFrame) -> DataFrame:
    """Per subject: sittings, distinct terms, highest, lowest and mean grade."""
    return sittings.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_sittings"),
        F.count_distinct("term").alias("n_terms"),
        F.max("grade").alias("max_grade"),
        F.min("grade").alias("min_grade"),
        _mean("grade").alias("avg_grade"),
    )


def term_summary(sittings: DataFrame) -> DataFrame:
    """Per term: sittings, distinct students and subjects, mean grade."""
    return sittings.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_sittings"),
        F.count_distinct("student").alias("n_students"),
        F.count_distinct("subject").alias("n_subjects"),
        _mean("grade").alias("avg_grade"),
    )


def top_subjects_per_term(sittings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` subjects with most sittings in every term; ties to the smaller subject."""
    counts = sittings.groupBy("term", "subject").agg(F.count(F.lit(1)).alias("n_sittings"))
    ranked = top_k_per_group(
        counts, ["term"], [F.col("n_sittings").desc(), F.col("subject").asc()], k
    )
    return ranked.select("term", F.col("rank").cast("int").alias("rank"), "subject", "n_sittings")


def student_averages(sittings: DataFrame) -> DataFrame:
    """Per student over all their lines: sittings, distinct subjects, mean, max, min."""
    return sittings.groupBy("student").agg(
        F.count(F.lit(1)).alias("n_sittings"),
        F.count_distinct("subject").alias("n_subjects"),
        _mean("grade").alias("avg_grade"),
        F.max("grade").alias("max_grade"),
        F.min("grade").alias("min_grade"),
    )


def top_students(sittings: DataFrame, k: int = 10, min_sittings: int = 20) -> DataFrame:
    """The ``k`` best students by mean among those with at least ``min_sittings``.

    Ties go to more sittings, then the smaller student text.
    """
    per_student = sittings.groupBy("student").agg(
        F.count(F.lit(1)).alias("n_sittings"), _mean("grade").alias("avg_grade")
    )
    ranked = top_one_k(
        per_student.where(F.col("n_sittings") >= min_sittings),
        [F.col("avg_grade").desc(), F.col("n_sittings").desc(), F.col("student").asc()],
        k,
    )
    return ranked.select("rank", "student", "avg_grade", "n_sittings")


#: Tasks among which (student, subject) pairs are dealt.
PAIR_PARTS = 512


def retake_sittings(sittings: DataFrame) -> DataFrame:
    """(student, subject) pairs sat in at least two distinct terms, with best and worst grade.

    Nearly every sitting is a group of its own, so grouping before the shuffle
    saves nothing and fills memory with all groups of a file part. Sittings are
    dealt by pair first, and a task then groups a small share of the pairs. The
    number of parts is given, because Spark would merge them into large ones.
    """
    dealt = sittings.select("student", "subject", "term", "grade").repartition(PAIR_PARTS, "student", "subject")
    per_pair = dealt.groupBy("student", "subject").agg(
        F.count_distinct("term").alias("n_terms"),
        F.count(F.lit(1)).alias("n_sittings"),
        F.max("grade").alias("best_grade"),
        F.min("grade").alias("worst_grade"),
    )
    return per_pair.where(F.col("n_terms") >= 2)


QUANTILE_PERCENTS = {"p25_grade": 25, "median_grade": 50, "p75_grade": 75, "p90_grade": 90}


def subject_grade_quantiles(sittings: DataFrame) -> DataFrame:
    """Exact 25/50/75/90% grade quantiles per subject.

    The q-quantile is the smallest grade g with at least a share q of the
    subject's sittings at or below g. Sittings are first counted per
    (subject, grade), so the running total runs over distinct grade values
    only, never over all sittings of a large subject; the share test is done in
    integers (``100 * running >= percent * n``) to stay exact.
    """
    per_grade = sittings.groupBy("subject", "grade").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("subject").orderBy("grade").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.partitionBy("subject")
    cumulative = per_grade.select(
        "subject",
        "grade",
        F.sum("_n").over(upto).alias("_running"),
        F.sum("_n").over(everything).alias("_total"),
    )
    picks = [
        F.min(F.when(F.col("_running") * 100 >= F.col("_total") * pct, F.col("grade"))).alias(name)
        for name, pct in QUANTILE_PERCENTS.items()
    ]
    return cumulative.groupBy("subject").agg(F.max("_total").alias("n_sittings"), *picks)


def out_of_range_grades(sittings: DataFrame) -> DataFrame:
    """Sittings with a grade outside 6..10 or written in a non-plain form (sign, zeros)."""
    out_of_range = (F.col("grade") < 6) | (F.col("grade") > 10)
    non_canonical = F.col("grade_text") != F.col("grade").cast("string")
    return sittings.where(out_of_range | non_canonical).select(
        "line_id",
        "position",
        "student",
        "subject",
        "term",
        "grade_text",
        "grade",
        F.when(out_of_range, F.lit("out_of_range")).otherwise(F.lit("non_canonical")).alias("issue"),
    )


def student_subjects(sittings: DataFrame) -> DataFrame:
    """Distinct (student, subject) pairs: who took what, over all lines."""
    return sittings.select("student", "subject").distinct()


def subject_pair_coenrollment(sittings: DataFrame, min_students: int = 50) -> DataFrame:
    """Students who took both subjects of a pair, for pairs with at least ``min_students``.

    Pairs come from a self join of the distinct (student, subject) table on
    student, so each student contributes pairs among their own distinct
    subjects (bounded by the subject catalogue), and the pair counts are
    combined map-side before the shuffle.
    """
    taken = student_subjects(sittings)
    a = taken.select("student", F.col("subject").alias("subject_a"))
    b = taken.select("student", F.col("subject").alias("subject_b"))
    pairs = a.join(b, on="student").where(F.col("subject_a") < F.col("subject_b"))
    counts = pairs.groupBy("subject_a", "subject_b").agg(F.count(F.lit(1)).alias("n_students"))
    return counts.where(F.col("n_students") >= min_students)


# DuckDB SQL stating the grade queries independently over a view named
# ``exam_lines``; the test suite compares the operators above with it.

_SITTINGS = f"WITH sittings AS ({EXAM_SITTINGS_SQL})"

GRADE_STATS_SQL = f"""{_SITTINGS}
SELECT subject, term, max(grade) AS max_grade, min(grade) AS min_grade,
       sum(grade) / count(*) AS avg_grade
FROM sittings GROUP BY subject, term
"""

GRADE_HISTOGRAM_SQL = f"""{_SITTINGS}
SELECT subject, term, CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(grade = 6) AS BIGINT) AS g6, CAST(count_if(grade = 7) AS BIGINT) AS g7,
       CAST(count_if(grade = 8) AS BIGINT) AS g8, CAST(count_if(grade = 9) AS BIGINT) AS g9,
       CAST(count_if(grade = 10) AS BIGINT) AS g10
FROM sittings GROUP BY subject, term
"""


def _term_counts_sql(term: str, grade_text: str) -> str:
    return f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL}),
kept AS (
  SELECT * FROM parsed
  WHERE reason IS NULL
    AND NOT list_bool_or(list_transform(fields, lambda f: f[2] = '{term}' AND f[3] = '{grade_text}'))
),
in_term AS (SELECT unnest(fields) AS f FROM kept)
SELECT f[1] AS subject, CAST(count(*) AS BIGINT) AS n_exams
FROM in_term WHERE f[2] = '{term}' GROUP BY f[1]
"""


BUSIEST_SUBJECT_IN_TERM_SQL = f"""
WITH counts AS ({_term_counts_sql('12', '8')})
SELECT subject, n_exams FROM counts ORDER BY n_exams DESC, subject LIMIT 1
"""

BUSIEST_SUBJECT_WITH_TIES_SQL = f"""
WITH counts AS ({_term_counts_sql('12', '8')})
SELECT subject, n_exams FROM counts WHERE n_exams = (SELECT max(n_exams) FROM counts)
"""

TERM_SUBJECT_RANKING_SQL = f"""
WITH counts AS ({_term_counts_sql('12', '8')})
SELECT subject, n_exams, CAST(rank() OVER (ORDER BY n_exams DESC) AS INTEGER) AS rank FROM counts
"""

EXCLUDED_STUDENTS_SQL = f"""
WITH parsed AS ({EXAM_LINES_PARSED_SQL})
SELECT line_id, student, n_entries AS n_sittings FROM parsed
WHERE reason IS NULL
  AND list_bool_or(list_transform(fields, lambda f: f[2] = '12' AND f[3] = '8'))
"""

BEST_AVERAGE_SUBJECTS_SQL = f"""{_SITTINGS},
means AS (SELECT subject, count(*) AS n, sum(grade) / count(*) AS avg_grade
          FROM sittings GROUP BY subject HAVING count(*) >= 3000)
SELECT subject, avg_grade FROM means WHERE avg_grade = (SELECT max(avg_grade) FROM means)
"""

SUBJECT_SUMMARY_SQL = f"""{_SITTINGS}
SELECT subject, CAST(count(*) AS BIGINT) AS n_sittings, CAST(count(DISTINCT term) AS BIGINT) AS n_terms,
       max(grade) AS max_grade, min(grade) AS min_grade, sum(grade) / count(*) AS avg_grade
FROM sittings GROUP BY subject
"""

TERM_SUMMARY_SQL = f"""{_SITTINGS}
SELECT term, CAST(count(*) AS BIGINT) AS n_sittings,
       CAST(count(DISTINCT student) AS BIGINT) AS n_students,
       CAST(count(DISTINCT subject) AS BIGINT) AS n_subjects,
       sum(grade) / count(*) AS avg_grade
FROM sittings GROUP BY term
"""

TOP_SUBJECTS_PER_TERM_SQL = f"""{_SITTINGS},
counts AS (SELECT term, subject, CAST(count(*) AS BIGINT) AS n_sittings FROM sittings GROUP BY term, subject),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY n_sittings DESC, subject) AS INTEGER) AS rank
           FROM counts)
SELECT term, rank, subject, n_sittings FROM ranked WHERE rank <= 3
"""

STUDENT_AVERAGES_SQL = f"""{_SITTINGS}
SELECT student, CAST(count(*) AS BIGINT) AS n_sittings, CAST(count(DISTINCT subject) AS BIGINT) AS n_subjects,
       sum(grade) / count(*) AS avg_grade, max(grade) AS max_grade, min(grade) AS min_grade
FROM sittings GROUP BY student
"""

TOP_STUDENTS_SQL = f"""{_SITTINGS},
per_student AS (SELECT student, CAST(count(*) AS BIGINT) AS n_sittings, sum(grade) / count(*) AS avg_grade
                FROM sittings GROUP BY student HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY avg_grade DESC, n_sittings DESC, student) AS INTEGER) AS rank,
       student, avg_grade, n_sittings
FROM per_student ORDER BY rank LIMIT 10
"""

RETAKE_SITTINGS_SQL = f"""{_SITTINGS}
SELECT student, subject, CAST(count(DISTINCT term) AS BIGINT) AS n_terms, CAST(count(*) AS BIGINT) AS n_sittings,
       max(grade) AS best_grade, min(grade) AS worst_grade
FROM sittings GROUP BY student, subject HAVING count(DISTINCT term) >= 2
"""

SUBJECT_GRADE_QUANTILES_SQL = f"""{_SITTINGS},
ranked AS (
  SELECT subject, grade,
         count(*) OVER (PARTITION BY subject) AS n,
         count(*) OVER (PARTITION BY subject ORDER BY grade RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below
  FROM sittings)
SELECT subject, CAST(max(n) AS BIGINT) AS n_sittings,
       min(grade) FILTER (WHERE at_or_below * 100 >= n * 25) AS p25_grade,
       min(grade) FILTER (WHERE at_or_below * 100 >= n * 50) AS median_grade,
       min(grade) FILTER (WHERE at_or_below * 100 >= n * 75) AS p75_grade,
       min(grade) FILTER (WHERE at_or_below * 100 >= n * 90) AS p90_grade
FROM ranked GROUP BY subject
"""

OUT_OF_RANGE_GRADES_SQL = f"""{_SITTINGS}
SELECT line_id, position, student, subject, term, grade_text, grade,
       CASE WHEN grade < 6 OR grade > 10 THEN 'out_of_range' ELSE 'non_canonical' END AS issue
FROM sittings WHERE grade < 6 OR grade > 10 OR grade_text <> CAST(grade AS VARCHAR)
"""

SUBJECT_PAIR_COENROLLMENT_SQL = f"""{_SITTINGS},
taken AS (SELECT DISTINCT student, subject FROM sittings)
SELECT a.subject AS subject_a, b.subject AS subject_b, CAST(count(*) AS BIGINT) AS n_students
FROM taken a JOIN taken b ON a.student = b.student AND a.subject < b.subject
GROUP BY a.subject, b.subject HAVING count(*) >= 50
"""


def student_baskets(sittings: DataFrame) -> DataFrame:
    """Per student, the set of distinct subjects over all their sittings."""
    return student_subjects(sittings).groupBy("student").agg(F.collect_list("subject").alias("subjects"))


def frequent_subject_sets(sittings: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every non-empty subject set taken by at least ``min_support`` of the students.

    Sets are counted on bitmaps of students. The count that a set needs is a
    hair low, so that rounding never drops a set that meets ``min_support``
    exactly; the exact share test follows.
    """
    ensure_checkpoint_dir(sittings.sparkSession)
    baskets = student_baskets(sittings).checkpoint()
    n_baskets = baskets.count()
    if n_baskets == 0:
        return baskets.sparkSession.createDataFrame(
            [], "subjects array<string>, size int, n_students bigint, support double"
        )
    min_count = max(1, math.ceil((min_support - 1e-9) * n_baskets))
    sets = frequent_sets(baskets, "subjects", min_count)
    support = (F.col("freq") / F.lit(float(n_baskets))).cast("double")
    return sets.select(
        F.array_sort("items").alias("subjects"),
        F.size("items").alias("size"),
        F.col("freq").alias("n_students"),
        support.alias("support"),
    ).where(F.col("support") >= min_support)
