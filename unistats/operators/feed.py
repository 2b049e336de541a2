"""Operators over the exam result feed (``exam_results``).

The feed holds one message per recorded result: ``add`` a new result, ``fix``
a correction, ``void`` an annulment. Re-sent messages are exact copies with
the same ``result_id``. A sitting is identified by (student, subject, term,
held_at).

The current state of a sitting is decided by its last good message in
(recorded_at, result_id) order: ``add`` and ``fix`` set the grade, ``void``
removes the sitting. Because that is a maximum over a total order, it is a
partial aggregate (``max`` of a struct led by the order columns): applying
the feed in any split into batches, or applying a batch twice, gives the same
table, and a hot sitting key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unistats.functions.text import is_plain_digits
from unistats.operators.exam_records import EXAM_SITTINGS_SQL

SITTING_KEY = ["student", "subject", "term", "held_at"]
ACTIONS = ("add", "fix", "void")
MICROS_PER_HOUR = 3_600_000_000


def one_copy_per_result(results: DataFrame, *columns: str) -> DataFrame:
    """One row per result_id with the given columns, or with all if none are given.

    Re-sent messages are exact copies, so ``distinct`` keeps one row per
    result_id; it plans as a hash aggregate that combines copies map-side.
    Row filters may run before it, since copies agree on every column.
    """
    return (results.select("result_id", *columns) if columns else results).distinct()


def feed_problem() -> F.Column:
    """The first reason a message cannot be applied, or NULL for a good message."""
    key_missing = F.lit(False)
    for column in SITTING_KEY:
        key_missing = key_missing | F.col(column).isNull()
    grade_ok = is_plain_digits(F.col("grade_text")) & F.col("grade_text").try_cast("int").isNotNull()
    return (
        F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), F.lit("bad_action"))
        .when(key_missing, F.lit("missing_key"))
        .when(F.col("action").isin("add", "fix") & ~grade_ok, F.lit("bad_grade"))
    )


def result_feed_quarantine(results: DataFrame) -> DataFrame:
    """Messages that cannot be applied: result_id, action, reason, recorded_at."""
    judged = one_copy_per_result(results).withColumn("reason", feed_problem())
    return judged.where(F.col("reason").isNotNull()).select("result_id", "action", "reason", "recorded_at")


def good_results(results: DataFrame) -> DataFrame:
    """Applicable messages, one copy per result_id, with the integer ``grade``."""
    judged = one_copy_per_result(results).withColumn("_reason", feed_problem())
    return judged.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        "grade", F.col("grade_text").try_cast("int")
    )


def latest_events(good: DataFrame) -> DataFrame:
    """Per sitting, its last good message in (recorded_at, result_id) order."""
    last = F.max(F.struct("recorded_at", "result_id", "action", "grade")).alias("_last")
    return good.groupBy(*SITTING_KEY).agg(last).select(*SITTING_KEY, "_last.*")


def present_sittings(latest: DataFrame) -> DataFrame:
    """The sittings whose last message did not annul them, with that message."""
    return latest.where(F.col("action") != "void").select(
        *SITTING_KEY, "grade", F.col("result_id").alias("last_result_id"), F.col("recorded_at").alias("updated_at")
    )


def current_grades(results: DataFrame) -> DataFrame:
    """Every sitting present after applying the feed, with the message that set it."""
    return present_sittings(latest_events(good_results(results)))


def current_grade_stats(current: DataFrame) -> DataFrame:
    """Sittings, highest, lowest and mean grade per (subject, term) of current sittings."""
    return current.groupBy("subject", "term").agg(
        F.count(F.lit(1)).alias("n_sittings"),
        F.max("grade").alias("max_grade"),
        F.min("grade").alias("min_grade"),
        (F.sum("grade") / F.count(F.lit(1))).cast("double").alias("avg_grade"),
    )


def subject_retake_rates(current: DataFrame) -> DataFrame:
    """Sittings and the share of retakes per subject and exam term (UTC year and term text).

    A sitting is a retake if the student has an earlier one of the same subject
    in another exam term. Among the earlier ones, the smallest or the largest exam
    term then differs from its own.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("held_at") / (24 * MICROS_PER_HOUR)).cast("int"))
    exam_term = F.struct(F.year(day).alias("year"), F.col("term"))
    earlier = Window.partitionBy("student", "subject").orderBy(F.unix_micros("held_at")).rangeBetween(Window.unboundedPreceding, -1)
    others = (F.min("exam_term").over(earlier) != F.col("exam_term")) | (F.max("exam_term").over(earlier) != F.col("exam_term"))
    judged = current.select("student", "subject", "held_at", exam_term.alias("exam_term")).withColumn("retake", others)
    return (
        judged.groupBy("subject", "exam_term")
        .agg(F.count(F.lit(1)).alias("n_sittings"), F.count_if("retake").alias("n_retakes"))
        .select("subject", "exam_term.*", "n_sittings", "n_retakes", (F.col("n_retakes") / F.col("n_sittings")).alias("retake_rate"))
    )


def with_end(good: DataFrame) -> DataFrame:
    """Good messages with ``valid_to``: when the sitting's next message was recorded, NULL for its last."""
    order = Window.partitionBy(*SITTING_KEY).orderBy("recorded_at", "result_id")
    return good.withColumn("valid_to", F.lead("recorded_at").over(order))


def grade_versions(ended: DataFrame) -> DataFrame:
    """The grades that messages with an end set, and when each was valid; annulments set none."""
    return ended.where(F.col("action") != "void").select(
        "result_id", *SITTING_KEY, "grade", F.col("recorded_at").alias("valid_from"), "valid_to"
    )


def exam_record_lines(current: DataFrame) -> DataFrame:
    """One exam record line per student: student, n_sittings, line.

    Entries are ordered by held_at, subject and term. Sittings that the format
    cannot hold are left out; :func:`unprintable_sittings` lists them.
    """
    entry = F.struct("held_at", "subject", "term", "grade")
    students = current.where(~_unprintable()).groupBy("student").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    texts = F.transform("entries", lambda e: F.concat_ws(",", e["subject"], e["term"], e["grade"]))
    return students.select(
        "student", F.size("entries").cast("bigint").alias("n_sittings"),
        F.concat("student", F.lit("\t"), F.array_join(texts, ";")).alias("line"),
    )


def unprintable_sittings(current: DataFrame) -> DataFrame:
    """Sittings whose texts hold a separator of the exam record format."""
    return current.where(_unprintable())


def _unprintable() -> F.Column:
    return F.col("student").rlike(r"[\t\r\n]") | F.col("subject").rlike(r"[\t\r\n,;]") | F.col("term").rlike(r"[\t\r\n,;]")


def _delay_micros() -> F.Column:
    return F.unix_micros("recorded_at") - F.unix_micros("held_at")


def late_results(results: DataFrame, max_delay_days: int = 14) -> DataFrame:
    """``add`` messages recorded more than ``max_delay_days`` days after the exam."""
    adds = one_copy_per_result(
        results.where(
            (F.col("action") == "add") & F.col("held_at").isNotNull() & F.col("recorded_at").isNotNull()
        ),
        "student", "subject", "office", "held_at", "recorded_at",
    )
    late = adds.where(_delay_micros() > F.lit(max_delay_days * 24 * MICROS_PER_HOUR))
    return late.select(
        "result_id",
        "student",
        "subject",
        "office",
        "held_at",
        "recorded_at",
        F.floor(_delay_micros() / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("delay_hours"),
    )


LATENCY_PERCENTS = {"p50_hours": 50, "p90_hours": 90}


def result_arrival_latency(results: DataFrame) -> DataFrame:
    """Per office (NULL office included): results, exact p50/p90 and max delay in hours.

    The q-percentile is the smallest delay d with at least a share q of the
    office's results at or below d.
    """
    adds = results.where((F.col("action") == "add") & F.col("held_at").isNotNull())
    once = one_copy_per_result(adds, "office", "held_at", "recorded_at")
    return office_percentiles(once.select("office", _delay_micros().alias("delay")))


def office_percentiles(delays: DataFrame) -> DataFrame:
    """Exact percentiles of ``delays`` (office, delay in microseconds), as hours.

    Counts per office and whole hour show which hour holds each percentile;
    only the delays of that hour are then ranked. A missing delay ranks last.
    """
    hour = F.floor(F.col("delay") / MICROS_PER_HOUR)
    office = Window.partitionBy("office")
    upto = office.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = delays.groupBy("office", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max("delay").alias("longest")
    )
    percent = F.explode(F.array(*map(F.lit, LATENCY_PERCENTS.values())))
    wanted = (
        hours.select(
            F.col("office").alias("of_office"), F.col("hour").alias("of_hour"), "n",
            F.sum("n").over(upto).alias("upto"),
            F.sum("n").over(office).alias("n_results"), F.max("longest").over(office).alias("longest"),
        )
        .withColumn("percent", percent)
        .withColumn("rank", F.ceil(F.col("n_results") * F.col("percent") / 100) - F.col("upto") + F.col("n"))
        .where("rank BETWEEN 1 AND n")
    )
    same_hour = F.col("office").eqNullSafe(F.col("of_office")) & hour.eqNullSafe(F.col("of_hour"))
    values = delays.join(wanted, same_hour).groupBy("office", "percent", "rank", "n_results", "longest", "delay").agg(
        F.count(F.lit(1)).alias("n")
    )
    within = Window.partitionBy("office", "percent").orderBy(F.col("delay").asc_nulls_last())
    reached = values.withColumn("reached", F.sum("n").over(within) >= F.col("rank")).where("reached")
    picks = [
        (F.min(F.when(F.col("percent") == pct, F.col("delay"))) / MICROS_PER_HOUR).alias(name)
        for name, pct in LATENCY_PERCENTS.items()
    ]
    return reached.groupBy("office").agg(
        F.max("n_results").alias("n_results"), *picks, (F.max("longest") / MICROS_PER_HOUR).alias("max_hours")
    )


def _week_of(moment: str) -> F.Column:
    """The Monday that starts a moment's UTC week, as days since 1970."""
    day = F.floor(F.unix_micros(moment) / (24 * MICROS_PER_HOUR)).cast("int")
    return day - F.pmod(day + 3, F.lit(7))


def office_backlog(results: DataFrame) -> DataFrame:
    """Results held but not yet recorded at the end of each UTC week, per office: office, week_start, n_pending.

    A result is pending from the week in which it was held up to the one before
    it was recorded. Counts of what begins and ends to be pending are summed up
    in week order, and each sum holds for all weeks until the next change.
    """
    adds = results.where((F.col("action") == "add") & F.col("held_at").isNotNull())
    once = one_copy_per_result(adds, "office", "held_at", "recorded_at")
    spans = once.select("office", _week_of("held_at").alias("held"), _week_of("recorded_at").alias("recorded"))
    moves = F.array(
        F.struct(F.col("held").alias("week"), F.lit(1).alias("change")),
        F.struct(F.col("recorded").alias("week"), F.lit(-1).alias("change")),
    )
    changes = spans.where("held < recorded").select("office", F.inline(moves)).groupBy("office", "week").agg(
        F.sum("change").alias("change")
    )
    order = Window.partitionBy("office").orderBy("week")
    levels = changes.select(
        "office", "week", F.sum("change").over(order).alias("n_pending"), F.lead("week").over(order).alias("next")
    )
    weeks = F.explode(F.sequence("week", F.col("next") - 7, F.lit(7)))
    return levels.where("n_pending > 0").select("office", weeks.alias("week"), "n_pending").select(
        "office", F.date_from_unix_date("week").alias("week_start"), "n_pending"
    )


def correction_rates(results: DataFrame) -> DataFrame:
    """Per office: adds, fixes, voids and the fix and void rates relative to adds."""
    counts = one_copy_per_result(results, "office", "action").groupBy("office").agg(
        F.count_if(F.col("action") == "add").alias("n_add"),
        F.count_if(F.col("action") == "fix").alias("n_fix"),
        F.count_if(F.col("action") == "void").alias("n_void"),
    )
    return counts.select(
        "office",
        "n_add",
        "n_fix",
        "n_void",
        _share("n_fix").alias("fix_rate"),
        _share("n_void").alias("void_rate"),
    )


def _share(count: str) -> F.Column:
    return F.when(F.col("n_add") > 0, F.col(count) / F.col("n_add")).cast("double")


def yearly_grade_trend(current: DataFrame) -> DataFrame:
    """Mean current grade per subject and UTC year of the exam, with the change from the year before."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("held_at") / (24 * MICROS_PER_HOUR)).cast("int"))
    per_year = current.groupBy("subject", F.year(day).alias("year")).agg(
        F.count(F.lit(1)).alias("n_sittings"),
        (F.sum("grade") / F.count(F.lit(1))).cast("double").alias("avg_grade"),
    )
    previous = per_year.select(
        "subject", (F.col("year") + 1).alias("year"), F.col("avg_grade").alias("_prev")
    )
    return per_year.join(previous, on=["subject", "year"], how="left").select(
        "subject", "year", "n_sittings", "avg_grade", (F.col("avg_grade") - F.col("_prev")).alias("change")
    )


def running_student_average(current: DataFrame) -> DataFrame:
    """For every current sitting, the student's mean grade up to and including it.

    Sittings are ordered by held_at, subject, term within a student. The order
    is cut into day blocks: per (student, day) a block count and sum are
    aggregated, a running offset over the (few) blocks of a student is taken,
    and the row-level running sums run inside each (student, day) block. A
    student with very many sittings is therefore spread over many tasks, and
    the result is exact because the day never decreases along the order.
    """
    block = F.to_date("held_at").alias("_day")
    rows = current.select("student", "subject", "term", "held_at", "grade", block)
    blocks = rows.groupBy("student", "_day").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("grade").alias("_bs")
    )
    before = Window.partitionBy("student").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "student",
        "_day",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_s0"),
    )
    inside = Window.partitionBy("student", "_day").orderBy("held_at", "subject", "term")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "student",
        "subject",
        "term",
        "held_at",
        "grade",
        "_day",
        F.row_number().over(inside).alias("_k"),
        F.sum("grade").over(upto).alias("_s"),
    )
    joined = local.join(offsets, on=["student", "_day"])
    seq = F.col("_n0") + F.col("_k")
    return joined.select(
        "student",
        "subject",
        "term",
        "held_at",
        "grade",
        seq.cast("int").alias("seq"),
        ((F.col("_s0") + F.col("_s")) / seq).cast("double").alias("running_avg"),
    )


def results_vs_records(sittings: DataFrame, current: DataFrame) -> DataFrame:
    """Compare line grades and feed grades per (student, subject, term), exact text."""
    key = ["student", "subject", "term"]
    lines = sittings.groupBy(*key).agg(F.array_sort(F.collect_set("grade")).alias("line_grades"))
    feed = current.groupBy(*key).agg(F.array_sort(F.collect_set("grade")).alias("feed_grades"))
    both = lines.join(feed, on=key, how="full_outer")
    empty = F.array().cast("array<int>")
    line_grades = F.coalesce("line_grades", empty)
    feed_grades = F.coalesce("feed_grades", empty)
    status = (
        F.when((F.size(line_grades) > 0) & (F.size(feed_grades) > 0) & (line_grades == feed_grades), "equal")
        .when((F.size(line_grades) > 0) & (F.size(feed_grades) > 0), "differ")
        .when(F.size(line_grades) > 0, "lines_only")
        .otherwise("feed_only")
    )
    return both.select(*key, status.alias("status"), line_grades.alias("line_grades"), feed_grades.alias("feed_grades"))


# DuckDB SQL over a view named ``exam_results``, stating the feed queries
# independently; the test suite compares the operators above with it.
_JUDGED = r"""
WITH once AS (SELECT DISTINCT * FROM exam_results),
judged AS (
  SELECT *,
    CASE WHEN action IS NULL OR action NOT IN ('add', 'fix', 'void') THEN 'bad_action'
         WHEN student IS NULL OR subject IS NULL OR term IS NULL OR held_at IS NULL THEN 'missing_key'
         WHEN action IN ('add', 'fix')
              AND (grade_text IS NULL OR NOT regexp_full_match(grade_text, '[0-9]+')
                   OR TRY_CAST(grade_text AS INTEGER) IS NULL) THEN 'bad_grade'
    END AS reason
  FROM once
)"""

RESULT_FEED_QUARANTINE_SQL = f"""{_JUDGED}
SELECT result_id, action, reason, recorded_at FROM judged WHERE reason IS NOT NULL
"""

_CURRENT = f"""{_JUDGED},
last AS (
  SELECT student, subject, term, held_at,
         arg_max(action, (recorded_at, result_id)) AS action,
         arg_max(CAST(grade_text AS INTEGER), (recorded_at, result_id)) AS grade,
         max((recorded_at, result_id)) AS k
  FROM judged WHERE reason IS NULL GROUP BY student, subject, term, held_at
),
current AS (
  SELECT student, subject, term, held_at, grade, k[2] AS last_result_id, k[1] AS updated_at
  FROM last WHERE action <> 'void'
)"""

CURRENT_GRADES_SQL = f"""{_CURRENT}
SELECT * FROM current
"""

SUBJECT_RETAKE_RATES_SQL = f"""{_CURRENT},
sat AS (SELECT *, CAST(year(held_at) AS INTEGER) AS year FROM current)
SELECT subject, year, term, count(*) AS n_sittings, count_if(retake) AS n_retakes, count_if(retake) / count(*) AS retake_rate
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM sat b WHERE b.student = a.student AND b.subject = a.subject AND b.held_at < a.held_at
      AND (b.year <> a.year OR b.term <> a.term)) AS retake
  FROM sat a
) GROUP BY subject, year, term
"""

GRADE_HISTORY_SQL = f"""{_JUDGED},
ended AS (
  SELECT *, lead(recorded_at) OVER (PARTITION BY student, subject, term, held_at ORDER BY recorded_at, result_id) AS valid_to
  FROM judged WHERE reason IS NULL
)
SELECT result_id, student, subject, term, held_at, CAST(grade_text AS INTEGER) AS grade, recorded_at AS valid_from, valid_to
FROM ended WHERE action <> 'void'
"""

EXAM_RECORD_LINES_SQL = f"""{_CURRENT}
SELECT student, count(*) AS n_sittings,
       student || chr(9) || string_agg(subject || ',' || term || ',' || grade, ';' ORDER BY held_at, subject, term) AS line
FROM current
WHERE NOT regexp_matches(student, '[\\t\\r\\n]') AND NOT regexp_matches(subject || term, '[\\t\\r\\n,;]')
GROUP BY student
"""

STREAM_GRADE_STATS_SQL = f"""{_CURRENT}
SELECT subject, term, CAST(count(*) AS BIGINT) AS n_sittings, max(grade) AS max_grade, min(grade) AS min_grade,
       sum(grade) / count(*) AS avg_grade
FROM current GROUP BY subject, term
"""

YEARLY_GRADE_TREND_SQL = f"""{_CURRENT},
per_year AS (
  SELECT subject, CAST(year(held_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_sittings,
         sum(grade) / count(*) AS avg_grade
  FROM current GROUP BY subject, year(held_at)
)
SELECT a.subject, a.year, a.n_sittings, a.avg_grade, a.avg_grade - b.avg_grade AS change
FROM per_year a LEFT JOIN per_year b ON b.subject = a.subject AND b.year = a.year - 1
"""

RUNNING_STUDENT_AVERAGE_SQL = f"""{_CURRENT}
SELECT student, subject, term, held_at, grade,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       sum(grade) OVER w / count(*) OVER w AS running_avg
FROM current
WINDOW w AS (PARTITION BY student ORDER BY held_at, subject, term ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_RESULTS_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM exam_results)
SELECT result_id, student, subject, office, held_at, recorded_at,
       CAST((epoch_us(recorded_at) - epoch_us(held_at)) // 3600000000 AS BIGINT) AS delay_hours
FROM once
WHERE action = 'add' AND held_at IS NOT NULL AND recorded_at IS NOT NULL
  AND epoch_us(recorded_at) - epoch_us(held_at) > 14 * 24 * CAST(3600000000 AS BIGINT)
"""

RESULT_ARRIVAL_LATENCY_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM exam_results),
delays AS (
  SELECT office, (epoch_us(recorded_at) - epoch_us(held_at)) / 3600000000.0 AS delay
  FROM once WHERE action = 'add' AND held_at IS NOT NULL
),
ranked AS (
  SELECT office, delay, count(*) OVER (PARTITION BY office) AS n,
         count(*) OVER (PARTITION BY office ORDER BY delay RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM delays
)
SELECT office, CAST(max(n) AS BIGINT) AS n_results,
       min(delay) FILTER (WHERE upto * 100 >= n * 50) AS p50_hours,
       min(delay) FILTER (WHERE upto * 100 >= n * 90) AS p90_hours,
       max(delay) AS max_hours
FROM ranked GROUP BY office
"""

CORRECTION_RATES_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM exam_results),
counts AS (
  SELECT office, CAST(count_if(action = 'add') AS BIGINT) AS n_add, CAST(count_if(action = 'fix') AS BIGINT) AS n_fix,
         CAST(count_if(action = 'void') AS BIGINT) AS n_void
  FROM once GROUP BY office
)
SELECT office, n_add, n_fix, n_void,
       CASE WHEN n_add > 0 THEN n_fix / n_add END AS fix_rate,
       CASE WHEN n_add > 0 THEN n_void / n_add END AS void_rate
FROM counts
"""

DAILY_SITTINGS_BY_SUBJECT_SQL = f"""{_JUDGED},
adds AS (
  SELECT CAST(held_at AS DATE) AS day, subject, CAST(grade_text AS INTEGER) AS grade, recorded_at
  FROM judged WHERE reason IS NULL AND action = 'add'
)
SELECT day, subject, CAST(count(*) AS BIGINT) AS n_results, sum(grade) / count(*) AS avg_grade
FROM adds WHERE recorded_at <= CAST(day AS TIMESTAMP) + INTERVAL 31 DAY
GROUP BY day, subject
"""

RESULTS_VS_RECORDS_SQL = """{current_cte},
line_sittings AS ({sittings_sql}),
lines AS (SELECT student, subject, term, list_sort(list(DISTINCT grade)) AS g FROM line_sittings
          GROUP BY student, subject, term),
feed AS (SELECT student, subject, term, list_sort(list(DISTINCT grade)) AS g FROM current
         GROUP BY student, subject, term),
both_sides AS (
  SELECT coalesce(l.student, f.student) AS student, coalesce(l.subject, f.subject) AS subject,
         coalesce(l.term, f.term) AS term, coalesce(l.g, []) AS line_grades, coalesce(f.g, []) AS feed_grades
  FROM lines l FULL OUTER JOIN feed f
    ON l.student = f.student AND l.subject = f.subject AND l.term = f.term
)
SELECT student, subject, term,
       CASE WHEN len(line_grades) > 0 AND len(feed_grades) > 0 AND line_grades = feed_grades THEN 'equal'
            WHEN len(line_grades) > 0 AND len(feed_grades) > 0 THEN 'differ'
            WHEN len(line_grades) > 0 THEN 'lines_only' ELSE 'feed_only' END AS status,
       line_grades, feed_grades
FROM both_sides
""".format(current_cte=_CURRENT, sittings_sql=EXAM_SITTINGS_SQL)

OFFICE_BACKLOG_SQL = r"""
WITH adds AS (
  SELECT DISTINCT result_id, office, held_at, recorded_at FROM exam_results WHERE action = 'add' AND held_at IS NOT NULL
),
weeks AS (
  SELECT unnest(generate_series(date_trunc('week', min(held_at)), date_trunc('week', max(recorded_at)), INTERVAL 7 DAY)) AS week
  FROM adds
)
SELECT office, CAST(week AS DATE) AS week_start, count(*) AS n_pending
FROM weeks JOIN adds ON held_at < week + INTERVAL 7 DAY AND recorded_at >= week + INTERVAL 7 DAY
GROUP BY office, week
"""
