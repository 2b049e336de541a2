"""Ingest of raw publication record lines.

A line is ``researcher TAB paper:author,author,...;paper:author,...``. The
researcher is the text before the first tab (the whole line if none), the
paper list the text between the first and second tab. The list splits on
``;``, each entry on ``:`` and the second colon field on ``,``, dropping
trailing empty pieces each time; colon fields after the second are ignored.

``authors`` is NULL when an entry has no second colon field (``p``, ``p:`` or
an empty entry, whose paper_id is ``''``) and ``[]`` when it holds only
commas. A line of only tabs, or with an entry made only of colons, is bad and
goes to quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unistats.functions.records import coauthor_count
from unistats.functions.text import (
    drop_trailing_cr,
    field_after_first,
    field_before_first,
    split_dropping_trailing_empty,
)

ONLY_TABS = "only_tabs"
COLON_ONLY_ENTRY = "colon_only_entry"

LOAD_COLUMNS = ["line_id", "source_file", "line_no", "line", "loaded_at"]


def parse_publication_lines(lines: DataFrame) -> DataFrame:
    """Parse every line, keeping the load columns.

    Adds ``researcher``, ``n_entries``, ``reason`` (NULL on good lines) and
    ``papers`` (NULL on bad lines), an array of
    ``struct<paper_id, authors ARRAY<STRING>>`` in line order.
    """
    body = drop_trailing_cr(F.col("line"))
    paper_list = F.coalesce(field_after_first(body, "\t"), F.lit(""))
    staged = lines.select(
        *LOAD_COLUMNS,
        field_before_first(body, "\t").alias("researcher"),
        body.rlike("^\t+\\z").alias("_only_tabs"),
        split_dropping_trailing_empty(paper_list, ";").alias("_entries"),
    )
    reason = F.when(F.col("_only_tabs"), F.lit(ONLY_TABS)).when(
        F.exists("_entries", lambda e: e.rlike("^:+\\z")), F.lit(COLON_ONLY_ENTRY)
    )
    fields = staged.select(
        *LOAD_COLUMNS,
        "researcher",
        F.size("_entries").alias("n_entries"),
        reason.alias("reason"),
        F.transform("_entries", lambda e: split_dropping_trailing_empty(e, ":")).alias("_fields"),
    )
    papers = F.transform(
        "_fields",
        lambda f: F.struct(
            F.coalesce(F.get(f, 0), F.lit("")).alias("paper_id"),
            F.when(F.size(f) >= 2, split_dropping_trailing_empty(F.get(f, 1), ",")).alias("authors"),
        ),
    )
    parsed = F.struct(
        F.col("n_entries"),
        F.col("reason"),
        F.when(F.col("reason").isNull(), papers).alias("papers"),
    )
    # A one-row outer generator keeps later filters above the parse, so the
    # parse is not evaluated again inside a pushed-down filter.
    return fields.select(*LOAD_COLUMNS, "researcher", F.inline_outer(F.array(parsed)))


def good_publication_records(parsed: DataFrame) -> DataFrame:
    """The good records of a parsed frame: line_id, researcher, papers."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "researcher", "papers")


def ingest_publication_records(lines: DataFrame) -> DataFrame:
    """One typed nested record per good publication line."""
    return good_publication_records(parse_publication_lines(lines))


def publication_line_quarantine(lines: DataFrame) -> DataFrame:
    """Bad publication lines with their reason."""
    return (
        parse_publication_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line_no", "line", "reason")
    )


def unnest_papers(records: DataFrame) -> DataFrame:
    """One row per paper entry: line_id, position, researcher, paper_id, authors, n_coauthors.

    ``n_coauthors`` is the number of author fields minus one (duplicates
    counted), so ``[]`` gives -1 and NULL authors give NULL.
    """
    exploded = records.select(
        "line_id", "researcher", F.posexplode_outer("papers").alias("_pos", "_paper")
    )
    return exploded.where(F.col("_pos").isNotNull()).select(
        "line_id",
        (F.col("_pos") + 1).alias("position"),
        "researcher",
        "_paper.paper_id",
        "_paper.authors",
        coauthor_count(F.col("_paper.authors")).alias("n_coauthors"),
    )


def publication_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, good, bad, empty records, entries, entries without authors."""
    parsed = parse_publication_lines(lines)
    good = F.col("reason").isNull()
    no_authors = F.size(F.filter("papers", lambda p: p["authors"].isNull()))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.count_if(~good).alias("n_bad"),
        F.count_if(good & (F.col("n_entries") == 0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(good, F.col("n_entries"))), F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce(F.sum(F.when(good, no_authors)), F.lit(0)).cast("bigint").alias("n_no_authors"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )



def repaired_publication_records(records: DataFrame) -> DataFrame:
    """One record per person without contradictions: researcher, papers.

    A paper's authors are all people whom any entry of it names, and the
    researchers who list it. Spaces around names are removed; entries without a
    paper_id or a named author are skipped. Papers and authors are sorted.
    """
    owners = records.select(F.trim("researcher").alias("researcher"), "papers")
    entries = owners.select("researcher", F.inline("papers")).select(
        "researcher", "paper_id",
        F.filter(F.transform("authors", lambda a: F.trim(a)), lambda a: a != "").alias("authors"),
    ).where((F.col("paper_id") != "") & (F.size("authors") > 0))
    named = entries.select("paper_id", F.explode(F.concat("authors", F.array("researcher"))).alias("researcher"))
    members = named.where("researcher <> ''").distinct()
    papers = members.groupBy("paper_id").agg(F.sort_array(F.collect_list("researcher")).alias("authors"))
    listed = papers.select(F.explode("authors").alias("researcher"), F.struct("paper_id", "authors").alias("paper"))
    people = owners.where("researcher <> ''").select("researcher", F.lit(None).cast(listed.schema["paper"].dataType).alias("paper"))
    # collect_list leaves out the nulls of people who own a line.
    return listed.unionByName(people.distinct()).groupBy("researcher").agg(
        F.sort_array(F.collect_list("paper")).alias("papers")
    )


def publication_line_issues(lines: DataFrame) -> DataFrame:
    """Format and consistency problems, one row per (line_id, position, issue).

    Line issues sit at position 0: ``bad_line`` (only tabs, or an entry made
    only of colons; no other issue for that line) and ``no_papers``. Entry
    issues: ``no_authors``, ``comma_only`` (these two exclude the others),
    ``owner_missing``, ``duplicate_author`` and ``author_space`` (an author with
    leading or trailing white space).
    """
    parsed = parse_publication_lines(lines)
    line_level = parsed.select(
        "line_id",
        F.lit(0).alias("position"),
        F.when(F.col("reason").isNotNull(), F.lit("bad_line"))
        .when(F.col("n_entries") == 0, F.lit("no_papers"))
        .alias("issue"),
        F.when(F.col("reason").isNull(), F.col("researcher")).alias("researcher"),
        F.lit(None).cast("string").alias("paper_id"),
    ).where(F.col("issue").isNotNull())

    entries = unnest_papers(good_publication_records(parsed))
    authors = F.col("authors")
    has_authors = authors.isNotNull() & (F.size(authors) > 0)
    flags = F.array(
        F.when(authors.isNull(), F.lit("no_authors")),
        F.when(authors.isNotNull() & (F.size(authors) == 0), F.lit("comma_only")),
        F.when(has_authors & ~F.array_contains(authors, F.col("researcher")), F.lit("owner_missing")),
        F.when(has_authors & (F.size(F.array_distinct(authors)) < F.size(authors)), F.lit("duplicate_author")),
        F.when(
            has_authors & F.exists(authors, lambda a: a.rlike("^\\s|\\s\\z")), F.lit("author_space")
        ),
    )
    entry_level = entries.select(
        "line_id",
        "position",
        F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("issue"),
        "researcher",
        "paper_id",
    )
    return line_level.unionByName(entry_level)


# DuckDB SQL over a view named ``publication_lines``, stating the same parsing
# rules independently; the test suite compares the operators with it.
PUBLICATION_LINES_PARSED_SQL = r"""
WITH bodies AS (
  SELECT line_id, source_file, line_no, line, loaded_at,
         regexp_replace(line, '\r$', '') AS body
  FROM publication_lines
), halves AS (
  SELECT *,
         split_part(body, chr(9), 1) AS researcher,
         regexp_full_match(body, '\t+') AS only_tabs,
         CASE WHEN strpos(body, chr(9)) > 0 THEN split_part(body, chr(9), 2) ELSE '' END AS paper_list
  FROM bodies
), entries AS (
  SELECT *,
         CASE WHEN regexp_replace(paper_list, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(paper_list, ';+$', ''), ';') END AS items
  FROM halves
), fields AS (
  SELECT *,
         list_transform(items, lambda e:
           CASE WHEN regexp_replace(e, ':+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(e, ':+$', ''), ':') END) AS colon_fields
  FROM entries
)
SELECT line_id, source_file, line_no, line, loaded_at, researcher,
       CAST(len(items) AS INTEGER) AS n_entries,
       CASE WHEN only_tabs THEN 'only_tabs'
            WHEN list_bool_or(list_transform(items, lambda e: regexp_full_match(e, ':+'))) THEN 'colon_only_entry'
       END AS reason,
       list_transform(colon_fields, lambda f: {
         'paper_id': coalesce(f[1], ''),
         'authors': CASE WHEN len(f) >= 2 THEN
                      CASE WHEN regexp_replace(f[2], ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(f[2], ',+$', ''), ',') END
                    END}) AS papers
FROM fields
"""

PAPER_MEMBERSHIPS_SQL = f"""
WITH parsed AS ({PUBLICATION_LINES_PARSED_SQL}),
exploded AS (
  SELECT line_id, researcher, unnest(papers) AS p, unnest(range(1, len(papers) + 1)) AS i
  FROM parsed WHERE reason IS NULL
)
SELECT line_id, CAST(i AS INTEGER) AS position, researcher, p.paper_id AS paper_id, p.authors AS authors,
       CAST(len(p.authors) - 1 AS INTEGER) AS n_coauthors
FROM exploded
"""

PUBLICATION_INGEST_SUMMARY_SQL = f"""
WITH parsed AS ({PUBLICATION_LINES_PARSED_SQL})
SELECT source_file,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_good,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE reason IS NULL AND n_entries = 0) AS BIGINT) AS n_empty,
       CAST(coalesce(sum(n_entries) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS n_entries,
       CAST(coalesce(sum(len(list_filter(papers, lambda p: p.authors IS NULL))) FILTER (WHERE reason IS NULL), 0)
            AS BIGINT) AS n_no_authors,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM parsed GROUP BY source_file
"""

DEDUP_PUBLICATION_LINES_SQL = r"""
SELECT arg_min(line_id, line_id) AS line_id,
       arg_min(source_file, line_id) AS source_file,
       arg_min(line_no, line_id) AS line_no,
       arg_min(line, line_id) AS line,
       CAST(count(*) AS BIGINT) AS n_copies
FROM publication_lines
GROUP BY regexp_replace(line, '\r$', '')
"""

PUBLICATION_LINE_ISSUES_SQL = f"""
WITH parsed AS ({PUBLICATION_LINES_PARSED_SQL}),
line_issues AS (
  SELECT line_id, 0 AS position,
         CASE WHEN reason IS NOT NULL THEN 'bad_line' ELSE 'no_papers' END AS issue,
         CASE WHEN reason IS NULL THEN researcher END AS researcher,
         CAST(NULL AS VARCHAR) AS paper_id
  FROM parsed WHERE reason IS NOT NULL OR n_entries = 0
),
entries AS ({PAPER_MEMBERSHIPS_SQL}),
entry_issues AS (
  SELECT line_id, position, 'no_authors' AS issue, researcher, paper_id FROM entries WHERE authors IS NULL
  UNION ALL
  SELECT line_id, position, 'comma_only', researcher, paper_id FROM entries WHERE len(authors) = 0
  UNION ALL
  SELECT line_id, position, 'owner_missing', researcher, paper_id FROM entries
   WHERE len(authors) > 0 AND NOT list_contains(authors, researcher)
  UNION ALL
  SELECT line_id, position, 'duplicate_author', researcher, paper_id FROM entries
   WHERE len(authors) > 0 AND len(list_distinct(authors)) < len(authors)
  UNION ALL
  SELECT line_id, position, 'author_space', researcher, paper_id FROM entries
   WHERE len(authors) > 0 AND list_bool_or(list_transform(authors, lambda a: regexp_matches(a, '^\\s|\\s$')))
)
SELECT line_id, CAST(position AS INTEGER) AS position, issue, researcher, paper_id FROM line_issues
UNION ALL
SELECT line_id, CAST(position AS INTEGER), issue, researcher, paper_id FROM entry_issues
"""
