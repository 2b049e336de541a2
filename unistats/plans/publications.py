"""Publication-record jobs: read ``publication_lines`` from a tables folder and answer one question.

Each function takes the session and the folder holding the input tables
(``<folder>/publication_lines.parquet``, or text in ``publication_lines.txt``) plus the job's parameters, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unistats.operators import collaboration as co
from unistats.operators import exam_records as er
from unistats.operators import graph as gr
from unistats.operators import publication_records as pr
from unistats.session import work_dir
from unistats.sources.tables import read_record_lines


def publication_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``publication_lines`` table."""
    return read_record_lines(spark, tables_dir, "publication_lines")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good publication records (nested)."""
    return pr.ingest_publication_records(publication_lines(spark, tables_dir))


def ingest_publication_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed nested record per good publication line."""
    return records(spark, tables_dir)


def publication_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication lines that break the record format, with the reason."""
    return pr.publication_line_quarantine(publication_lines(spark, tables_dir))


def paper_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per researcher and listed paper, with the co-author count."""
    return pr.unnest_papers(records(spark, tables_dir))


def publication_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format and consistency problems, one row per problem."""
    return pr.publication_line_issues(publication_lines(spark, tables_dir))


def publication_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, bad lines, empty records, entries, entries without authors."""
    return pr.publication_ingest_summary(publication_lines(spark, tables_dir))


def dedup_publication_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct publication line text with its number of copies."""
    return er.dedup_lines(publication_lines(spark, tables_dir))


def repaired_publication_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person, with the same author list of a paper in every record, read from the table written."""
    table = work_dir(spark, "repaired_publication_records")
    write_repaired_publication_records(spark, tables_dir, table)
    return spark.read.parquet(table)


def write_repaired_publication_records(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Write the repaired records as a new Parquet table."""
    pr.repaired_publication_records(records(spark, tables_dir)).write.parquet(table)


def coauthor_stats(spark: SparkSession, tables_dir: str, min_papers: int = 8) -> DataFrame:
    """Fewest, most and mean co-authors per paper for researchers with enough papers."""
    return co.coauthor_stats(records(spark, tables_dir), min_papers)


def collaborator_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per good line, the sorted set of people named on its papers."""
    return co.collaborator_sets(records(spark, tables_dir))


def recommend_collaborators(spark: SparkSession, tables_dir: str, target: str = "8") -> DataFrame:
    """Non-collaborators of the target sharing the most collaborators with it."""
    return co.recommend_collaborators(records(spark, tables_dir), target)


def common_collaborators(
    spark: SparkSession, tables_dir: str, a: str = "8", b: str = "17"
) -> DataFrame:
    """Collaborators shared by two researchers."""
    return co.common_collaborators(records(spark, tables_dir), a, b)


def missing_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors named on a paper whose own lines never list it."""
    return co.missing_memberships(records(spark, tables_dir))


def paper_author_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers whose author lists differ between the lines that list them."""
    return co.paper_author_conflicts(records(spark, tables_dir))


def prolific_researchers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The researchers listing most distinct papers on their own lines."""
    return co.prolific_researchers(records(spark, tables_dir), k)


def coauthor_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct papers shared by every pair of co-authors."""
    return gr.coauthor_pair_counts(records(spark, tables_dir))


def researcher_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct co-authors and papers of every author."""
    return gr.researcher_degrees(records(spark, tables_dir))


def paper_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many papers have each number of authors."""
    return gr.paper_size_histogram(records(spark, tables_dir))


def two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and exactly-two-link reach of every linked author."""
    return gr.two_hop_reach(records(spark, tables_dir))


def recommend_collaborators_all(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every author, the top non-linked authors by shared neighbours."""
    return gr.recommend_collaborators_all(records(spark, tables_dir), k)


def jaccard_similar_researchers(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Author pairs whose co-author sets overlap strongly."""
    return gr.jaccard_similar_researchers(records(spark, tables_dir), threshold)


def adamic_adar_recommendations(
    spark: SparkSession, tables_dir: str, target: str = "8", k: int = 10
) -> DataFrame:
    """Top non-neighbours of the target by Adamic-Adar score."""
    return gr.adamic_adar_recommendations(records(spark, tables_dir), target, k)


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles and clustering coefficient of every linked author."""
    return gr.triangle_counts(records(spark, tables_dir))


def collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of people in the collaboration graph."""
    return gr.collaboration_components(records(spark, tables_dir))


def collaboration_distance(spark: SparkSession, tables_dir: str, source: str = "8") -> DataFrame:
    """Shortest co-authorship distance from the source to everyone reachable."""
    return gr.collaboration_distance(records(spark, tables_dir), source)


def researcher_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every linked author."""
    return gr.researcher_pagerank(records(spark, tables_dir))


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every linked author."""
    return gr.k_core_numbers(records(spark, tables_dir))


def collaboration_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of dense collaboration by label propagation."""
    return gr.collaboration_communities(records(spark, tables_dir))
