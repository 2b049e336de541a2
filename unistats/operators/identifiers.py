"""Identifiers that occur in several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unistats.operators.feed import one_copy_per_result


def identifier_uses(sittings: DataFrame, results: DataFrame, publications: DataFrame) -> DataFrame:
    """(kind, spelling, n_uses): how often each exact text names a student, subject or researcher.

    ``publications`` are nested publication records; their owners and all author fields count.
    """

    def named(rows: DataFrame, kind: str, text: F.Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), text.alias("spelling"))

    once = one_copy_per_result(results, "student", "subject")
    exams = sittings.select("student", "subject").unionByName(once.select("student", "subject"))
    both = F.array(
        F.struct(F.lit("student").alias("kind"), F.col("student").alias("spelling")),
        F.struct(F.lit("subject").alias("kind"), F.col("subject").alias("spelling")),
    )
    authors = F.flatten(F.transform("papers", lambda p: F.coalesce(p["authors"], F.array().cast("array<string>"))))
    people = named(publications, "researcher", F.explode(F.concat(F.array("researcher"), authors)))
    uses = exams.select(F.inline(both)).unionByName(people)
    return uses.where("spelling IS NOT NULL").groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("n_uses"))


def identifier_spellings(uses: DataFrame) -> DataFrame:
    """Spellings that differ only in case or outer spaces from another, with the most used one of each identifier.

    Equally used spellings give way to the smallest by code point.
    """
    same = Window.partitionBy("kind", F.lower(F.trim("spelling")))
    usual = F.min(F.struct(-F.col("n_uses"), F.col("spelling").alias("spelling"))).over(same)
    return uses.withColumn("usual", usual).withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1").select(
        "kind", "spelling", "n_uses", F.col("usual.spelling").alias("usual_spelling")
    )
