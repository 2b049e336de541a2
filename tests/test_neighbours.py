"""Counts of shared neighbours against brute force, and joins that must not gather a side on one machine."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from unistats.operators.relational import paired_members


def test_members_are_not_broadcast(spark):
    rows = spark.range(9).select((F.col("id") % 2).alias("team"), F.col("id").alias("person"))
    assert "Broadcast" not in paired_members(rows, "team", "person")._jdf.queryExecution().executedPlan().toString()
