"""Link prediction and subject clusters, and the pairing of members of large groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from unistats.operators.relational import paired_members


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_a_dominant_group_is_paired_in_many_tasks(spark):
    rows = [("hub", i) for i in range(300)] + [("small", i) for i in range(3)] + [("single", 1)]
    pairs = paired_members(spark.createDataFrame(rows, "team string, person int"), "team", "person", block=50)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = pairs.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = {("hub", a, b) for a in range(300) for b in range(300) if a != b}
    want |= {("small", a, b) for a in range(3) for b in range(3) if a != b}
    assert {(r.team, r.a, r.b) for r in spread} == want and len(spread) == len(want)
    assert len({r.task for r in spread if r.team == "hub"}) >= 4
