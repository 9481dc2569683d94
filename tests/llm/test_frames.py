"""Tests for lookup joins against a table that is too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoalcast.llm import frames


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_spread_across_partitions(spark, setting, monkeypatch, how):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 9000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    lookup_df = spark.range(-1, 8000, 1, 2).selectExpr(
        "id AS key", "if(id < 0, 3000, 1) AS n_rows"
    )

    joined_df = frames.skew_safe_lookup(
        skewed_df, lookup_df, ["key"], col("n_rows"), "id", how
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()

    assert Counter(row[:-1] for row in rows) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in rows if row.key < 0).values()) < 1000
