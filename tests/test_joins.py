"""The two ways of joining a large table to a small one, by the counted bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nogood.operators.joins import join_small


@pytest.fixture
def low_bound(spark):
    """A bound that ten rows pass, while Spark itself may broadcast what it takes for small."""
    settings = {"nogood.broadcast.maxRows": "5", "spark.sql.autoBroadcastJoinThreshold": "10485760"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("how, rows", [("inner", 100), ("left", 200), ("left_semi", 100), ("left_anti", 100)])
def test_rows_past_the_bound_never_go_through_the_driver(spark, tmp_path, low_bound, how, rows):
    spark.range(10).select(F.col("id").alias("k"), F.lit(1).alias("v")).write.parquet(f"{tmp_path}/small")
    big = spark.range(200).select((F.col("id") % 20).alias("k"), "id")
    joined = join_small(big, spark.read.parquet(f"{tmp_path}/small"), ["k"], how, salt_by=["id"])
    assert joined.count() == joined.select("id").distinct().count() == rows
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
