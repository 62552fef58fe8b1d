"""A policy term holding most vehicles is split across tasks by the version join, and the
result stays exact.  The rows are made up for the test: one hot policy and many small ones."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ratebook.operators.temporal import match_versions

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("hashed", [False, True])
def test_hot_policy_is_split_and_exact(spark, hashed):
    t0 = dt.datetime(2023, 1, 1)
    far = dt.datetime(9999, 12, 31)
    policies = spark.range(0, 3000).select(
        F.format_string("1019%010d", "id").alias("pol_sql_key"),
        F.lit(t0).cast("timestamp_ntz").alias("pol_beg_ts"),
        F.lit(far).cast("timestamp_ntz").alias("pol_end_ts"),
    )
    if hashed:
        policies = policies.hint("shuffle_hash")
    hot = spark.range(0, 60000).select(
        F.lit("10190000000000").alias("pol_sql_key"),
        F.format_string("%07d", "id").alias("unit"),
        (F.lit(t0).cast("timestamp_ntz") + F.make_interval(secs=F.col("id") + 1)).alias("veh_end_ts"),
    )
    cold = spark.range(1, 3000).select(
        F.format_string("1019%010d", "id").alias("pol_sql_key"),
        F.format_string("%07d", "id").alias("unit"),
        (F.lit(t0).cast("timestamp_ntz") + F.make_interval(secs=F.col("id") * 7 + 1)).alias("veh_end_ts"),
    )
    vehicles = hot.unionByName(cold)
    saved = {k: spark.conf.get(k) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        joined = match_versions(policies, vehicles, "pol_sql_key", "pol_beg_ts", "pol_end_ts", "veh_end_ts")
        rows = joined.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 60000 + 2999
    assert "skew=true" in out.getvalue()
