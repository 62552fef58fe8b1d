"""Session settings the library relies on, and the shared folder for written results."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session settings the book's jobs are designed for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot policy's join partition even where that costs one more shuffle (for
    # example an aggregate on the same key right after the join).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "ratebook", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured.

    The configured base folder is preferred: it is the same in every session, while the
    folder Spark creates inside it for one application is not."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write when the caller gives no path: ``ratebook.output.dir`` if set,
    else a ``ratebook`` folder in the shared checkpoint folder, else one in the session's
    warehouse folder (where managed tables live)."""
    root = spark.conf.get("ratebook.output.dir", None)
    if root:
        return root
    cp = checkpoint_dir(spark)
    if cp:
        return os.path.join(cp, "ratebook")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "ratebook")
