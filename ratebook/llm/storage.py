"""Intermediate tables in the folder that every executor of the cluster can reach."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster a missing
    setting is an error, because executors could not see each other's files."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratebook-llm-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other call gets."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    What follows starts from these files, so a lost executor costs a reread and not a
    recomputation of everything before."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_keys(df: DataFrame, key: str, keys: DataFrame, bits: int = 22) -> DataFrame:
    """The rows of ``df`` whose long column ``key`` may be among those of the one-column table ``keys``.

    Tasks get a bitmap of fixed size, whatever the number of keys, so a join that follows
    shuffles little more than its matches."""
    size = 1 << bits
    marked = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(size)).cast("int").alias("at")).distinct().toArrow()["at"].to_numpy()
    bitmap = np.zeros(size, bool)
    bitmap[marked] = True
    shared = df.sparkSession.sparkContext.broadcast(np.packbits(bitmap))
    at = df.columns.index(key)

    def run(batches):
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[np.asarray(batch.column(at)) % size]))

    return df.mapInArrow(run, df.schema)
