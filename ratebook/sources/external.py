"""Readers for inputs that arrive from outside the Parquet book: a relational source
over JDBC and column templates kept as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql_source(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of ``query`` from a relational database.

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries over the query's result instead of one connection pulling
    every row.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions or 1)
        .load()
    )


def read_template_csv(spark: SparkSession, path: str, list_name: str, st_abb: str | None = None) -> DataFrame:
    """A column template or coverage list kept as CSV rows ``position,name`` (no header),
    as control-list rows (``list_name``, ``st_abb``, ``position``, ``name``)."""
    rows = spark.read.schema("position int, name string").csv(path)
    return rows.select(
        F.lit(list_name).alias("list_name"),
        F.lit(st_abb).cast("string").alias("st_abb"),
        "position",
        "name",
    )
