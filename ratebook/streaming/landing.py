"""Land history files as they arrive in a folder, with the batch landing job's checks.

A file stream over the incoming folder reads each new Parquet file once with the table's
declared schema.  Each micro-batch splits the rows into the landed copy and quarantine,
tagging quarantined rows with the structural check they fail.  The checkpoint records
which files are done, so a restarted query resumes without landing a file twice.  Micro-
batches are appended with the batch id, so a replayed batch can be recognised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratebook.plans.jobs import structural_failure
from ratebook.sources.tables import SCHEMAS


def land_history_stream(
    spark: SparkSession,
    table: str,
    incoming: str,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing ``table`` files from ``incoming`` into ``output/landed/<table>`` and
    ``output/quarantine/<table>``.  With ``available_now`` the query processes what is
    there and stops."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(incoming)
    landed = os.path.join(output, "landed", table)
    quarantine = os.path.join(output, "quarantine", table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("failed_check", structural_failure()).withColumn(
            "landing_batch", F.lit(batch_id).cast("bigint")
        )
        valid = F.col("failed_check").isNull()
        # A batch that is replayed after a failure replaces its own partition.
        for rows_of, path in ((checked.filter(valid).drop("failed_check"), landed), (checked.filter(~valid), quarantine)):
            replaced = rows_of.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            replaced.partitionBy("landing_batch").parquet(path)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
