"""Streaming jobs over ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from metavault.sources.partitioned import add_batch, refuse_sink_log

PARTITION_COUNT_KEYS = ["site", "year", "month"]


def ingest(
    stream: DataFrame, location: str, checkpoint: str, partition_by: list[str], available_now: bool = True
) -> StreamingQuery:
    """Append arriving rows to a partitioned Parquet location, exactly once.

    The location may be new, or hold rows already; other jobs may append to it
    too.  Each batch is staged below ``checkpoint`` before its files are moved
    to the location, so a stopped query resumes where it left off.  Readers may
    see part of a batch while its files are moved.  No watermark is set: a row
    is never dropped however late it arrives.
    """
    refuse_sink_log(stream.sparkSession, location)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{checkpoint.rstrip('/')}/staged/{batch_id}", location.rstrip("/"), partition_by)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def partition_counts(stream: DataFrame) -> DataFrame:
    """Running row counts per site, year and month (NULLs form their own groups)."""
    return stream.groupBy(*PARTITION_COUNT_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def partition_counts_schema(source_schema: StructType) -> StructType:
    return StructType([source_schema[c] for c in PARTITION_COUNT_KEYS] + [StructField("rows", LongType())])
