"""A sink for continuously updated aggregates: an append-only log of updated rows.

Each micro-batch of an update-mode aggregation writes only the rows whose
aggregate changed, into its own folder ``batch_id=<n>``.  A replayed batch
overwrites its folder, so the log is exactly-once with the stream's
checkpoint.  The current result is the newest row of every key.  Work per
batch grows with the keys it touched, not with the whole state.

Every so many batches, all rows so far are folded into one state beside the log.
Readers start from the newest whole state and add later batches only, so a read
costs the same however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"

# Names with a leading underscore are not read with the log.
STATES = "_states"

# Batches between two states.
FOLD_EVERY = 100


def write_updates(
    updates: DataFrame, folder: str, checkpoint: str, keys: list[str], available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Start writing an update-mode aggregation by ``keys`` into the log under ``folder``."""
    folder = folder.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if batch_id % fold_every == fold_every - 1:
            spark = batch.sparkSession
            state = read_current(spark, folder, keys, spark.read.parquet(path).schema, before=batch_id)
            state.write.mode("overwrite").parquet(f"{folder}/{STATES}/{batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def newest_state(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Number of the last batch in the newest whole state, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{STATES}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path) or []
    numbers = [int(status.getPath().getParent().getName()) for status in found]
    return max((n for n in numbers if before is None or n < before), default=None)


def read_current(spark: SparkSession, folder: str, keys: list[str], schema: StructType, before: int | None = None) -> DataFrame:
    """The newest logged row of every key, with the columns of ``schema``; ``before`` leaves out states from that batch on."""
    state = newest_state(spark, folder, before)
    try:
        log = spark.read.parquet(folder)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
    if state is not None:
        folded = spark.read.parquet(f"{folder.rstrip('/')}/{STATES}/{state}").withColumn(BATCH_COLUMN, F.lit(state))
        log = log.where(F.col(BATCH_COLUMN) > state).unionByName(folded)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(
        *[
            (F.col(c) if c in keys else F.col(f"_row.{c}")).cast(schema[c].dataType).alias(c)
            for c in schema.fieldNames()
        ]
    )
