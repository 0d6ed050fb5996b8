"""Streaming jobs: the given tables are read as arriving files and processed until caught up.

Each job starts its query with an available-now trigger, waits for it to
finish and returns the maintained result read back from its sink.  The same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.jobs.ledger import LEDGER, PARTITION_COLUMNS
from metavault.operators.restore_log import GROUP
from metavault.session import new_run_root
from metavault.sources.partitioned import read_partitioned
from metavault.sources.tables import read_table
from metavault.streaming import ledger_stream, restore_stream, state_log
from metavault.streaming.sources import file_stream


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema)


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving primary ledger rows to a location partitioned by year and month; read it back."""
    stream = _source(spark, data_dir, LEDGER)
    primary = stream.where(F.col("site") == "primary").drop("site")
    root = new_run_root(spark, "ledger-stream")
    query = ledger_stream.ingest(primary, f"{root}/data", f"{root}/checkpoint", PARTITION_COLUMNS)
    query.awaitTermination()
    return read_partitioned(spark, f"{root}/data", primary.schema)


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per site, year and month, maintained as ledger rows arrive."""
    stream = _source(spark, data_dir, LEDGER)
    root = new_run_root(spark, "partition-counts")
    query = state_log.write_updates(ledger_stream.partition_counts(stream), f"{root}/log", f"{root}/checkpoint", ledger_stream.PARTITION_COUNT_KEYS)
    query.awaitTermination()
    schema = ledger_stream.partition_counts_schema(stream.schema)
    return state_log.read_current(spark, f"{root}/log", ledger_stream.PARTITION_COUNT_KEYS, schema)


def stream_restore_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's restore state, maintained as attempt-log rows arrive."""
    stream = _source(spark, data_dir, "restore_attempts")
    root = new_run_root(spark, "restore-status")
    query = state_log.write_updates(restore_stream.restore_state(stream), f"{root}/log", f"{root}/checkpoint", GROUP)
    query.awaitTermination()
    state = state_log.read_current(spark, f"{root}/log", GROUP, restore_stream.STATE_SCHEMA)
    return restore_stream.status_from_state(state)
