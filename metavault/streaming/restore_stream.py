"""Continuously maintained restore status from an arriving attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from metavault.operators.restore_log import GROUP, finish_status, state_aggregates

STATE_SCHEMA = StructType(
    [
        StructField("table_catalog", StringType()),
        StructField("table_schema", StringType()),
        StructField("table_name", StringType()),
        StructField("target_catalog", StringType()),
        StructField("attempts_made", IntegerType()),
        StructField("succeeded", BooleanType()),
        StructField(
            "latest",
            StructType(
                [
                    StructField("neg_attempt", LongType()),
                    StructField("failed", BooleanType()),
                    StructField("error", StringType()),
                ]
            ),
        ),
        StructField("first_attempt_at", TimestampType()),
        StructField("last_attempt_at", TimestampType()),
    ]
)


def restore_state(stream: DataFrame) -> DataFrame:
    """Per table and target: the same aggregates as the batch status, kept in streaming state.

    They are all order-insensitive and ignore exact repeats, so rows may
    arrive late, out of order or twice without changing the result.
    """
    return stream.groupBy(*GROUP).agg(*state_aggregates())


def status_from_state(state: DataFrame) -> DataFrame:
    return finish_status(state)
