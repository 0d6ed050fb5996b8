"""Summaries of the restore attempt log.

The log holds one row per attempt to create a table in a target catalog:
the table key, ``target_catalog``, ``attempt`` (from 1), ``error`` (NULL on
success) and ``attempted_at``.  A group is one table in one target.  Every
summary uses aggregates that ignore exact repeats (max, min, bool_or), so
repeated log rows change nothing and no de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["table_catalog", "table_schema", "table_name", "target_catalog"]
# One try and four retries.
MAX_ATTEMPTS = 5


def _latest_outcome() -> Column:
    """Smallest of (-attempt, failed, error): the highest attempt, a success there first, then the smallest error."""
    attempt = F.col("attempt")
    return F.min(
        F.when(
            attempt.isNotNull(),
            F.struct(
                (-attempt.cast("bigint")).alias("neg_attempt"),
                F.col("error").isNotNull().alias("failed"),
                F.col("error").alias("error"),
            ),
        )
    )


def state_aggregates() -> list[Column]:
    """Aggregates that summarise one group; usable in batch and in streaming aggregation."""
    return [
        F.max("attempt").alias("attempts_made"),
        F.bool_or(F.col("error").isNull()).alias("succeeded"),
        _latest_outcome().alias("latest"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    ]


def finish_status(state: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Turn aggregated state into the status row of each group."""
    succeeded = F.coalesce(F.col("succeeded"), F.lit(False))
    return state.select(
        *GROUP,
        F.col("attempts_made").cast("int").alias("attempts_made"),
        succeeded.alias("succeeded"),
        F.when(succeeded, F.lit("succeeded"))
        .when(F.col("attempts_made") >= max_attempts, F.lit("exhausted"))
        .otherwise(F.lit("pending"))
        .alias("status"),
        F.col("latest.error").alias("last_error"),
        "first_attempt_at",
        "last_attempt_at",
    )


def restore_status(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each table's current restore state: attempts made, success, last error and timing."""
    return finish_status(attempts.groupBy(*GROUP).agg(*state_aggregates()), max_attempts)


def retry_queue(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Tables that never succeeded and have attempts left, with the number of the next attempt."""
    state = attempts.groupBy(*GROUP).agg(
        F.max("attempt").alias("attempts_made"), F.bool_or(F.col("error").isNull()).alias("resolved")
    )
    return state.where(~F.col("resolved") & (F.col("attempts_made") < max_attempts)).select(
        *GROUP,
        F.col("attempts_made").cast("int").alias("attempts_made"),
        (F.col("attempts_made") + 1).cast("int").alias("next_attempt"),
    )


def latest_failures(attempts: DataFrame) -> DataFrame:
    """Groups whose highest attempt has no success, with the smallest error of that attempt."""
    state = attempts.groupBy(*GROUP).agg(_latest_outcome().alias("latest"))
    return state.where(F.col("latest.failed")).select(*GROUP, F.col("latest.error").alias("error"))


def retry_round_summary(attempts: DataFrame) -> DataFrame:
    """Per attempt number: tables tried, tables that succeeded in it and tables that failed in it."""
    per_try = (
        attempts.where(F.col("attempt").isNotNull())
        .groupBy(*GROUP, "attempt")
        .agg(F.bool_or(F.col("error").isNull()).alias("ok"))
    )
    return (
        per_try.groupBy("attempt")
        .agg(F.count(F.lit(1)).alias("tables_attempted"), F.count_if(F.col("ok")).alias("succeeded"))
        .select(
            F.col("attempt").cast("int").alias("attempt"),
            F.col("tables_attempted").cast("bigint").alias("tables_attempted"),
            F.col("succeeded").cast("bigint").alias("succeeded"),
            (F.col("tables_attempted") - F.col("succeeded")).cast("bigint").alias("failed"),
        )
    )


# Failures further apart than this belong to different incidents.
INCIDENT_GAP_MINUTES = 30


def restore_incidents(attempts: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Group the failures of each target catalog into incidents: none is more than the gap after the one before it.

    Failures within one stretch of the gap's length always belong together.
    Each stretch is first reduced to its earliest and latest failure, and only
    these few rows are put in order, so a target with very many failures loads
    no single task.  Repeated log rows count once.  A table is unresolved if no
    attempt for this target ever succeeded; of equally frequent errors the
    smallest text is the main one.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("attempted_at")
    failures = attempts.where(F.col("error").isNotNull()).select(*GROUP, "attempt", "error", "attempted_at", F.floor(micros / gap).alias("stretch")).distinct()

    within = Window.partitionBy("target_catalog").orderBy("stretch")
    stretches = attempts.where(F.col("error").isNotNull()).groupBy("target_catalog", F.floor(micros / gap).alias("stretch")).agg(
        F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"))
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(within))
    begins = stretches.withColumn("begin", F.when(since.isNull() | (since > gap), F.col("first")))
    incidents = begins.select("target_catalog", "stretch", F.last("begin", ignorenulls=True).over(within).alias("started_at"))

    resolved = attempts.where(F.col("error").isNull()).select(*GROUP, F.lit(True).alias("resolved")).distinct()
    errors = failures.join(incidents, ["target_catalog", "stretch"]).groupBy(*GROUP, "started_at", "error").agg(
        F.count("*").alias("n"), F.max("attempted_at").alias("ended_at")).join(resolved, GROUP, "left")
    table = F.struct(*[c for c in GROUP if c != "target_catalog"])
    totals = errors.groupBy("target_catalog", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("n").alias("failures"), F.count_distinct(table).alias("tables"),
        F.count_distinct(F.when(F.col("resolved").isNull(), table)).alias("unresolved_tables"))
    main = errors.groupBy("target_catalog", "started_at", "error").agg(F.sum("n").alias("n")).groupBy("target_catalog", "started_at").agg(
        F.min(F.struct(-F.col("n"), "error")).alias("main"))
    return totals.join(main, ["target_catalog", "started_at"]).select(
        "target_catalog", "started_at", "ended_at", "failures", "tables", "unresolved_tables", F.col("main.error").alias("main_error"))
