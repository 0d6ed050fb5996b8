"""Small profiles of a table's partitions, to compare a later version with a backup without its rows.

A profile holds a partition's row count, a theta sketch of its distinct rows and
a quantile sketch of one amount.  Its size is bounded however many rows there
are, and partial sketches are merged, so a large partition loads no single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.operators.reconcile import canonical_row, row_fingerprint

#: Rows kept by a theta sketch, as a power of two: estimates stay within 2 % of the distinct rows of both versions.
KEPT_ROWS_LOG2 = 16
#: Accuracy of a quantile sketch: ranks stay well within one percentage point.
QUANTILE_K = 800

QUANTILES = {"median": 0.5, "p95": 0.95}


def _shift(amounts: DataFrame, amount: str) -> tuple[str, Decimal]:
    """Type of the amount column, and one unit of its last digit."""
    kind = amounts.schema[amount].dataType
    if not hasattr(kind, "scale") or kind.precision > 18:
        raise ValueError(f"column {amount} must be a decimal of at most 18 digits, not {kind.simpleString()}")
    return kind.simpleString(), Decimal(1).scaleb(-kind.scale)


def partition_profile(rows: DataFrame, group: list[str], amount: str) -> DataFrame:
    """One row per partition: ``rows``, ``distinct_rows`` and ``amounts`` (both sketches; the latter NULL without amounts).

    Rows are told apart by all columns; NULL equals NULL and the order of map
    entries does not matter.  ``amount`` is a decimal column, kept to the last digit.
    """
    _, unit = _shift(rows, amount)
    whole = (F.col(f"`{amount}`") / F.lit(unit)).cast("bigint")
    seen = rows.select(*[F.col(f"`{g}`") for g in group], row_fingerprint(canonical_row(rows, rows.columns), "profile").alias("_row"), whole.alias("_amount"))
    return seen.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("_row", KEPT_ROWS_LOG2).alias("distinct_rows"),
        F.when(F.count("_amount") > 0, F.kll_sketch_agg_bigint("_amount", QUANTILE_K)).alias("amounts"))


def _only_in(one: Column, other: Column) -> Column:
    """Estimated distinct rows that only the first of two sketches has seen; a missing sketch has seen none."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_difference(one, other)), F.theta_sketch_estimate(one), F.lit(0)).cast("bigint")


def profile_drift(profile: DataFrame, live: DataFrame, group: list[str], amount: str) -> DataFrame:
    """Compare a stored profile with the live rows: one row per partition of either.

    ``backup_rows`` and ``live_rows`` are exact.  ``missing_values`` and
    ``extra_values`` estimate the distinct rows that only the backup or only the
    live version has, and are 0 for equal versions.  The quantiles are amounts
    that occur in that version, NULL where it has none.
    """
    kind, unit = _shift(live, amount)
    sides = {"backup": profile, "live": partition_profile(live, group, amount)}
    both = None
    for side, df in sides.items():
        part = df.withColumn("_side", F.lit(side))
        both = part if both is None else both.unionByName(part)
    parts = ["rows", "distinct_rows", "amounts"]
    beside = both.groupBy(*group).agg(*[F.max(F.when(F.col("_side") == side, F.col(p))).alias(f"{side}_{p}") for side in sides for p in parts])
    quantile = lambda side, at: (F.kll_sketch_get_quantile_bigint(f"{side}_amounts", F.lit(at)).cast("decimal(18,0)") * F.lit(unit)).cast(kind)
    return beside.select(
        *group,
        *[F.coalesce(f"{side}_rows", F.lit(0)).cast("bigint").alias(f"{side}_rows") for side in sides],
        _only_in(F.col("backup_distinct_rows"), F.col("live_distinct_rows")).alias("missing_values"),
        _only_in(F.col("live_distinct_rows"), F.col("backup_distinct_rows")).alias("extra_values"),
        *[quantile(side, at).alias(f"{side}_{name}") for name, at in QUANTILES.items() for side in sides])
