"""Enrichment joins: locations and definitions onto tables and views, merges and exclusions.

All joins are equi-joins on name columns.  Each right side is first reduced
to one row per key (aggregated captures, last location), so a left join can
never multiply the rows of the left side, and conflicting captures fail the
job instead of duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.operators.filters import ERROR_MARK, KEY, NO_DEFINITION, is_capture_candidate

PAIR = ["table_schema", "table_name"]


def _key_text(columns: list[str]) -> Column:
    return F.concat_ws(".", *[F.coalesce(F.col(c), F.lit("NULL")) for c in columns])


def extract_locations(describe_rows: DataFrame) -> DataFrame:
    """Each described table's location: ``data_type`` of its ``Location`` row with the highest position.

    The detailed section comes after the column rows, so taking the last
    ``Location`` row skips a user column of that name.  Ties on position go
    to the smallest non-NULL text.
    """
    pos = F.col("pos")
    last = F.min(
        F.when(
            pos.isNotNull(),
            F.struct(
                (-pos.cast("bigint")).alias("neg_pos"),
                F.col("data_type").isNull().alias("missing"),
                F.col("data_type").alias("location"),
            ),
        )
    )
    return (
        describe_rows.where(F.col("col_name") == "Location")
        .groupBy(*KEY)
        .agg(last.alias("last"))
        .select(*KEY, F.col("last.location").alias("location"))
    )


def distinct_captures(ddl_texts: DataFrame) -> DataFrame:
    """One definition per key; identical repeats count once, two different texts fail the job."""
    return (
        ddl_texts.groupBy(*KEY)
        .agg(F.min("ddl").alias("_lo"), F.max("ddl").alias("_hi"))
        .select(
            *KEY,
            F.when(
                F.col("_lo") != F.col("_hi"),
                F.raise_error(F.concat(F.lit("conflicting captured definitions for "), _key_text(KEY))),
            )
            .otherwise(F.col("_lo"))
            .cast("string")
            .alias("captured_ddl"),
        )
    )


def _checked(joined: DataFrame) -> DataFrame:
    """Keep all rows, but make every plan read the captured text, which is where conflicts are raised.

    Without this filter a count, or a selection of other columns, drops the
    join and with it the error.
    """
    return joined.where(F.length(F.coalesce("captured_ddl", F.lit(""))) >= 0)


def attach_table_ddl(tables: DataFrame, describe_rows: DataFrame, ddl_texts: DataFrame) -> DataFrame:
    """Give each capture candidate its location and definition, or mark it 'ERROR'.

    Candidates with both get ``storage_sub_directory = location`` and
    ``ddl = definition``; candidates missing either get 'ERROR' and a NULL
    definition.  Other rows keep their storage value and get ``ddl = 'None'``.
    """
    joined = _checked(
        tables.join(extract_locations(describe_rows), KEY, "left").join(distinct_captures(ddl_texts), KEY, "left"))
    candidate = is_capture_candidate()
    captured = F.col("location").isNotNull() & F.col("captured_ddl").isNotNull()
    storage = (
        F.when(candidate & captured, F.col("location"))
        .when(candidate, F.lit(ERROR_MARK))
        .otherwise(F.col("storage_sub_directory"))
    )
    ddl = F.when(candidate & captured, F.col("captured_ddl")).when(candidate, F.lit(None)).otherwise(F.lit(NO_DEFINITION))
    return joined.select(
        *[storage.alias(c) if c == "storage_sub_directory" else f"`{c}`" for c in tables.columns],
        ddl.cast("string").alias("ddl"),
    )


def attach_view_ddl(views: DataFrame, ddl_texts: DataFrame) -> DataFrame:
    """Give each view its captured definition, or 'None' when there is no capture."""
    joined = _checked(views.join(distinct_captures(ddl_texts), KEY, "left"))
    return joined.select(
        *[f"`{c}`" for c in views.columns], F.coalesce(F.col("captured_ddl"), F.lit(NO_DEFINITION)).alias("ddl")
    )


def merge_update(target: DataFrame, updates: DataFrame, keys: list[str], assignments: list[str]) -> DataFrame:
    """Update-only merge: matched target rows take the update's ``assignments`` columns, even NULLs.

    Unmatched target rows stay as they are and unmatched updates are
    ignored, so the result has exactly the target's rows.  A target row that
    matches two or more update rows fails the job.
    """
    reduced = updates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"),
        *[F.first(F.col(c), ignorenulls=False).alias(f"_new_{c}") for c in assignments],
    )
    several = F.raise_error(F.concat(F.lit("several update rows match target key "), _key_text(keys))).cast("boolean")
    # In a filter, so that no selection of columns can drop the check.
    joined = target.join(reduced, keys, "left").where(F.coalesce(F.when(F.col("_matches") > 1, several), F.lit(True)))
    matched = F.col("_matches").isNotNull()
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(*out)


def exclude_pairs(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (table_schema, table_name) is not in ``exclusions``; the catalog is not compared.

    Rows with a NULL schema or name never match and are kept.
    """
    return df.join(exclusions.select(*PAIR), PAIR, "left_anti").select(*[f"`{c}`" for c in df.columns])


def exclude_views(df: DataFrame, views: DataFrame) -> DataFrame:
    """Rows of ``tables`` or ``columns`` that do not belong to a backed-up view (matched on schema and name)."""
    return exclude_pairs(df, views)


def exclude_failed(columns: DataFrame, failures: DataFrame) -> DataFrame:
    """Rows of ``columns`` that do not belong to a table whose capture failed (matched on schema and name)."""
    return exclude_pairs(columns, failures)
