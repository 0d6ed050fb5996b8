"""Compare a restored catalog with the backup of its source.

First a gate: the information-schema relation names must match on both
sides.  Then each relation gets the comparison rules below and an exact bag
comparison, giving one verdict row and a drift table per relation.

Rules, after NULL strings become 'None' on both sides:

* tables: live information_schema rows are removed; the backup drops
  ``ddl`` and rows of backed-up views;
* views: live information_schema rows are removed; the backup drops ``ddl``;
* columns: comment, position and full type are dropped; live
  information_schema rows are removed; the backup loses rows of failed
  captures and of views;
* every relation: the volatile columns present on the live side are dropped.

The exclusions are one-sided by default, as a restore only brings back
external tables; ``symmetric=True`` applies each row exclusion to both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from metavault.functions.normalize import VOLATILE_COLUMN_DETAILS, VOLATILE_COLUMNS, normalize_nulls
from metavault.operators import reconcile
from metavault.operators.catalog_audit import compare_relation_sets
from metavault.operators.enrich import exclude_failed, exclude_views
from metavault.operators.filters import INFORMATION_SCHEMA, capture_failures


class GateFailure(Exception):
    """The two sides do not list the same information-schema relations."""


def comparison_pair(
    relation: str,
    backup: DataFrame,
    live: DataFrame,
    backup_views: DataFrame | None = None,
    backup_failures: DataFrame | None = None,
    symmetric: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply the comparison rules of ``relation`` and return the two sides to compare."""
    b, l = normalize_nulls(backup), normalize_nulls(live)
    user = F.col("table_schema") != INFORMATION_SCHEMA
    views = normalize_nulls(backup_views) if backup_views is not None else None
    if relation in ("tables", "views", "columns"):
        l = l.where(user)
        if symmetric:
            b = b.where(user)
    if relation in ("tables", "views"):
        b, l = b.drop("ddl"), l.drop("ddl")
    if relation == "columns":
        b, l = b.drop(*VOLATILE_COLUMN_DETAILS), l.drop(*VOLATILE_COLUMN_DETAILS)
        if backup_failures is not None:
            b = exclude_failed(b, backup_failures)
            if symmetric:
                l = exclude_failed(l, backup_failures)
    if relation in ("tables", "columns") and views is not None:
        b = exclude_views(b, views)
        if symmetric:
            l = exclude_views(l, views)
    volatile = [c for c in VOLATILE_COLUMNS if c in l.columns]
    return b.drop(*volatile), l.drop(*volatile)


def relation_drift(relation: str, backup: DataFrame, live: DataFrame, **rules) -> DataFrame:
    """Drift rows (compared columns, side, n) of one relation under its comparison rules."""
    b, l = comparison_pair(relation, backup, live, **rules)
    return reconcile.drift(b, l)


# Row text used to compare relations of different shapes in one grouped pass:
# NULLs are kept as JSON nulls and timestamps keep their microseconds, so
# equal text means equal rows. Columns go by name, whatever their order.
ROW_TEXT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_text(df: DataFrame) -> Column:
    """A row as JSON, with columns in order of name and map entries in order of key."""
    values = [
        F.sort_array(F.map_entries(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f"`{f.name}`")
        for f in sorted(df.schema.fields, key=lambda f: f.name)
    ]
    return F.to_json(F.struct(*values), ROW_TEXT_OPTIONS)


def compare_catalog(
    snapshot: dict[str, DataFrame],
    live: dict[str, DataFrame],
    live_relation_names: DataFrame,
    symmetric: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Gate on relation names, then give one verdict row per relation and all drift rows.

    ``snapshot`` holds the backed-up relations (tables and views enriched),
    ``live`` the relations of the restored catalog, ``live_relation_names``
    the live information-schema relation names (column ``relation_name``).
    Raises :class:`GateFailure` listing the names found on one side only;
    only those few names reach the driver.  Every relation of the snapshot is
    compared; one that ``live`` lacks, or a column found on one side only, is
    an error that names it.

    Every relation's compared rows are turned into row text and all
    relations are counted in one grouped aggregate, so a whole catalog is
    compared with a single shuffle.  The drift table has ``relation``,
    ``row`` (the compared values as JSON), ``side`` and ``n``.
    """
    gate = compare_relation_sets(live_relation_names, snapshot["tables"])
    differing = gate.collect()
    if differing:
        listed = ", ".join(f"{r.relation_name} ({r.side})" for r in differing)
        raise GateFailure(f"information-schema relations differ: {listed}")
    relations = sorted(snapshot)
    absent = [r for r in relations if r not in live]
    if absent:
        raise GateFailure(f"backed-up relations that the live catalog lacks: {', '.join(absent)}")
    failures = capture_failures(snapshot["tables"])
    tagged = None
    for relation in relations:
        b, l = comparison_pair(
            relation,
            snapshot[relation],
            live[relation],
            backup_views=snapshot["views"],
            backup_failures=failures,
            symmetric=symmetric,
        )
        try:
            b, l = reconcile.align_columns(b, l)
        except ValueError as error:
            raise ValueError(f"{relation}: {error}") from error
        name = F.lit(relation).alias("relation")
        part = b.select(name, row_text(b).alias("row"), F.lit(1).alias("nb"), F.lit(0).alias("nl")).unionByName(
            l.select(name, row_text(l).alias("row"), F.lit(0).alias("nb"), F.lit(1).alias("nl"))
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("relation", "row").agg(F.sum("nb").alias("nb"), F.sum("nl").alias("nl"))
    nb, nl = F.col("nb"), F.col("nl")
    present = live_relation_names.sparkSession.createDataFrame([(r,) for r in relations], "relation string")
    totals = counts.groupBy("relation").agg(
        F.sum(nb).alias("backup_rows"),
        F.sum(nl).alias("live_rows"),
        F.sum(F.greatest(nb - nl, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(nl - nb, F.lit(0))).alias("extra_rows"),
    )
    verdicts = present.join(totals, "relation", "left").select(
        "relation",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("backup_rows", "live_rows", "missing_rows", "extra_rows")
        ],
    )
    verdicts = verdicts.withColumn("counts_match", F.col("backup_rows") == F.col("live_rows")).withColumn(
        "content_match", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    )
    drift = counts.where(nb != nl).select(
        "relation",
        "row",
        F.when(nb > nl, F.lit("backup_only")).otherwise(F.lit("live_only")).alias("side"),
        F.abs(nb - nl).cast("bigint").alias("n"),
    )
    return verdicts, drift
