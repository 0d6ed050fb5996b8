"""Tell renamed tables from dropped ones by their columns.

A table that vanished and one that appeared are taken for the same table if most
of their columns are alike.  Tables with exactly the same columns are paired by
name first, without comparing each with each.  For the others, columns are put
in order from rare to common.  Two sets that are alike enough must share one of
their first few columns, so only tables that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metavault.operators.filters import INFORMATION_SCHEMA, KEY
from metavault.session import checkpoint_root

#: Least share of columns, in percent, that a renamed table has in common with its earlier self.
LEAST_ALIKE = 80

_KIND = ["table_catalog", "table_type"]


def _stored_tables(objects: DataFrame) -> DataFrame:
    return objects.where((F.col("table_type") != "VIEW") & (F.col("table_schema") != INFORMATION_SCHEMA))


def _with_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each table with the sorted set of its column names and types."""
    pairs = columns.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("column_name", "full_data_type"))).alias("columns"))
    return tables.select(*KEY, "table_type").distinct().join(pairs, KEY, "left")


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed({"table_schema": f"{side}_schema", "table_name": f"{side}_name"})


def _prefixes(tables: DataFrame, common: DataFrame) -> DataFrame:
    """Tables with as many of their rarest columns as any table that is alike enough must share one of."""
    ranked = tables.select("*", F.explode("columns").alias("c")).join(common, "c").groupBy(*[c for c in tables.columns if c != "columns"]).agg(
        F.first("columns").alias("columns"), F.sort_array(F.collect_list(F.struct("n", "c"))).alias("ranked"))
    size = F.size("columns")
    return ranked.withColumn("ranked", F.slice("ranked", F.lit(1), size - F.ceil(size * LEAST_ALIKE / 100.0 - 1e-6).cast("int") + 1))


def _alike(old: DataFrame, new: DataFrame) -> DataFrame:
    """All pairs of tables of one kind that have at least LEAST_ALIKE percent of their columns in common."""
    common = old.select("columns").unionAll(new.select("columns")).select(F.explode("columns").alias("c")).groupBy("c").agg(F.count("*").alias("n"))
    left, right = (
        _prefixes(df, common).select("*", F.explode("ranked").alias("token")).withColumnsRenamed({"columns": f"{side}_columns", "ranked": f"{side}_ranked"})
        for df, side in ((old, "old"), (new, "new")))
    smaller, larger = (f(F.size("old_columns"), F.size("new_columns")) for f in (F.least, F.greatest))
    # A pair that shares several of these columns counts at the first one.
    once = F.array_min(F.array_intersect("old_ranked", "new_ranked")) == F.col("token")
    both = F.size(F.array_intersect("old_columns", "new_columns"))
    either = F.size("old_columns") + F.size("new_columns") - both
    return (
        left.join(right, [*_KIND, "token"]).where((smaller * 100 >= larger * LEAST_ALIKE) & once).where(both * 100 >= either * LEAST_ALIKE)
        .select("table_catalog", "old_schema", "old_name", "new_schema", "new_name", (both / either).alias("similarity")))


def _best_first(pairs: DataFrame) -> DataFrame:
    """Take pairs from the most similar down, each table at most once.

    A pair that is the best of both its tables is taken whatever else there is,
    so each turn takes all such pairs at once.
    """
    checkpoint_root(pairs.sparkSession)
    old, new = ["table_catalog", "old_schema", "old_name"], ["table_catalog", "new_schema", "new_name"]
    order = F.struct(-F.col("similarity"), "old_schema", "old_name", "new_schema", "new_name")
    best = lambda side: F.min("place").over(Window.partitionBy(*side))
    left, taken = pairs.withColumn("place", order).checkpoint(), pairs.limit(0)
    while not left.isEmpty():
        picked = left.select("*", best(old).alias("a"), best(new).alias("b")).where("place = a and place = b").select(*pairs.columns).checkpoint()
        taken = taken.union(picked)
        left = left.join(picked.select(*old), old, "left_anti").join(picked.select(*new), new, "left_anti").checkpoint()
    return taken


def vanished_tables(earlier: DataFrame, earlier_columns: DataFrame, later: DataFrame, later_columns: DataFrame) -> DataFrame:
    """What became of each table that only the earlier of two backups has.

    Returns its KEY with ``new_schema``, ``new_name`` and ``similarity`` of the
    table that it was renamed to, all NULL for a dropped one.  Tables of the
    catalogs in the later backup count, but no views and no information schema.
    Only a table of the same catalog and type can be the new one.  Of equally
    similar pairs the first by old, then new name is taken.
    """
    catalogs = later.select("table_catalog").distinct()
    gone = _stored_tables(earlier).join(catalogs, "table_catalog", "left_semi").join(later.select(*KEY), KEY, "left_anti")
    come = _stored_tables(later).join(earlier.select(*KEY), KEY, "left_anti")
    old, new = _named(_with_columns(gone, earlier_columns), "old"), _named(_with_columns(come, later_columns), "new")

    place = lambda side: F.row_number().over(Window.partitionBy(*_KIND, "columns").orderBy(f"{side}_schema", f"{side}_name"))
    same = old.where("columns is not null").withColumn("place", place("old")).join(
        new.where("columns is not null").withColumn("place", place("new")), [*_KIND, "columns", "place"]
    ).select("table_catalog", "old_schema", "old_name", "new_schema", "new_name", F.lit(1.0).alias("similarity"))
    rest = [df.join(same.select("table_catalog", f"{side}_schema", f"{side}_name"), ["table_catalog", f"{side}_schema", f"{side}_name"], "left_anti")
            for df, side in ((old, "old"), (new, "new"))]
    matches = same.union(_best_first(_alike(*rest)))
    found = old.join(matches, ["table_catalog", "old_schema", "old_name"], "left")
    return found.select("table_catalog", F.col("old_schema").alias("table_schema"), F.col("old_name").alias("table_name"), "new_schema", "new_name", "similarity")
