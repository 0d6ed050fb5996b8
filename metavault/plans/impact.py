"""What a restore breaks: the views that need something it can't bring back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators.filters import INFORMATION_SCHEMA, KEY
from metavault.plans.restore import planned_tables
from metavault.plans.views import defined_views, full_name_references
from metavault.session import checkpoint_root

_LOST = ["lost_catalog", "lost_schema", "lost_name"]
_READ = ["ref_catalog", "ref_schema", "ref_name"]


def lost_objects(objects: DataFrame, views: DataFrame) -> DataFrame:
    """User tables and views for which neither the restore plan nor the views' definitions give a create statement."""
    restored = planned_tables(objects).select(*KEY).union(defined_views(views).select(*KEY))
    return objects.where(F.col("table_schema") != INFORMATION_SCHEMA).join(restored, KEY, "left_anti").dropDuplicates(KEY)


def views_broken_by_restore(objects: DataFrame, views: DataFrame) -> DataFrame:
    """One row per view with a definition and lost object that it needs, itself or through other views.

    ``objects`` holds the backed-up tables relation with locations and
    definitions, ``views`` the definitions of its views, both of any number of
    catalogs.  ``distance`` is the fewest reads from the view to the object, 1
    if it reads it directly.  Each turn goes one read further back from the lost
    objects and keeps pairs not seen before, so rings of views come to an end.
    """
    checkpoint_root(objects.sparkSession)
    own = defined_views(views)
    known = objects.where(F.col("table_schema") != INFORMATION_SCHEMA).select(*KEY).distinct()
    named = known.select(*[F.lower(k).alias(r) for k, r in zip(KEY, _READ)], *[F.col(k).alias(f"_{r}") for k, r in zip(KEY, _READ)])
    itself = F.struct(*KEY) == F.struct(*[f"_{r}" for r in _READ])
    reads = full_name_references(own).distinct().join(named, _READ).where(~itself).select(*KEY, *[F.col(f"_{r}").alias(r) for r in _READ]).checkpoint()

    lost = lost_objects(objects, views).select(
        *[F.col(k).alias(x) for k, x in zip(KEY, _LOST)], F.col("table_type").alias("lost_type"),
        F.coalesce(F.col("storage_sub_directory") == "ERROR", F.lit(False)).alias("capture_failed"))
    pairs = reads.withColumnsRenamed(dict(zip(_READ, _LOST))).join(lost.select(*_LOST), _LOST, "left_semi")
    newest = pairs.select(*KEY, *_LOST, F.lit(1).alias("distance")).checkpoint()
    found, distance = newest, 1
    while not newest.isEmpty():
        distance += 1
        through = newest.select(*[F.col(k).alias(r) for k, r in zip(KEY, _READ)], *_LOST)
        further = reads.join(through, _READ).select(*KEY, *_LOST).distinct().join(found, [*KEY, *_LOST], "left_anti")
        newest = further.select(*KEY, *_LOST, F.lit(distance).alias("distance")).checkpoint()
        found = found.union(newest)
    return found.join(lost, _LOST).select(*KEY, *_LOST, "lost_type", "capture_failed", "distance")
