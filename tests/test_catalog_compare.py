"""The whole-catalog comparison agrees with the per-relation drift jobs and with its own verdicts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from metavault.jobs.registry import JOBS
from tests.helpers import data_dir

PER_RELATION = {
    "catalogs": "drift_catalogs",
    "schemata": "drift_schemata",
    "tables": "drift_tables",
    "views": "drift_views",
    "columns": "drift_columns",
    "catalog_privileges": "drift_catalog_privileges",
    "schema_privileges": "drift_schema_privileges",
    "table_privileges": "drift_table_privileges",
}


def test_catalog_drift_matches_relation_jobs_and_verdicts(spark):
    folder = data_dir("sf0.01")
    rows = JOBS["catalog_drift_rows"](spark, folder)
    combined = Counter(
        (r.relation, r.side, r.n) for r in rows.collect()
    )
    for relation, job in PER_RELATION.items():
        single = Counter((relation, r.side, r.n) for r in JOBS[job](spark, folder).select("side", "n").collect())
        assert Counter({k: v for k, v in combined.items() if k[0] == relation}) == single, relation
    totals = {
        (r.relation, r.side): r.total
        for r in rows.groupBy("relation", "side").agg(F.sum("n").alias("total")).collect()
    }
    for v in JOBS["compare_catalog"](spark, folder).collect():
        assert totals.get((v.relation, "backup_only"), 0) == v.missing_rows
        assert totals.get((v.relation, "live_only"), 0) == v.extra_rows
        assert v.backup_rows - v.live_rows == v.missing_rows - v.extra_rows
