"""Every job that has reference SQL returns the same bag of rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from metavault.jobs import reference_sql, reference_sql_names
from metavault.jobs.registry import JOBS
from tests.helpers import assert_same_bag, data_dir, duckdb_over, duckdb_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_rows(duckdb_over(folder), reference_sql(name))
    assert_same_bag(spark_rows(JOBS[name](spark, folder)), expected)


def test_every_reference_has_a_job():
    assert set(NAMES) <= set(JOBS)
