"""Every job runs as built-in Spark operators: no Python UDF nodes in any physical plan."""

from __future__ import annotations

import contextlib
import io

import pytest

from metavault.jobs.registry import JOBS
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    plan = text.getvalue()
    assert "Physical Plan" in plan
    assert not any(node in plan for node in PYTHON_NODES), plan
