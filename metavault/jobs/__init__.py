"""Ready-to-run jobs over a metadata dump folder.

Each job takes ``(spark, data_dir)``: it reads the relations it needs from
``data_dir``, picks its parameters from the data and returns the result as a
DataFrame without collecting it.  Jobs that write put their output in a new
folder below the session's checkpoint root.

Catalog jobs work on one source catalog and its restored replica, named
``<catalog>_dr``; :func:`metavault.jobs.params.source_catalog` picks the first
such catalog by name.  Several jobs have reference SQL in a ``.sql`` file of
the same name beside this package's modules; the tests run it in DuckDB over
the same Parquet files and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL stored beside the jobs as ``sql/<name>.sql``."""
    return resources.files("metavault.jobs").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("metavault.jobs").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
