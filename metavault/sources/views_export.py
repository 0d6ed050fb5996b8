"""Export of view definitions, optionally saved as relation ``HMS_views``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators.filters import KEY
from metavault.sources.snapshot import DEFAULT_FORMAT, write_snapshot


def export_views(
    views: DataFrame, ddl_texts: DataFrame, catalog: str, location: str | None = None, save: bool = False, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Definitions of one catalog's views as (view_schema, view_name, ddl).

    Views without a captured definition (such as temporary views) are left
    out; repeated rows on either side give one output row.  With ``save``
    the rows are written to ``<location>/HMS_views`` and returned read back;
    saving without a location is an error and writes nothing.
    """
    if save and not location:
        raise ValueError("saving the exported views needs a location")
    rows = (
        views.where(F.col("table_catalog") == catalog)
        .select(*KEY)
        .join(ddl_texts.select(*KEY, "ddl"), KEY, "inner")
        .select(F.col("table_schema").alias("view_schema"), F.col("table_name").alias("view_name"), "ddl")
        .distinct()
    )
    return write_snapshot(rows, location, "HMS_views", fmt) if save else rows
