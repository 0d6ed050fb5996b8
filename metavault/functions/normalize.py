"""Comparison normalisation for catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Columns expected to differ between a catalog and its restore; dropped before comparing.
VOLATILE_COLUMNS = (
    "table_catalog",
    "catalog_name",
    "constraint_catalog",
    "unique_constraint_catalog",
    "created",
    "created_by",
    "last_altered",
    "last_altered_by",
    "grantor",
    "comment",
    "table_type",
    "is_insertable_into",
    "storage_sub_directory",
)
# Further columns of the columns relation that a restore may change.
VOLATILE_COLUMN_DETAILS = ("comment", "ordinal_position", "full_data_type")


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn NULL into the text 'None' in string columns, so both spellings of 'no value' compare equal."""
    return df.na.fill("None")


def drop_volatile(df: DataFrame, relation: str, present_in: DataFrame | None = None) -> DataFrame:
    """Drop the columns expected to differ after a restore.

    For the columns relation the comment, position and full type go first.
    The common volatile columns are dropped where ``present_in`` (default:
    ``df`` itself) has them; absent names are ignored.
    """
    if relation == "columns":
        df = df.drop(*VOLATILE_COLUMN_DETAILS)
    reference = df if present_in is None else present_in
    return df.drop(*[c for c in VOLATILE_COLUMNS if c in reference.columns])
