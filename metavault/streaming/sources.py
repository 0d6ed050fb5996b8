"""Streaming file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metavault.session import local_path


# Bounds each micro-batch so a large backlog is worked off in several batches.
MAX_FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream, at most ``max_files_per_trigger`` per batch.

    A path naming a single file is turned into a one-file glob, which the
    streaming file source accepts where it rejects a plain file path.
    """
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
