"""Incremental backup of a data table by a load-time watermark.

Each run copies the rows whose watermark lies in ``[lower, upper)``, where
``lower`` is the upper bound of the last committed run.  A run writes its
rows into its own folder, named after its lower bound, and only then appends
a progress record.  Readers see committed runs only, so a run stopped midway
leaves nothing visible, and its rerun overwrites the same folder: no row is
lost or doubled whatever stops happen.

Rows may arrive after their range was copied.  :func:`recopy_late` finds such
ranges by their row counts and copies them anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PROGRESS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("lower_micros", LongType()),
        StructField("upper_micros", LongType()),
    ]
)


def _progress_path(root: str) -> str:
    return f"{root.rstrip('/')}/_progress"


def _run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def committed_runs(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """The newest copy of each range (run id, lower and upper bound in microseconds); a handful of rows."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(root)).collect()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return []
        raise
    newest = {}
    for r in sorted(rows, key=lambda r: _copy_number(r.run_id)):
        newest[r.lower_micros] = (r.run_id, r.lower_micros, r.upper_micros)
    return sorted(newest.values(), key=lambda r: r[2])


def _copy_number(run_id: str) -> int:
    return int(run_id.partition("-copy-")[2] or 1)


def backup_increment(source: DataFrame, root: str, watermark: str, upper: datetime | None) -> int | None:
    """Copy the rows loaded since the last committed run and before ``upper`` (all, when None).

    Returns the new committed upper bound in microseconds, or None when there
    was nothing to copy.
    """
    spark = source.sparkSession
    runs = committed_runs(spark, root)
    lower = max((r[2] for r in runs), default=None)
    micros = F.unix_micros(F.col(watermark))
    rows = source if lower is None else source.where(F.col(watermark) >= F.timestamp_micros(F.lit(lower)))
    if upper is not None:
        bound = int(upper.timestamp() * 1_000_000)
        if lower is not None and bound <= lower:
            return None
        rows = rows.where(F.col(watermark) < F.timestamp_micros(F.lit(bound)))
    else:
        latest = rows.agg(F.max(micros)).first()[0]
        if latest is None:
            return None
        bound = latest + 1
        rows = rows.where(F.col(watermark) < F.timestamp_micros(F.lit(bound)))
    run_id = f"from-{'start' if lower is None else lower}"
    rows.write.mode("overwrite").parquet(_run_path(root, run_id))
    _commit(spark, root, (run_id, lower, bound))
    return bound


def _commit(spark: SparkSession, root: str, run: tuple[str, int | None, int]) -> None:
    spark.createDataFrame([run], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(_progress_path(root))


def recopy_late(source: DataFrame, root: str, watermark: str) -> int:
    """Copy each committed range anew that has other than its backed-up number of rows in ``source``; return how many had.

    Rows without a watermark belong to no range.
    """
    spark, runs = source.sparkSession, committed_runs(source.sparkSession, root)
    if not runs:
        return 0
    ends = F.array(*[F.lit(upper) for *_, upper in runs])
    micros = F.unix_micros(F.col(watermark))
    place = F.size(F.filter(ends, lambda end: end <= micros))
    counts = None
    for rows, side in ((source, 1), (read_increments(spark, root, source.schema), -1)):
        part = rows.where(F.col(watermark) < F.timestamp_micros(F.lit(runs[-1][2]))).groupBy(place.alias("place")).agg((F.count("*") * side).alias("n"))
        counts = part if counts is None else counts.union(part)
    # One row per committed run at most.
    late = [r.place for r in counts.groupBy("place").agg(F.sum("n").alias("n")).where("n <> 0").collect()]
    for run_id, lower, upper in (runs[i] for i in late):
        again = f"{run_id.partition('-copy-')[0]}-copy-{_copy_number(run_id) + 1}"
        inside = F.col(watermark) < F.timestamp_micros(F.lit(upper))
        if lower is not None:
            inside = inside & (F.col(watermark) >= F.timestamp_micros(F.lit(lower)))
        source.where(inside).write.mode("overwrite").parquet(_run_path(root, again))
        _commit(spark, root, (again, lower, upper))
    return len(late)


def read_increments(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The snapshot: all committed runs read back with ``schema``."""
    paths = [_run_path(root, r[0]) for r in committed_runs(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])
