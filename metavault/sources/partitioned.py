"""Partitioned data locations: create once, then append by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metavault.session import direct_parts
from metavault.sources.snapshot import DEFAULT_FORMAT

# Files are capped so a hot partition is spread over many files, not one.
MAX_RECORDS_PER_FILE = 5_000_000


def read_partitioned(spark, location: str, schema: StructType, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a partitioned location with the declared schema, in declared column order."""
    df = spark.read.format(fmt).schema(schema).load(location)
    return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring each partition's rows together, so that tasks do not each write a file for every partition.

    Adaptive execution merges small partitions and splits large ones.  However
    many shuffle partitions the session has, tasks don't hold the rows that
    they read before they deal them out.
    """
    parts = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), direct_parts(df.sparkSession))
    return df.hint("rebalance", parts, *[F.col(c) for c in partition_by])


def write_partitioned(df: DataFrame, location: str, partition_by: list[str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Create a new location holding ``df`` partitioned by ``partition_by``.

    Fails, writing nothing, when the location exists.  Returns the rows read
    back with ``df``'s schema, so partition columns keep their types and place.
    """
    (
        by_partition(df, partition_by).write.format(fmt)
        .mode("errorifexists")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .save(location)
    )
    return read_partitioned(df.sparkSession, location, df.schema, fmt)


# Kept by Spark's own streaming file sink; files that it doesn't list are invisible to readers.
SINK_LOG = "_spark_metadata"


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def refuse_sink_log(spark: SparkSession, location: str) -> None:
    """Raise when readers of ``location`` would not see files added to it."""
    if _exists(spark, f"{location.rstrip('/')}/{SINK_LOG}"):
        raise ValueError(f"{location} was written by a streaming file sink; readers see only the files that its {SINK_LOG} lists")


def add_batch(batch: DataFrame, staged: str, location: str, partition_by: list[str]) -> None:
    """Add a batch's rows to a partitioned Parquet location, once however often this runs with the same ``staged`` folder.

    The rows are written to ``staged`` first.  Once they are all there, their
    files are moved to the location under their own names.  A run after a stop
    moves only what is still left.
    """
    spark = batch.sparkSession
    if not _exists(spark, f"{staged}/_SUCCESS"):
        rows = by_partition(batch, partition_by).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        rows.partitionBy(*partition_by).parquet(staged)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    root = new_path(staged)
    system = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    base, files = system.makeQualified(root).toUri().getPath(), system.listFiles(root, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith("part-"):
            target = new_path(location + file.toUri().getPath().removeprefix(base))
            system.mkdirs(target.getParent())
            if not system.rename(file, target):
                raise OSError(f"cannot move {file} to {target}")


def align_by_name(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` from ``df`` by name; raise naming any column found on one side only."""
    have, want = set(df.columns), set(columns)
    if have != want:
        raise ValueError(
            f"columns differ by name: only in the rows {sorted(have - want)}, only in the target {sorted(want - have)}"
        )
    return df.select(*[F.col(f"`{c}`") for c in columns])


def append_rows(
    df: DataFrame, location: str, partition_by: list[str], schema: StructType, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Append ``df`` to an existing partitioned location, matching columns by name.

    Each row lands in the partition of its own values, including partitions
    that already hold files; earlier files are left untouched.
    """
    refuse_sink_log(df.sparkSession, location)
    aligned = align_by_name(df, schema.fieldNames())
    (
        by_partition(aligned, partition_by).write.format(fmt)
        .mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .save(location)
    )
    return read_partitioned(df.sparkSession, location, schema, fmt)
