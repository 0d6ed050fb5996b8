"""Snapshot relations: one folder per relation below a backup root.

Parquet has no transaction log, so overwriting a folder that the written
rows are read from would destroy the input before it is read.  Writers here
refuse such destinations instead.  A snapshot is replaced relation by
relation; give each backup its own root when an atomic set is needed.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import is_instance_of
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


def relation_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _qualified(spark: SparkSession, path) -> str:
    """A path with scheme and authority as its file system names it; symbolic links of local ones resolved."""
    jvm = spark._jvm
    path = path if not isinstance(path, str) else jvm.org.apache.hadoop.fs.Path(path)
    full = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path)
    uri = full.toUri()
    return "file:" + os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else full.toString().rstrip("/")


FILE_TABLE = "org.apache.spark.sql.execution.datasources.v2.FileTable"


def _items(sequence) -> list:
    """Items of a Scala sequence."""
    return [sequence.apply(i) for i in range(sequence.size())]


def input_roots(df: DataFrame) -> list[str]:
    """The paths that the rows of ``df`` are read from, as given to the reader: a few, however many files they hold.

    Subqueries count too.  A source that may hold files but doesn't tell which is an error.
    """
    plan = df._jdf.queryExecution().analyzed()
    roots = []
    for leaf in [x for part in [plan, *_items(plan.subqueriesAll())] for x in _items(part.collectLeaves())]:
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots += _items(leaf.relation().location().rootPaths())
        elif kind == "HiveTableRelation":
            roots.append(df.sparkSession._jvm.org.apache.hadoop.fs.Path(leaf.tableMeta().location()))
        elif kind == "DataSourceV2Relation":
            if not is_instance_of(df.sparkSession._sc._gateway, leaf.table(), FILE_TABLE):
                raise ValueError(f"cannot tell which files {leaf.table().name()} is read from")
            roots += _items(leaf.table().fileIndex().rootPaths())
    return [_qualified(df.sparkSession, root) for root in roots]


def refuse_own_inputs(df: DataFrame, destination: str) -> None:
    """Raise when ``destination`` holds, or lies in, a path that ``df`` reads."""
    target = _qualified(df.sparkSession, destination)
    for root in input_roots(df):
        if (root + "/").startswith(target + "/") or (target + "/").startswith(root + "/"):
            raise ValueError(f"refusing to write {destination}: the rows are read from {root}")


def read_snapshot(
    spark: SparkSession, root: str, name: str, fmt: str = DEFAULT_FORMAT, schema: StructType | None = None
) -> DataFrame:
    """Read one snapshot relation by path, with an explicit schema when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(relation_path(root, name))
    return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()]) if schema is not None else df


def has_relation(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a snapshot relation stands under ``root``."""
    try:
        read_snapshot(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_snapshot(df: DataFrame, root: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace ``<root>/<name>`` with the rows of ``df`` and return them read back by path."""
    destination = relation_path(root, name)
    refuse_own_inputs(df, destination)
    df.write.format(fmt).mode("overwrite").save(destination)
    return read_snapshot(df.sparkSession, root, name, fmt, df.schema)


# Independent relation writes submitted at once; each is its own distributed job.
CONCURRENT_WRITES = 4


def write_snapshots(relations: dict[str, DataFrame], root: str, fmt: str = DEFAULT_FORMAT) -> dict[str, DataFrame]:
    """Write several relations under ``root`` concurrently; return each read back by path.

    The writes are independent Spark jobs submitted from a few driver
    threads, so small relations do not wait for each other and large ones
    share the cluster.  Any failed write raises after all have finished.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(write_snapshot, df, root, name, fmt) for name, df in relations.items()}
        return {name: future.result() for name, future in futures.items()}


def scope_rows(df: DataFrame, catalog: str) -> DataFrame:
    """Keep the rows of one catalog, by ``table_catalog`` or ``catalog_name``."""
    for column in ("table_catalog", "catalog_name"):
        if column in df.columns:
            return df.where(F.col(column) == F.lit(catalog))
    raise ValueError(f"relation has neither table_catalog nor catalog_name: {df.columns}")


# Relations the backup writes through their own enrichment steps.
SPECIALLY_HANDLED = ("catalogs", "schemata", "tables", "views")


def snapshot_relations(
    relations: dict[str, DataFrame],
    catalog: str,
    root: str,
    exclude: tuple[str, ...] = SPECIALLY_HANDLED,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Copy one catalog's rows of every relation not in ``exclude`` to ``<root>/<relation>``.

    Returns one row per written relation with the number of rows read back
    from the written copy.  Each write is one distributed job; empty
    relations are still written with their schema.
    """
    chosen = {name: scope_rows(df, catalog) for name, df in sorted(relations.items()) if name not in exclude}
    written = write_snapshots(chosen, root, fmt)
    counted = [
        df.groupBy().count().select(F.lit(name).alias("relation"), F.col("count").alias("rows"))
        for name, df in written.items()
    ]
    if not counted:
        spark = next(iter(relations.values())).sparkSession
        return spark.createDataFrame([], "relation string, rows bigint")
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result
