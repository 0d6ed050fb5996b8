"""Exact bag reconciliation of two versions of a table.

Both versions are tagged and unioned, then grouped once by every compared
column.  The per-value counts ``b`` (backup) and ``l`` (live) answer every
question at once: drift rows (``b != l``), the bag differences
(``max(b - l, 0)`` copies of a value), and the verdict totals.  Rows are dealt
to tasks by value before they are counted, so a task holds the values of its
part only, and the number of parts grows with the rows.  Very frequent values
are counted where they are read: one in a third of all rows costs one row per
task.

NULL equals NULL (grouping semantics), strings compare exactly, and map
columns compare as sets of entries: they are grouped by their sorted entry
arrays and given back as maps in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from metavault.session import direct_parts, new_run_root

BACKUP_COUNT = "_backup_n"
LIVE_COUNT = "_live_n"

# Copies of one value that one task makes in a row.
REPLICATION_CHUNK = 1_000_000

# Values fall into this many buckets by their hash; those of buckets with more rows than that count as frequent.
VALUE_BUCKETS = 1 << 16
FREQUENT_ROWS = 1_000_000

# Rows whose values one task holds, more or less, while it counts them.
TASK_ROWS = 1_000_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _n(name: str) -> str:
    """A quoted column name; passing names as text saves a JVM round trip per column."""
    return f"`{name}`"


def _has_map(data_type: DataType) -> bool:
    if isinstance(data_type, MapType):
        return True
    if isinstance(data_type, ArrayType):
        return _has_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_has_map(f.dataType) for f in data_type.fields)
    return False


def align_columns(backup: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give ``live`` the column order of ``backup``; raise naming columns found on one side only."""
    b, l = backup.columns, live.columns
    only_b = [c for c in b if c not in l]
    only_l = [c for c in l if c not in b]
    if only_b or only_l:
        raise ValueError(f"compared relations differ in columns: backup only {only_b}, live only {only_l}")
    return backup, live.select(*[_n(c) for c in b])


def _canonical(df: DataFrame) -> tuple[DataFrame, dict[str, DataType]]:
    """Replace top-level map columns by their sorted entry arrays; return the replaced types."""
    maps: dict[str, DataType] = {}
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, MapType):
            maps[field.name] = field.dataType
            cols.append(F.sort_array(F.map_entries(_q(field.name))).alias(field.name))
        elif _has_map(field.dataType):
            raise ValueError(f"column {field.name} nests a map; only top-level maps can be compared")
        else:
            cols.append(_n(field.name))
    return (df.select(*cols) if maps else df), maps


def restore_maps(df: DataFrame, maps: dict[str, DataType]) -> DataFrame:
    """Turn the sorted entry arrays that stand for map columns back into maps."""
    if not maps:
        return df
    return df.select(*[F.map_from_entries(_q(c)).alias(c) if c in maps else _n(c) for c in df.columns])


def tag_sides(backup: DataFrame, live: DataFrame) -> DataFrame:
    """Union the two versions, by name, with one indicator column per side."""
    backup, live = align_columns(backup, live)
    return backup.select("*", F.lit(1).alias(BACKUP_COUNT), F.lit(0).alias(LIVE_COUNT)).unionByName(
        live.select("*", F.lit(0).alias(BACKUP_COUNT), F.lit(1).alias(LIVE_COUNT))
    )


def tag_by_column(df: DataFrame, side_column: str, backup_value: str, live_value: str) -> DataFrame:
    """Tag rows of one table that holds both versions, told apart by ``side_column``.

    Rows with another or NULL side value belong to neither version.  The
    side column itself is dropped.  One scan feeds both sides.
    """
    side = F.col(side_column)
    return df.where(side.isin(backup_value, live_value)).select(
        *[_n(c) for c in df.columns if c != side_column],
        (side == F.lit(backup_value)).cast("int").alias(BACKUP_COUNT),
        (side == F.lit(live_value)).cast("int").alias(LIVE_COUNT),
    )


def value_columns(tagged: DataFrame) -> list[str]:
    return [c for c in tagged.columns if c not in (BACKUP_COUNT, LIVE_COUNT)]


def _dealt(rows: DataFrame, columns: list[str], total: int) -> DataFrame:
    """Deal ``rows`` to tasks by ``columns``, in more parts than the session's setting if ``total`` rows need them.

    No more than ``direct_parts`` are made, whatever the setting, as long as
    twice the usual rows of a part are enough for that.
    """
    direct = direct_parts(rows.sparkSession)
    parts, setting = -(-total // TASK_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max(parts, setting) > direct and total <= 2 * TASK_ROWS * direct:
        return rows.repartition(max(1, min(direct, max(parts, rows.sparkSession.sparkContext.defaultParallelism))), *columns)
    if parts > setting:
        return rows.repartition(parts, *columns)
    return rows.repartition(*columns)


def bag_counts(tagged: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Per distinct value: its count in the backup (``_backup_n``) and live (``_live_n``) versions.

    Map columns stay in their canonical sorted-entry form; callers that show
    values use :func:`drift_from_counts` which turns them back into maps.
    Values that are equal in the columns ``together`` are counted by the same
    task, so that grouping by these columns needs no other shuffle.
    """
    canonical, _ = _canonical(tagged)
    values = [_n(c) for c in value_columns(tagged)]

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*values).agg(F.sum(BACKUP_COUNT).alias(BACKUP_COUNT), F.sum(LIVE_COUNT).alias(LIVE_COUNT))

    dealt = [_n(c) for c in together or value_columns(tagged)]
    bucket = F.pmod(F.xxhash64(*values), F.lit(VALUE_BUCKETS)).alias("_values")
    frequent = canonical.groupBy(bucket).agg(F.count("*").alias("_rows")).where(F.col("_rows") > FREQUENT_ROWS)
    total = tagged.count()
    if frequent.isEmpty():
        return counted(_dealt(canonical, dealt, total))
    path = new_run_root(tagged.sparkSession, "frequent-values")
    frequent.select("_values").write.parquet(path)
    frequent = F.broadcast(tagged.sparkSession.read.parquet(path))
    parted = canonical.select("*", bucket)
    rare = parted.join(frequent, "_values", "left_anti").drop("_values")
    return counted(_dealt(rare, dealt, total)).unionByName(counted(parted.join(frequent, "_values", "left_semi").drop("_values")))


def map_types(tagged: DataFrame) -> dict[str, DataType]:
    """Types of the map columns, by name."""
    return {f.name: f.dataType for f in tagged.schema.fields if isinstance(f.dataType, MapType)}


def drift_from_counts(counts: DataFrame, maps: dict[str, DataType]) -> DataFrame:
    """Rows whose counts differ, with ``side`` and surplus ``n``."""
    b, l = F.col(BACKUP_COUNT), F.col(LIVE_COUNT)
    values = [c for c in counts.columns if c not in (BACKUP_COUNT, LIVE_COUNT)]
    drifted = counts.where(b != l).select(
        *[_n(c) for c in values],
        F.when(b > l, F.lit("backup_only")).otherwise(F.lit("live_only")).alias("side"),
        F.abs(b - l).cast("bigint").alias("n"),
    )
    return restore_maps(drifted, maps)


def drift_tagged(tagged: DataFrame) -> DataFrame:
    return drift_from_counts(bag_counts(tagged), map_types(tagged))


def drift(backup: DataFrame, live: DataFrame) -> DataFrame:
    """Every value whose count differs between the versions, with side and surplus count."""
    return drift_tagged(tag_sides(backup, live))


def replicate(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column.

    Copies are made in chunks that are spread over the tasks, so a very frequent
    value does not load a single one with all of them.
    """
    n, chunk = F.col(count_column).cast("bigint"), F.lit(REPLICATION_CHUNK).cast("bigint")
    others = [_q(c) for c in df.columns if c != count_column]
    chunks = df.select(*others, n.alias("_total"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / chunk) - 1)).alias("_chunk"))
    left = F.least(chunk, F.col("_total") - F.col("_chunk") * chunk)
    return chunks.hint("rebalance").select(*others, F.explode(F.sequence(F.lit(1), left.cast("int"))).alias("_copy")).drop("_copy")


def replay(changes: DataFrame, change_column: str) -> DataFrame:
    """The bag of rows that is left after all changes: each value as often as its changes sum up to."""
    values = [_q(c) for c in changes.columns if c != change_column]
    tagged = changes.select(*values, _q(change_column).alias(BACKUP_COUNT), F.lit(0).alias(LIVE_COUNT))
    left = drift_from_counts(bag_counts(tagged), map_types(tagged))
    return replicate(left.where(F.col("side") == "backup_only").drop("side"), "n")


def _one_side(tagged: DataFrame, side: str) -> DataFrame:
    d = drift_tagged(tagged)
    return replicate(d.where(F.col("side") == side).drop("side"), "n")


def missing_rows_tagged(tagged: DataFrame) -> DataFrame:
    return _one_side(tagged, "backup_only")


def extra_rows_tagged(tagged: DataFrame) -> DataFrame:
    return _one_side(tagged, "live_only")


def missing_rows(backup: DataFrame, live: DataFrame) -> DataFrame:
    """Backup minus live as bags: each value ``max(b - l, 0)`` times; NULL equals NULL."""
    return missing_rows_tagged(tag_sides(backup, live))


def extra_rows(backup: DataFrame, live: DataFrame) -> DataFrame:
    """Live minus backup as bags: each value ``max(l - b, 0)`` times."""
    return extra_rows_tagged(tag_sides(backup, live))


def counts_tagged(tagged: DataFrame) -> DataFrame:
    """Row counts of both versions and whether they match; a single scan, no shuffle of rows."""
    return tagged.agg(
        F.coalesce(F.sum(BACKUP_COUNT), F.lit(0)).cast("bigint").alias("backup_rows"),
        F.coalesce(F.sum(LIVE_COUNT), F.lit(0)).cast("bigint").alias("live_rows"),
    ).withColumn("counts_match", F.col("backup_rows") == F.col("live_rows"))


def compare_counts(backup: DataFrame, live: DataFrame) -> DataFrame:
    """One row: both row counts and whether they match.  A mismatch is a result, not an error."""
    return counts_tagged(tag_sides(backup, live))


def _totals(counts: DataFrame, *group: str) -> list[Column]:
    b, l = F.col(BACKUP_COUNT), F.col(LIVE_COUNT)
    return [
        F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("backup_rows"),
        F.coalesce(F.sum(l), F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce(F.sum(F.greatest(b - l, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(l - b, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    ]


def verdict_tagged(tagged: DataFrame, relation: str) -> DataFrame:
    counts = bag_counts(tagged)
    return counts.agg(*_totals(counts)).select(
        F.lit(relation).alias("relation"),
        "backup_rows",
        "live_rows",
        "missing_rows",
        "extra_rows",
        (F.col("backup_rows") == F.col("live_rows")).alias("counts_match"),
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("content_match"),
    )


def compare_verdict(backup: DataFrame, live: DataFrame, relation: str) -> DataFrame:
    """One verdict row: both counts, the bag-difference totals and whether counts and content match."""
    return verdict_tagged(tag_sides(backup, live), relation)


def drift_by_group_tagged(tagged: DataFrame, group: list[str | Column]) -> DataFrame:
    """Per group (a data partition, an account, a day): both counts and the exact missing and extra totals.

    ``group`` holds column names or expressions over the compared columns;
    every row value belongs to exactly one group, so the totals over all
    groups equal the verdict's.  The second aggregation is map-side combined,
    so a group holding a large share of the rows adds one row per task to
    the shuffle.
    """
    counts = bag_counts(tagged)
    keys = [_q(g) if isinstance(g, str) else g for g in group]
    return (
        counts.groupBy(*keys)
        .agg(*_totals(counts))
        .withColumn("content_match", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
    )


def canonical_row(df: DataFrame, columns: list[str]) -> Column:
    """One struct per row that tells NULL from every value and keeps column positions.

    Each column enters as (is-NULL flag, value) in column order; maps enter as
    their entries sorted by key, each with its own NULL flag, so entry order
    does not matter.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, c in enumerate(columns):
        value = _q(c)
        if isinstance(types[c], MapType):
            value = F.transform(
                F.sort_array(F.map_entries(value)),
                lambda e: F.struct(e["key"].alias("k"), e["value"].isNull().alias("n"), e["value"].alias("v")),
            )
        elif _has_map(types[c]):
            raise ValueError(f"column {c} nests a map; only top-level maps can be fingerprinted")
        fields.append(F.struct(_q(c).isNull().alias("n"), value.alias("v")).alias(f"c{i}"))
    return F.struct(*fields)


def row_fingerprint(row: Column, salt: str) -> Column:
    """A 64-bit hash of a canonical row; different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), row)


# A 64-bit hash is summed as three pieces of at most 22 bits, so the exact
# sums fit a long for up to 2**41 rows per group and side.
_PIECES = ((0, (1 << 22) - 1), (22, (1 << 21) - 1), (43, (1 << 21) - 1))


def _fingerprint_pieces(row: Column) -> list[Column]:
    """Two independent hashes of a canonical row, in pieces that can be summed."""
    hashes = [row_fingerprint(row, salt) for salt in ("fingerprint-1", "fingerprint-2")]
    return [F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(mask)) for h in hashes for shift, mask in _PIECES]


def fingerprint_sums(rows: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Per group its number of rows ``n`` and the sums ``s0``, ``s1``, ... over the columns ``values`` that make up its fingerprint."""
    pieces = [p.alias(f"s{i}") for i, p in enumerate(_fingerprint_pieces(canonical_row(rows, values)))]
    summed = rows.select(*[_q(g) for g in group], *pieces)
    return summed.groupBy(*[_q(g) for g in group]).agg(F.count("*").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(pieces))])


def fingerprint_drift_tagged(tagged: DataFrame, group: list[str]) -> DataFrame:
    """Groups whose two versions differ, found from per-group content fingerprints.

    Each version of a group is summarised by its row count and the exact sums
    of two independent 64-bit row hashes, taken as signed sums (backup minus
    live) of small pieces of each hash, so they are plain long additions that
    never overflow.  Only these numbers are shuffled, a few per group and
    task.  Equal bags always give equal summaries, so a reported group truly
    differs; different bags give equal summaries only if both hash sums
    collide.
    """
    values = value_columns(tagged)
    b, l = F.col(BACKUP_COUNT), F.col(LIVE_COUNT)
    row = canonical_row(tagged, values)
    sign = (b - l).cast("bigint")
    pieces = [p * sign for p in _fingerprint_pieces(row)]
    projected = tagged.select(
        *[_q(g) for g in group], b, l, *[p.alias(f"_p{i}") for i, p in enumerate(pieces)]
    )
    sums = projected.groupBy(*[_q(g) for g in group]).agg(
        F.sum(b).cast("bigint").alias("backup_rows"),
        F.sum(l).cast("bigint").alias("live_rows"),
        *[F.sum(f"_p{i}").alias(f"_s{i}") for i in range(len(pieces))],
    )
    differs = F.col("backup_rows") != F.col("live_rows")
    for i in range(len(pieces)):
        differs = differs | (F.col(f"_s{i}") != 0)
    return sums.where(differs).select(*[_q(g) for g in group], "backup_rows", "live_rows")


def drift_in_flagged_groups(tagged: DataFrame, group: list[str]) -> DataFrame:
    """Drift rows computed exactly, but only inside groups whose fingerprints differ.

    The fingerprint pass shuffles a few numbers per group; the exact pass
    then reads and shuffles only the rows of flagged groups.  When the table
    is stored partitioned by ``group``, the semi-join lets Spark prune the
    unflagged partitions from the second scan.  A group left out has equal
    fingerprints, which for different bags needs two 64-bit hash-sum
    collisions at once.

    The flagged groups are written out first: their size is then known, and
    Spark broadcasts them instead of shuffling the table.  Rows with a NULL in
    ``group`` match no key and are compared if any such group differs.
    """
    spark = tagged.sparkSession
    keys = new_run_root(spark, "flagged-groups")
    fingerprint_drift_tagged(tagged, group).write.parquet(keys)
    # Every group has rows, but Spark prunes partitions only by a table that is filtered.
    flagged = spark.read.parquet(keys).where("backup_rows + live_rows > 0").select(*[_n(g) for g in group])
    columns = [_n(c) for c in tagged.columns]
    narrowed = tagged.join(flagged, group, "left_semi").select(*columns)
    missing = _q(group[0]).isNull()
    for g in group[1:]:
        missing = missing | _q(g).isNull()
    if not flagged.where(missing).isEmpty():
        narrowed = narrowed.unionByName(tagged.where(missing))
    return drift_tagged(narrowed)
