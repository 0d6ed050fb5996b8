"""Snapshot, partitioned and incremental writers on small tables written to a test folder."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest

from metavault.plans import backup, ledger_backup
from metavault.sources import partitioned, snapshot
from metavault.sources.views_export import export_views

LEDGER = "entry_id bigint, memo string, tags map<string,string>, loaded_at timestamp, year int, month int"


def bag(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect())


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def row(i, day, year=2026, month=1, memo="m"):
    """A made-up ledger row for the test."""
    return (i, memo, {"k": str(i)} if i % 2 else None, dt.datetime(2026, 1, 1) + dt.timedelta(days=day), year, month)


def test_write_snapshot_replaces_and_refuses_own_inputs(spark, tmp_path):
    root = str(tmp_path / "root")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, name string")
    snapshot.write_snapshot(first, root, "rel")
    second = spark.createDataFrame([(3, "c")], "id int, name string")
    back = snapshot.write_snapshot(second, root, "rel")
    assert bag(back) == Counter({(3, "c"): 1})
    stored = snapshot.read_snapshot(spark, root, "rel")
    with pytest.raises(ValueError, match="refusing"):
        snapshot.write_snapshot(stored.where("id > 0"), root, "rel")
    assert bag(snapshot.read_snapshot(spark, root, "rel")) == Counter({(3, "c"): 1})


def test_empty_relation_is_written_with_its_schema(spark, tmp_path):
    empty = spark.createDataFrame([], "id int, name string")
    back = snapshot.write_snapshot(empty, str(tmp_path), "rel")
    assert back.count() == 0 and back.columns == ["id", "name"]


def test_write_partitioned_refuses_existing_location(spark, tmp_path):
    location = str(tmp_path / "loc")
    rows = ledger(spark, [row(1, 0), row(1, 0), row(2, 40, month=2), (3, None, None, dt.datetime(2026, 3, 1), 2026, 3)])
    back = partitioned.write_partitioned(rows, location, ["year", "month"])
    assert back.dtypes == rows.dtypes
    assert bag(back) == bag(rows)
    with pytest.raises(Exception):
        partitioned.write_partitioned(rows, location, ["year", "month"])
    assert bag(partitioned.read_partitioned(spark, location, rows.schema)) == bag(rows)


def test_rows_of_a_partition_meet_in_parts_that_are_written_directly(spark, capsys):
    """Over 200 parts a task would hold all rows that it reads before it writes them to their parts."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for asked, parts in ((400, 200), (12, 12)):
            spark.conf.set("spark.sql.shuffle.partitions", str(asked))
            partitioned.by_partition(ledger(spark, [row(1, 0)]), ["year", "month"]).explain()
            assert re.search(rf"hashpartitioning\(year#\d+, month#\d+, {parts}\), REBALANCE", capsys.readouterr().out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_append_rows_by_name_into_existing_partitions(spark, tmp_path):
    location = str(tmp_path / "loc")
    early = ledger(spark, [row(1, 0), row(2, 1)])
    late = ledger(spark, [row(3, 500), row(3, 500), row(4, 600, month=2)])
    partitioned.write_partitioned(early, location, ["year", "month"])
    files_before = sorted(os.listdir(os.path.join(location, "year=2026", "month=1")))
    back = partitioned.append_rows(late.select(*reversed(late.columns)), location, ["year", "month"], early.schema)
    assert bag(back) == bag(early) + bag(late)
    files_after = os.listdir(os.path.join(location, "year=2026", "month=1"))
    assert set(files_before) <= set(files_after)
    with pytest.raises(ValueError, match="only in the rows"):
        partitioned.append_rows(late.withColumnRenamed("memo", "note"), location, ["year", "month"], early.schema)


def test_incremental_backup_survives_a_stop_before_commit(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "inc")
    source = ledger(spark, [row(1, 0), row(2, 10), row(2, 10), row(3, 300), row(4, 400)])
    cutoff = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    ledger_backup.backup_increment(source, root, "loaded_at", upper=cutoff)

    real_create = spark.createDataFrame

    def stop_before_commit(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(spark, "createDataFrame", stop_before_commit)
    with pytest.raises(RuntimeError):
        ledger_backup.backup_increment(source, root, "loaded_at", upper=None)
    monkeypatch.setattr(spark, "createDataFrame", real_create)
    assert bag(ledger_backup.read_increments(spark, root, source.schema)) == bag(source.where("loaded_at < '2026-07-01'"))
    ledger_backup.backup_increment(source, root, "loaded_at", upper=None)
    ledger_backup.backup_increment(source, root, "loaded_at", upper=None)
    assert bag(ledger_backup.read_increments(spark, root, source.schema)) == bag(source)


def test_export_views_needs_a_location_to_save(spark, tmp_path):
    views = spark.createDataFrame(
        [("c", "s", "v"), ("c", "s", "v"), ("c", "s", "tmp"), ("d", "s", "w")],
        "table_catalog string, table_schema string, table_name string",
    )
    ddl = spark.createDataFrame(
        [("c", "s", "v", "CREATE VIEW v AS SELECT 1\n"), ("d", "s", "w", "x")],
        "table_catalog string, table_schema string, table_name string, ddl string",
    )
    with pytest.raises(ValueError, match="location"):
        export_views(views, ddl, "c", save=True)
    assert not os.listdir(tmp_path)
    saved = export_views(views, ddl, "c", location=str(tmp_path), save=True)
    assert [tuple(r) for r in saved.collect()] == [("s", "v", "CREATE VIEW v AS SELECT 1\n")]
    assert os.path.isdir(tmp_path / "HMS_views")


def test_validate_snapshot_reports_missing_relations_and_columns(spark, tmp_path):
    root = str(tmp_path)
    snapshot.write_snapshot(spark.createDataFrame([("c", "o")], "catalog_name string, catalog_owner string"), root, "catalogs")
    out = {r.relation: r for r in backup.validate_snapshot(spark, root).collect()}
    assert out["catalogs"].present and out["catalogs"].missing_columns == ["comment"] and not out["catalogs"].ok
    assert not out["tables"].present and not out["tables"].ok


def test_run_roots_are_new_folders_below_the_checkpoint_root(spark):
    from metavault.session import checkpoint_root, new_run_root

    base = checkpoint_root(spark)
    a, b = new_run_root(spark, "x"), new_run_root(spark, "x")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")


def test_snapshot_format_is_a_parameter(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    back = snapshot.write_snapshot(rows, str(tmp_path), "rel", fmt="orc")
    assert bag(back) == bag(rows)
    assert bag(snapshot.read_snapshot(spark, str(tmp_path), "rel", fmt="orc")) == bag(rows)


def test_late_rows_are_copied_with_their_range(spark, tmp_path):
    # Ledger rows that arrive late are made up for the test.
    day = lambda d: dt.datetime(2026, 1, d)
    schema, root = "id int, loaded_at timestamp", str(tmp_path / "late")
    rows = [(1, day(1)), (2, day(5)), (3, day(9))]
    source = spark.createDataFrame(rows, schema)
    for upper in (day(4), day(8), None):
        ledger_backup.backup_increment(source, root, "loaded_at", upper=upper and upper.replace(tzinfo=dt.timezone.utc))
    more = spark.createDataFrame([*rows, (4, day(2)), (5, day(5)), (6, day(20))], schema)
    assert ledger_backup.recopy_late(more, root, "loaded_at") == 2
    assert bag(ledger_backup.read_increments(spark, root, source.schema)) == bag(more.where("id < 6"))
    assert ledger_backup.recopy_late(more, root, "loaded_at") == 0
    ledger_backup.backup_increment(more, root, "loaded_at", upper=None)
    assert bag(ledger_backup.read_increments(spark, root, source.schema)) == bag(more)
