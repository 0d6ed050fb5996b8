"""Streaming jobs fed with files that arrive in batches, stopped and restarted."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metavault.operators.restore_log import GROUP, restore_status
from metavault.sources.partitioned import add_batch, append_rows, read_partitioned, write_partitioned
from metavault.streaming import ledger_stream, restore_stream, state_log
from metavault.streaming.sources import file_stream

LEDGER = "entry_id bigint, memo string, loaded_at timestamp, year int, month int, site string"
ATTEMPTS = (
    "table_catalog string, table_schema string, table_name string, target_catalog string, "
    "attempt int, error string, attempted_at timestamp"
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    # Ledger rows arriving in two files are made up for the test.
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = dt.datetime(2026, 1, 1)
    batch1 = [(1, "a", t, 2026, 1, "primary"), (1, "a", t, 2026, 1, "primary"), (2, None, t, 2026, 2, "replica")]
    batch2 = [(3, "late", t + dt.timedelta(days=400), 2025, 12, "primary")]
    schema = spark.createDataFrame([], LEDGER).schema
    land(spark, batch1, LEDGER, landing, "part1")

    def run():
        stream = file_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1).where(F.col("site") == "primary").drop("site")
        ledger_stream.ingest(stream, f"{out}/data", f"{out}/checkpoint", ["year", "month"]).awaitTermination()
        return stream.schema

    target_schema = run()
    land(spark, batch2, LEDGER, landing, "part2")
    run()
    run()
    expected = Counter(r[:5] for r in batch1 + batch2 if r[5] == "primary")
    got = Counter(tuple(r) for r in read_partitioned(spark, f"{out}/data", target_schema).select("entry_id", "memo", "loaded_at", "year", "month").collect())
    assert got == expected


def test_stream_and_appends_share_a_location(spark, tmp_path):
    # Ledger rows from three sources are made up for the test.
    landing, where, checkpoint = (str(tmp_path / name) for name in ("landing", "shared location", "checkpoint"))
    t = dt.datetime(2026, 1, 1)
    row = lambda n: (n, "x", t, 2026, n % 2, "primary")
    frame = lambda n: spark.createDataFrame([row(n)], LEDGER)
    write_partitioned(frame(1), where, ["year", "month"])
    for n in (2, 3):
        land(spark, [row(n)], LEDGER, landing, f"part{n}")
    stream = file_stream(spark, f"{landing}/*", frame(1).schema, max_files_per_trigger=1)
    ledger_stream.ingest(stream, where, checkpoint, ["year", "month"]).awaitTermination()
    rows = append_rows(frame(4), where, ["year", "month"], frame(1).schema)
    assert bag(rows) == Counter(map(row, (1, 2, 3, 4)))


def test_a_stopped_batch_is_added_once(spark, tmp_path):
    rows = spark.createDataFrame([(n, n % 3) for n in range(30)], "n int, p int")
    staged, where = str(tmp_path / "staged" / "0"), str(tmp_path / "out")
    rows.write.partitionBy("p").parquet(staged)
    (tmp_path / "out" / "p=0").mkdir(parents=True)
    for file in list((tmp_path / "staged" / "0" / "p=0").glob("part-*")):
        file.rename(tmp_path / "out" / "p=0" / file.name)
    for _ in range(2):
        add_batch(rows, staged, where, ["p"])
        assert bag(spark.read.parquet(where)) == bag(rows)


def test_a_sink_log_is_refused(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    rows = spark.createDataFrame([(1, 1)], "n int, p int")
    with pytest.raises(ValueError, match="_spark_metadata"):
        append_rows(rows, str(tmp_path), ["p"], rows.schema)


def test_streamed_restore_status_equals_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = dt.datetime(2026, 1, 1)
    rows = [
        ("c", "s", "a", "c_dr", 2, None, t),
        ("c", "s", "a", "c_dr", 1, "boom", t),
        ("c", "s", "b", "c_dr", 1, "x", t),
        ("c", "s", "b", "c_dr", 2, "y", t),
        ("c", "s", "b", "c_dr", 2, "y", t),
        ("c", "s", "a", "c_dr", 1, "boom", t),
    ]
    schema = spark.createDataFrame([], ATTEMPTS).schema

    def run():
        stream = file_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1)
        state_log.write_updates(restore_stream.restore_state(stream), f"{out}/log", f"{out}/checkpoint", GROUP, fold_every=2).awaitTermination()

    for i, r in enumerate(rows[:3]):
        land(spark, [r], ATTEMPTS, landing, f"p{i}")
    run()
    for i, r in enumerate(rows[3:], start=3):
        land(spark, [r], ATTEMPTS, landing, f"p{i}")
    run()
    state = state_log.read_current(spark, f"{out}/log", GROUP, restore_stream.STATE_SCHEMA)
    streamed = restore_stream.status_from_state(state)
    assert bag(streamed) == bag(restore_status(spark.createDataFrame(rows, ATTEMPTS)))


def test_partition_counts_resume_from_checkpoint(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = dt.datetime(2026, 1, 1)
    schema = spark.createDataFrame([], LEDGER).schema
    batches = [
        [(1, "a", t, 2026, 1, "primary"), (1, "a", t, 2026, 1, "primary")],
        [(2, "b", t, 2026, 1, "primary"), (3, None, t, None, None, None)],
        [(4, "c", t, 2026, 1, "replica")],
    ]

    def run():
        stream = file_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1)
        state_log.write_updates(ledger_stream.partition_counts(stream), f"{out}/log", f"{out}/checkpoint", ledger_stream.PARTITION_COUNT_KEYS, fold_every=2).awaitTermination()

    for i, rows in enumerate(batches):
        land(spark, rows, LEDGER, landing, f"p{i}")
        run()
    current = state_log.read_current(
        spark, f"{out}/log", ledger_stream.PARTITION_COUNT_KEYS, ledger_stream.partition_counts_schema(schema)
    )
    assert bag(current) == Counter({("primary", 2026, 1, 3): 1, (None, None, None, 1): 1, ("replica", 2026, 1, 1): 1})
