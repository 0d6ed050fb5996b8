"""Attempt-log summaries against a brute-force reading of the same rows."""

from __future__ import annotations

import datetime as dt

from metavault.operators import restore_log

SCHEMA = (
    "table_catalog string, table_schema string, table_name string, target_catalog string, "
    "attempt int, error string, attempted_at timestamp"
)


def ts(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def log(spark):
    """A made-up attempt log for the test."""
    rows = [
        # retried then succeeded
        ("c", "s", "a", "c_dr", 1, "boom", ts(1)),
        ("c", "s", "a", "c_dr", 2, None, ts(2)),
        ("c", "s", "a", "c_dr", 2, None, ts(2)),
        # five failures
        *[("c", "s", "b", "c_dr", i, f"e{i}", ts(i)) for i in range(1, 6)],
        # two failures so far, two errors at the latest attempt
        ("c", "s", "p", "c_dr", 1, "x", ts(1)),
        ("c", "s", "p", "c_dr", 2, "zz", ts(3)),
        ("c", "s", "p", "c_dr", 2, "yy", ts(4)),
        # same table, other target: succeeded at once
        ("c", "s", "p", "other", 1, None, ts(5)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_restore_status(spark):
    out = {(r.table_name, r.target_catalog): r for r in restore_log.restore_status(log(spark)).collect()}
    assert (out["a", "c_dr"].status, out["a", "c_dr"].attempts_made, out["a", "c_dr"].last_error) == ("succeeded", 2, None)
    assert (out["b", "c_dr"].status, out["b", "c_dr"].last_error) == ("exhausted", "e5")
    assert (out["p", "c_dr"].status, out["p", "c_dr"].last_error) == ("pending", "yy")
    assert out["p", "c_dr"].first_attempt_at == ts(1) and out["p", "c_dr"].last_attempt_at == ts(4)
    assert out["p", "other"].succeeded


def test_retry_queue_and_failures(spark):
    queue = [(r.table_name, r.target_catalog, r.attempts_made, r.next_attempt) for r in restore_log.retry_queue(log(spark)).collect()]
    assert queue == [("p", "c_dr", 2, 3)]
    failed = sorted((r.table_name, r.error) for r in restore_log.latest_failures(log(spark)).collect())
    assert failed == [("b", "e5"), ("p", "yy")]


def test_retry_round_summary_law(spark):
    out = {r.attempt: (r.tables_attempted, r.succeeded, r.failed) for r in restore_log.retry_round_summary(log(spark)).collect()}
    assert out[1] == (4, 1, 3)
    assert out[2] == (3, 1, 2)
    assert sum(v[1] for v in out.values()) == 2 + 0
