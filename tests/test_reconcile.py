"""Bag reconciliation on small hand-built tables, against brute-force Python bag differences."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metavault.operators import reconcile

SCHEMA = "id int, name string, amount decimal(18,2), tags map<string,string>"


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r))
    return Counter(out)


def canon(data):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in data)


def test_nulls_repeats_and_map_order(spark):
    backup = spark.createDataFrame(
        [
            (1, None, Decimal("1.00"), {"a": "1", "b": "2"}),
            (1, None, Decimal("1.00"), {"a": "1", "b": "2"}),
            (1, None, Decimal("1.00"), {"a": "1", "b": "2"}),
            (2, "x", None, None),
            (3, "y", Decimal("0.00"), {}),
        ],
        SCHEMA,
    )
    live = spark.createDataFrame(
        [
            (1, None, Decimal("1.00"), {"b": "2", "a": "1"}),
            (2, "x", None, None),
            (3, "y", Decimal("0.00"), {"k": None}),
        ],
        SCHEMA,
    )
    assert rows(reconcile.missing_rows(backup, live)) == canon(
        [(1, None, Decimal("1.00"), {"a": "1", "b": "2"})] * 2 + [(3, "y", Decimal("0.00"), {})]
    )
    assert rows(reconcile.extra_rows(backup, live)) == canon([(3, "y", Decimal("0.00"), {"k": None})])
    verdict = reconcile.compare_verdict(backup, live, "t").first()
    assert (verdict.backup_rows, verdict.live_rows, verdict.missing_rows, verdict.extra_rows) == (5, 3, 3, 1)
    assert not verdict.counts_match and not verdict.content_match


def test_equal_counts_different_rows(spark):
    backup = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    live = spark.createDataFrame([(1, "b", None, None)], SCHEMA)
    verdict = reconcile.compare_verdict(backup, live, "t").first()
    assert verdict.counts_match and not verdict.content_match
    counts = reconcile.compare_counts(backup, live).first()
    assert counts.counts_match and counts.backup_rows == 1


def test_columns_aligned_by_name(spark):
    backup = spark.createDataFrame([(1, "a")], "id int, name string")
    live = spark.createDataFrame([("a", 1)], "name string, id int")
    assert reconcile.drift(backup, live).count() == 0


def test_column_on_one_side_is_named(spark):
    backup = spark.createDataFrame([(1, "a")], "id int, name string")
    live = spark.createDataFrame([(1, "a")], "id int, label string")
    with pytest.raises(ValueError, match="name"):
        reconcile.drift(backup, live)


def test_empty_sides_give_zero_verdict(spark):
    empty = spark.createDataFrame([], SCHEMA)
    verdict = reconcile.compare_verdict(empty, empty, "t").first()
    assert (verdict.backup_rows, verdict.missing_rows, verdict.extra_rows) == (0, 0, 0)
    assert verdict.counts_match and verdict.content_match


def test_hot_value_is_spread_and_complete(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "REPLICATION_CHUNK", 7)
    backup = spark.createDataFrame([(1, "hot")] * 50 + [(2, "cold")] * 3, "id int, name string")
    live = spark.createDataFrame([(1, "hot")] * 4, "id int, name string")
    assert rows(reconcile.missing_rows(backup, live)) == Counter({(1, "hot"): 46, (2, "cold"): 3})


def plan_text(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_values_are_counted_after_they_are_dealt_to_tasks(spark):
    """No task collects all values that it reads: the only shuffle of rows comes before any counting."""
    rows = spark.createDataFrame([(1, None, Decimal("1.00"), {"a": "1"})], SCHEMA)
    plan = plan_text(reconcile.bag_counts(reconcile.tag_sides(rows, rows)))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_parts_grow_with_the_rows(spark, monkeypatch):
    """A task holds a bounded part of the values even if the session asks for few shuffle partitions."""
    monkeypatch.setattr(reconcile, "TASK_ROWS", 10)
    backup, live = (spark.range(n).selectExpr("cast(id as int) id", "'a' name") for n in (150, 145))
    counts = reconcile.bag_counts(reconcile.tag_sides(backup, live))
    assert "hashpartitioning(id" in plan_text(counts) and ", 30)" in plan_text(counts)
    assert rows(counts) == Counter({(n, "a", 1, int(n < 145)): 1 for n in range(150)})


@pytest.mark.parametrize(("n", "parts"), [(150, 150), (300, 200), (500, 500)])
def test_rows_are_written_to_their_parts_as_they_are_read(spark, monkeypatch, n, parts):
    """Over 200 parts a task would hold all rows that it reads, so there are more only if parts grow too large."""
    monkeypatch.setattr(reconcile, "TASK_ROWS", 1)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        values = spark.range(n).selectExpr("cast(id as int) id", "'a' name")
        counts = reconcile.bag_counts(reconcile.tag_sides(values, values.limit(0)))
        assert f", {parts})" in plan_text(counts)
        assert rows(counts) == Counter({(i, "a", 1, 0): 1 for i in range(n)})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_frequent_values_are_counted_where_they_are_read(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "FREQUENT_ROWS", 20)
    backup = spark.createDataFrame([(1, "hot")] * 50 + [(2, None)] * 3 + [(3, "cold")], "id int, name string")
    live = spark.createDataFrame([(1, "hot")] * 4 + [(3, "cold")], "id int, name string")
    counts = reconcile.bag_counts(reconcile.tag_sides(backup, live))
    assert rows(counts) == Counter({(1, "hot", 50, 4): 1, (2, None, 3, 0): 1, (3, "cold", 1, 1): 1})
    plan = plan_text(counts)
    assert "Aggregate" in plan[plan.rindex("Exchange hashpartitioning"):]


small_rows = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=12)


@settings(max_examples=15, deadline=None)
@given(b=small_rows, l=small_rows)
def test_laws_against_brute_force(spark, b, l):
    schema = "id int, name string"
    backup, live = spark.createDataFrame(b, schema), spark.createDataFrame(l, schema)
    cb, cl = Counter(b), Counter(l)
    assert rows(reconcile.missing_rows(backup, live)) == cb - cl
    assert rows(reconcile.extra_rows(backup, live)) == cl - cb
    assert rows(reconcile.missing_rows(live, backup)) == cl - cb
    v = reconcile.compare_verdict(backup, live, "t").first()
    assert v.backup_rows - v.live_rows == v.missing_rows - v.extra_rows
    assert reconcile.drift(backup, backup).count() == 0


def test_fingerprint_tells_nulls_positions_and_ignores_map_order(spark):
    schema = "g int, a string, b string, m map<string,string>"
    cases = [
        ([(1, None, "x", None)], [(1, "x", None, None)], True),
        ([(1, "x", "y", None)], [(1, "y", "x", None)], True),
        ([(1, "x", None, {"k": None})], [(1, "x", None, {"k": ""})], True),
        ([(1, "x", None, {})], [(1, "x", None, None)], True),
        ([(1, "x", None, {"a": "1", "b": "2"})], [(1, "x", None, {"b": "2", "a": "1"})], False),
        ([(1, "x", None, None)] * 2, [(1, "x", None, None)], True),
    ]
    for b, l, differs in cases:
        tagged = reconcile.tag_sides(spark.createDataFrame(b, schema), spark.createDataFrame(l, schema))
        found = reconcile.fingerprint_drift_tagged(tagged, ["g"]).count()
        assert found == (1 if differs else 0), (b, l)


def test_flagged_partitions_are_pruned_and_exact(spark, tmp_path):
    rows = [(i, f"m{i}", 2026, m, s) for m in range(1, 5) for i in range(20) for s in ("primary", "replica")]
    rows = [r for r in rows if not (r[3] == 3 and r[0] == 7 and r[4] == "replica")]
    spark.createDataFrame(rows, "entry_id int, memo string, year int, month int, site string").write.partitionBy(
        "year", "month"
    ).parquet(str(tmp_path / "ledger"))
    tagged = reconcile.tag_by_column(spark.read.parquet(str(tmp_path / "ledger")), "site", "primary", "replica")
    out = reconcile.drift_in_flagged_groups(tagged, ["year", "month"])
    assert [tuple(r) for r in out.collect()] == [(7, "m7", 2026, 3, "backup_only", 1)]
    assert rows_of(out) == rows_of(reconcile.drift_tagged(tagged))
    assert "dynamicpruning" in plan_text(out)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


map_rows = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.sampled_from([None, Decimal("1.00"), Decimal("-0.50")]),
        st.sampled_from([None, {}, {"a": "1"}, {"a": None}, {"a": "1", "b": "2"}, {"b": "2", "a": "1"}]),
    ),
    max_size=10,
)


@settings(max_examples=10, deadline=None)
@given(b=map_rows, l=map_rows)
def test_maps_decimals_and_nulls_against_brute_force(spark, b, l):
    schema = "id int, amount decimal(18,2), tags map<string,string>"
    backup, live = spark.createDataFrame(b, schema), spark.createDataFrame(l, schema)
    cb, cl = canon(b), canon(l)
    assert rows(reconcile.missing_rows(backup, live)) == cb - cl
    assert rows(reconcile.extra_rows(backup, live)) == cl - cb
