"""Backup history, renames, impact, access, profiles and failback, on small catalogs and ledgers made up for these tests."""

import contextlib
import datetime as dt
import io
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from metavault.jobs import ledger
from metavault.jobs.ledger import LEDGER, PARTITION_COLUMNS
from metavault.operators import access, profile, reconcile, renames, restore_log
from metavault.plans import failback, hash_tree, history, impact, relocate
from metavault.sources.snapshot import read_snapshot
from metavault.sources.tables import read_table
from tests.helpers import data_dir, normalize

TABLE = "table_catalog string, table_schema string, table_name string, table_type string"


def bag(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


# History


def test_history_rebuilds_every_backup(spark, tmp_path):
    schema = "id int, note string, tags map<string,int>"
    versions = [
        [(1, None, None), (1, None, None), (2, "", {"a": 1, "b": 2}), (3, "None", {})],
        [(1, None, None), (2, None, {"b": 2, "a": 1}), (3, "None", {}), (3, "None", {}), (4, "new", None)],
        [(2, "", {"a": 1, "b": 2})],
    ]
    root, days = str(tmp_path / "history"), [dt.date(2026, 1, d) for d in (1, 5, 9)]
    frames = [{"t": spark.createDataFrame(v, schema), "empty": spark.createDataFrame([], "x int")} for v in versions]
    for day, relations in zip(days, frames):
        history.record_backup(relations, root, day)
    for as_of, want in [(1, 0), (4, 0), (5, 1), (8, 1), (9, 2), (30, 2)]:
        rebuilt = history.rebuild(spark, root, dt.date(2026, 1, as_of))
        assert bag(rebuilt["t"]) == bag(frames[want]["t"]) and rebuilt["empty"].count() == 0
    history.record_backup(frames[2], root, dt.date(2026, 2, 1))
    assert read_snapshot(spark, f"{root}/2026-02-01", "t").count() == 0
    with pytest.raises(ValueError, match="no backup"):
        history.rebuild(spark, root, dt.date(2025, 12, 31))
    with pytest.raises(ValueError, match="not later"):
        history.record_backup(frames[0], root, dt.date(2026, 2, 1))
    with pytest.raises(ValueError, match="relations differ"):
        history.record_backup({"t": frames[0]["t"]}, root, dt.date(2026, 3, 1))


def test_replicated_rows_are_counted_exactly(spark):
    rows = spark.createDataFrame([("a", 2_500_000), ("b", 1)], "v string, n long")
    assert {r.v: r["count"] for r in reconcile.replicate(rows, "n").groupBy("v").count().collect()} == {"a": 2_500_000, "b": 1}


# Trees of fingerprints


def test_tree_reads_only_buckets_that_differ(spark, tmp_path):
    schema = "id long, memo string, tags map<string,int>, p int, q int"
    rows = [(i, str(i % 7), {"a": i, "b": 1}, i % 3, i % 2 or None) for i in range(300)] + [(9, "x", None, None, 1)] * 2
    changed = [r for r in rows if r[0] != 50] + [(60, "6", {"b": 1, "a": 60}, 0, None), (400, "new", None, 8, 8), (9, "x", None, None, 1)]
    roots = [str(tmp_path / name) for name in ("backup", "live")]
    frames = [spark.createDataFrame(r, schema) for r in (rows, changed)]
    for frame, root in zip(frames, roots):
        hash_tree.write_copy(frame, root, ["p", "q"], "id", buckets=4)
    trees = [read_snapshot(spark, root, "tree") for root in roots]
    differing = {tuple(r)[:3] for r in hash_tree.differing_buckets(*trees, ["p", "q", "_bucket"]).collect()}
    for root in roots:
        for folder in (tmp_path / root / "data").glob("p=[0-9]/q=[0-9]/_bucket=*"):
            p, q, b = (int(part.split("=")[1]) for part in folder.parts[-3:])
            if (p, q, b) not in differing:
                for file in folder.glob("part-*"):
                    file.write_bytes(b"unreadable")
    got = hash_tree.copies_drift(spark, *roots, frames[0].schema, ["p", "q"])
    assert bag(got) == bag(reconcile.drift(*frames)) and 0 < len(differing) < 8


# Profiles


def test_profile_estimates_stay_within_their_bounds(spark, tmp_path):
    folder = data_dir("sf0.1")
    live = read_table(spark, folder, LEDGER).where("site = 'replica'").drop("site")
    backup = ledger.primary_rows(spark, folder)
    saved = profile.partition_profile(backup, PARTITION_COLUMNS, "amount")
    saved.write.parquet(str(tmp_path / "profile"))
    got = {(r.year, r.month): r for r in profile.profile_drift(spark.read.parquet(str(tmp_path / "profile")), live, PARTITION_COLUMNS, "amount").collect()}
    counts = reconcile.bag_counts(reconcile.tag_sides(backup, live))
    exact = counts.groupBy("year", "month").agg(*[F.expr(e) for e in (
        "count(*) as n", "count_if(_live_n = 0) as missing", "count_if(_backup_n = 0) as extra", "sum(_backup_n) as b", "sum(_live_n) as l")]).collect()
    assert len(exact) == len(got)
    for e in exact:
        r = got[e.year, e.month]
        assert (r.backup_rows, r.live_rows) == (e.b, e.l)
        assert abs(r.missing_values - e.missing) <= 0.02 * e.n and abs(r.extra_values - e.extra) <= 0.02 * e.n
    amounts = defaultdict(list)
    for r in backup.where("amount is not null").select("year", "month", "amount").collect():
        amounts[r.year, r.month].append(r.amount)
    for key, values in amounts.items():
        for value, at in ((got[key].backup_median, 0.5), (got[key].backup_p95, 0.95)):
            assert value in values
            low, high = sum(v < value for v in values), sum(v <= value for v in values)
            slack = max(1, 0.02 * len(values))
            assert low - slack <= at * len(values) <= high + slack
    same = profile.profile_drift(saved, backup, PARTITION_COLUMNS, "amount").where("missing_values + extra_values > 0")
    assert same.count() == 0


def test_profiles_of_one_sided_and_empty_partitions(spark):
    schema = "p int, amount decimal(18,2)"
    big = Decimal("9999999999999999.99")
    saved = profile.partition_profile(spark.createDataFrame([(1, big), (1, big), (2, None), (None, Decimal("-0.01"))], schema), ["p"], "amount")
    live = spark.createDataFrame([(2, None), (3, Decimal("1.50"))], schema)
    got = {r.p: tuple(r)[1:] for r in profile.profile_drift(saved, live, ["p"], "amount").collect()}
    one, low = Decimal("1.50"), Decimal("-0.01")
    assert got == {
        1: (2, 0, 1, 0, big, None, big, None), 2: (1, 1, 0, 0, None, None, None, None),
        3: (0, 1, 0, 1, None, one, None, one), None: (1, 0, 1, 0, low, None, low, None),
    }
    with pytest.raises(ValueError, match="decimal"):
        profile.partition_profile(live, ["amount"], "p")


# Renames


def test_renames_match_a_comparison_of_all_pairs(spark):
    r = random.Random(8)
    columns = [f"c{i}" for i in range(14)]
    tables, pairs = {"old": [], "new": []}, {"old": [], "new": []}
    for side in tables:
        for i in range(60):
            key, kind = (r.choice("ab"), r.choice("st"), f"{side}{i:02}"), r.choice(["EXTERNAL", "EXTERNAL", "MANAGED"])
            chosen = set(columns[: r.choice([0, 9, 10, 12])]) ^ set(r.sample(columns, r.choice([0, 0, 1, 2])))
            tables[side].append((*key, kind))
            pairs[side] += [(*key, c, "int") for c in chosen] * r.choice([1, 2])
    for side in tables:
        tables[side] += [("a", "s", "stays", "EXTERNAL"), ("a", "s", side + "_view", "VIEW"), ("a", "information_schema", side, "EXTERNAL")]
    tables["old"] += [("gone", "s", "t", "EXTERNAL"), ("a", "s", "turned", "EXTERNAL")]
    tables["new"].append(("a", "s", "turned", "VIEW"))
    sets = {side: defaultdict(set) for side in pairs}
    for side in pairs:
        for *key, c, t in pairs[side]:
            sets[side][tuple(key)].add((c, t))
    real = {side: [t for t in tables[side] if t[2].startswith(side) and t[3] != "VIEW" and t[1] != "information_schema"] for side in tables}
    options = []
    for o in real["old"]:
        for n in real["new"]:
            a, b = sets["old"][o[:3]], sets["new"][n[:3]]
            if o[0] == n[0] and o[3] == n[3] and a | b and 100 * len(a & b) >= 80 * len(a | b):
                options.append((-len(a & b) / len(a | b), o[1:3], n[1:3], o[0]))
    want, used = {o[:3]: (None, None, None) for o in real["old"]}, set()
    for similarity, o, n, c in sorted(options):
        if (c, "o", o) not in used and (c, "n", n) not in used:
            used |= {(c, "o", o), (c, "n", n)}
            want[c, *o] = (*n, -similarity)
    frames = [spark.createDataFrame(tables["old"], TABLE), spark.createDataFrame(pairs["old"], "table_catalog string, table_schema string, table_name string, column_name string, full_data_type string"),
              spark.createDataFrame(tables["new"], TABLE), spark.createDataFrame(pairs["new"], "table_catalog string, table_schema string, table_name string, column_name string, full_data_type string")]
    got = renames.vanished_tables(*frames).collect()
    assert len(got) == len(want) and {tuple(x)[:3]: tuple(x)[3:] for x in got} == want
    assert len({v[2] for v in want.values()}) > 3


# Impact


def test_broken_views_match_a_graph_walk(spark):
    r = random.Random(2)
    names = [(c, s, f"v{i}") for i, (c, s) in enumerate([(r.choice("cd"), r.choice("st")) for _ in range(40)])]
    lost = [("c", "s", "managed", "MANAGED", "x/1", "None"), ("d", "s", "failed", "EXTERNAL", "ERROR", None), ("c", "s", "bare", "VIEW", None, "None")]
    fine = [("c", "s", "kept", "EXTERNAL", "s3://x/kept", "CREATE TABLE c.s.kept (a INT)")]
    reads, views = defaultdict(set), []
    for i, name in enumerate(names):
        reads[name] = set(r.sample(names[:i], min(i, r.choice([1, 1, 2])))) | {tuple(x[:3]) for x in r.sample(lost + fine, r.choice([0, 0, 1]))}
    reads[names[3]].add(names[30])
    for name in names:
        text = " ".join(f"JOIN `{c}`.{s.upper()}.{n}" for c, s, n in reads[name]) + " -- c.s.managed\n WHERE a = 'd.s.failed'"
        views.append((*name, f"CREATE VIEW {'.'.join(name)} AS SELECT 1 FROM x {text}"))
    views.append(("c", "s", "bare", "None"))
    want = {}
    for name in names:
        seen, level, depth = {name}, {name}, 0
        while level:
            depth += 1
            level = {x for v in level for x in reads[v]} - seen
            seen |= level
            want |= {(*name, *x[:3]): (x[3], x[4] == "ERROR", depth) for x in lost if tuple(x[:3]) in level}
    objects = spark.createDataFrame([*lost, *fine, *[(*n, "VIEW", None, "None") for n in names]], TABLE + ", storage_sub_directory string, ddl string").selectExpr("*", "'o' as table_owner", "'DELTA' as data_source_format")
    got = impact.views_broken_by_restore(objects, spark.createDataFrame(views, "table_catalog string, table_schema string, table_name string, ddl string"))
    rows = got.collect()
    assert len(rows) == len(want) and {tuple(x)[:6]: tuple(x)[6:] for x in rows} == want and len(want) > 20


# Access


def test_access_counts_grants_at_every_level(spark):
    tables = spark.createDataFrame([(c, "s", t, "EXTERNAL") for c in ("c", "c_dr") for t in ("a", "b")] + [("c", "s", "only", "EXTERNAL")], TABLE)
    grant = "grantee string, privilege_type string, inherited_from string"
    wide = spark.createDataFrame([("c", "ana", "SELECT", "NONE"), ("c_dr", "bo", "SELECT", "NONE"), ("c", "cy", "SELECT", "NONE"), ("c_dr", "cy", "SELECT", "NONE")], "catalog_name string, " + grant)
    schema = spark.createDataFrame([("c_dr", "s", "ana", "SELECT", "CATALOG"), ("c", "s", "bo", "SELECT", "NONE"), ("c", "s", "cy", "SELECT", "NONE")], "catalog_name string, schema_name string, " + grant)
    table = spark.createDataFrame([("c_dr", "s", "a", "ana", "SELECT", "NONE")] * 2 + [("c_dr", "s", "b", "dee", "MODIFY", "NONE")], "table_catalog string, table_schema string, table_name string, " + grant)
    pairs = spark.createDataFrame([("c", "c", False), ("c", "c_dr", True)], "table_catalog string, catalog string, is_replica boolean")
    got = {tuple(r)[2:] for r in access.access_changes(tables, wide, schema, table, pairs).collect()}
    assert got == {("b", "ana", "SELECT", "lost", "CATALOG"), ("b", "dee", "MODIFY", "gained", "TABLE")}


# Incidents


def test_incidents_end_after_a_quiet_gap(spark):
    start = dt.datetime(2026, 1, 1, 0, 7)
    log = [("c", "s", t, "x", n, e, start + dt.timedelta(minutes=m, microseconds=u)) for t, n, e, m, u in [
        ("a", 1, "late", 0, 0), ("b", 1, "down", 30, 0), ("a", 2, "down", 60, 0), ("a", 2, "down", 60, 0), ("b", 2, "late", 61, 0),
        ("a", 3, "new", 91, 1), ("b", 3, None, 500, 0)]]
    rows = spark.createDataFrame(log, "table_catalog string, table_schema string, table_name string, target_catalog string, attempt int, error string, attempted_at timestamp")
    got = [tuple(r)[3:] for r in restore_log.restore_incidents(rows.repartition(4)).orderBy("started_at").collect()]
    assert got == [(4, 2, 1, "down"), (1, 1, 1, "new")]


# Relocation


def test_relocation_takes_the_longest_prefix(spark):
    ddl = lambda path: f"CREATE TABLE c.s.t (\n  a INT COMMENT 'LOCATION ')\nLOCATION '{path}'\nTBLPROPERTIES (\n  'x' = '1')"
    paths = ["s3://b", "s3://b/x/y", "s3://b/xy", "s3://bb/x", "ERROR", None, "abfss://raw@x/y"]
    rows = [("c", "s", str(i), "EXTERNAL", p, p and ddl(p)) for i, p in enumerate(paths)] + [("c", "s", "m", "MANAGED", "s3://b/x", "None")]
    tables = spark.createDataFrame(rows, TABLE + ", storage_sub_directory string, ddl string")
    pairs = spark.createDataFrame([("s3://b", "s3://it's"), ("s3://b/x", r"s3://$1\new")], "old string, new string")
    got = {r.table_name: (r.storage_sub_directory, r.ddl) for r in relocate.relocate_tables(tables, pairs).collect()}
    assert got == {
        "0": ("s3://it's", ddl(r"s3://it\'s")), "1": (r"s3://$1\new/y", ddl(r"s3://$1\\new/y")), "2": ("s3://it's/xy", ddl(r"s3://it\'s/xy")),
        "3": ("ERROR", None), "4": ("ERROR", ddl("ERROR")), "5": (None, None), "6": ("ERROR", None), "m": ("s3://b/x", "None"),
    }


# Failback


def test_merged_copies_are_read_without_another_shuffle(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 1))] * 5 + [(2, "b", None)], "entry_id int, memo string, loaded_at timestamp")
    for chunk in (1_000_000, 2):
        monkeypatch.setattr(reconcile, "REPLICATION_CHUNK", chunk)
        merged, lost = failback.merge_copies(reconcile.tag_sides(rows, rows.limit(1)), "entry_id", "loaded_at")
        # Loaded at the same time, so the primary's repeats are kept; equal distinct rows are no conflict.
        assert bag(merged) == bag(rows) and lost.count() == 0
        if chunk > 2:
            text = io.StringIO()
            with contextlib.redirect_stdout(text):
                merged.explain()
            assert "Exchange" not in text.getvalue()


def test_failback_keeps_every_entry_and_is_stable(spark, tmp_path):
    schema = "entry_id int, memo string, tags map<string,int>, loaded_at timestamp, year int, site string"
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [
        (1, "p", None, day(1), 1, "primary"), (2, "r", None, day(1), 1, "replica"), (2, "r", None, day(1), 1, "replica"),
        (3, "old", {"a": 1, "b": 2}, day(1), 1, "primary"), (3, "new", None, day(2), 2, "replica"), (3, "older", None, day(1), 2, "replica"),
        (4, "same", {"a": 1, "b": 2}, day(1), 1, "primary"), (4, "same", {"b": 2, "a": 1}, day(1), 1, "replica"), (4, "same", {"a": 1, "b": 2}, day(1), 1, "replica"),
        (5, None, None, day(3), 1, "primary"), (5, "", None, day(3), 1, "replica"), (6, "x", None, day(3), 1, "other"),
    ]
    tagged = reconcile.tag_by_column(spark.createDataFrame(rows, schema), "site", "primary", "replica")
    merged = failback.failback(tagged, "entry_id", "loaded_at", str(tmp_path / "merged"), ["year"], str(tmp_path), "conflicts")
    assert sorted((r.entry_id, r.memo or "") for r in merged.collect()) == [(1, "p"), (2, "r"), (2, "r"), (3, "new"), (3, "older"), (4, "same"), (5, "")]
    assert merged.where("entry_id = 5 and memo is null").count() == 1
    assert sorted((r.entry_id, r.memo) for r in read_snapshot(spark, str(tmp_path), "conflicts").collect()) == [(3, "old"), (5, "")]
    for side in ("primary", "replica"):
        copy = spark.createDataFrame([r for r in rows if r[-1] == side], schema).drop("site")
        again, lost = failback.merge_copies(reconcile.tag_sides(merged, copy), "entry_id", "loaded_at")
        assert bag(again) == bag(merged)
