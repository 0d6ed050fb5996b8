"""Exact near-duplicate groups of documents by the Jaccard likeness of their word shingles.

The join is size-aware.  Sets of shingles are ordered from rare to common, and
a pair that is alike enough must share shingles among the first few of each.
Small sets list all pairs (subsets of two) of those shingles, which are far more
selective than single ones; large sets, which would have too many pairs, are
found by scanning the inverted lists of single shingles.  The size at which one
way becomes cheaper than the other is computed from the data.

Most documents resemble no other one.  They are put aside first: a document
with more shingles of its own than a partner could lack has no partner.  Large
groups of copies are not expanded into pairs: members are first compared with a
few hubs of each list, as long as that joins groups.  Documents of lists that
still hold several groups are then compared in blocks, each block with every one
that it shares a list with, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.llm import bytehash
from metavault.llm.components import components
from metavault.llm.tables import sized, stored

SHINGLE_WORDS = 5
PERCENT = 75

#: Part of the hash range whose shingles decide which documents are put aside.
#: It must exceed 1 - PERCENT / 100; a larger part puts more aside and counts more.
PROBE_PART = 0.4

#: Shingles that one task counts at a time.
BUCKET_SHINGLES = 2_000_000

DEALT = "bucket long, shingles binary, doc_ids binary, counts binary"

COUNTED = "part long, doc_ids binary, counts binary"
LISTED = f"{COUNTED}, seen binary, shingles binary"

#: Documents of each list that all others are compared with in one turn.
HUBS = 3

#: Share of the pairs from different groups that a turn must take away for another one to follow.
GAIN = 0.2

#: Most documents of one group, and shingles of them, that are compared as one block.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 200_000

#: Rows that one task compares at a time.
TASK_ROWS = 5_000


def shingle_sets(texts: bytehash.Texts, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 64-bit hashes, and where each text's begin.

    Words are separated by blanks, tabs and line ends; A-Z count as a-z.  A text
    of fewer than ``k`` words has its whole sequence as its only shingle, one
    without words has none.
    """
    words = bytehash.words(texts, bytehash.NON_SPACE)
    hashes, at = words.runs(k)
    text = words.text_of()[at]
    count = np.diff(words.offsets)
    short = np.flatnonzero((count > 0) & (count < k))
    if len(short):
        whole = bytehash.RangeHash(words.hashes, bytehash.WORD_BASE).of(words.offsets[short], words.offsets[short + 1])
        place = np.searchsorted(text, short)
        hashes, text = np.insert(hashes, place, whole), np.insert(text, place, short)
    tagged = hashes + text.astype(np.uint64) * np.uint64(bytehash.BYTE_BASE)
    order = np.argsort(tagged)
    tagged = tagged[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[order[1:][tagged[1:] == tagged[:-1]]] = False
    return hashes[keep], np.searchsorted(text[keep], np.arange(len(texts) + 1))


def _numbers(batch: pa.RecordBatch, texts: bytehash.Texts) -> pa.Array:
    return batch.column("doc_id").slice(texts.first, len(texts))


def _bound(part: float) -> np.uint64:
    """Greatest hash in the lowest ``part`` of the hash range."""
    return np.uint64(min(int(part * (1 << 64)), (1 << 64) - 1))


def _dealt(part: float, buckets: int, brief: bool):
    """Deal the shingles in the lowest ``part`` of the hash range to buckets, packed by document.

    ``brief`` keeps 32 bits of each shingle.  Different ones may then pass for
    one that two documents share, but never the other way round.
    """
    bound = _bound(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in bytehash.slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(offsets))
                low = hashes <= bound
                hashes, text = hashes[low], text[low]
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                hashes, text, bucket = hashes[order], text[order], bucket[order]
                if brief:
                    hashes = (hashes >> np.uint64(20)).astype(np.uint32)
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])
                first = np.flatnonzero(new)
                ids = _numbers(batch, texts).to_numpy(zero_copy_only=False)[text[first]]
                counts = np.diff(np.append(first, len(text))).astype(np.int32)
                there, start = np.unique(bucket, return_index=True)
                start, runs = np.append(start, len(text)), np.append(np.searchsorted(first, start), len(first))
                yield pa.record_batch(
                    [pa.array(there)] + [pa.array([x[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())
                                         for x, at in ((hashes, start), (ids, runs), (counts, runs))],
                    ["bucket", "shingles", "doc_ids", "counts"],
                )

    return run


def _seen(bucket: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles and doc_ids of a bucket, and how many documents have each shingle."""
    hashes, ids, counts = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), dtype=t)
                           for c, t in (("shingles", kind), ("doc_ids", np.int64), ("counts", np.int32)))
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    runs = np.diff(np.append(first, len(ranked)))
    seen = np.empty(len(hashes), dtype=np.int64)
    seen[order] = np.repeat(runs, runs)
    return hashes, np.repeat(ids, counts), seen


def _by_part(ids: np.ndarray, counts: np.ndarray, parts: int, **values: np.ndarray) -> pa.Table:
    """Pack documents, and ``counts`` values of each, into one row for each part of all documents."""
    part = (bytehash.mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order, value_order = np.argsort(part, kind="stable"), np.argsort(np.repeat(part, counts), kind="stable")
    part, ids, counts = part[order], ids[order], counts[order].astype(np.int32)
    there, first = np.unique(part, return_index=True)
    bounds = np.append(first, len(part))
    until = np.append(0, np.cumsum(counts, dtype=np.int64))[bounds]
    packed = {"doc_ids": (ids, bounds), "counts": (counts, bounds)} | {name: (v[value_order], until) for name, v in values.items()}
    return pa.table({"part": there} | {name: pa.array([v[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary()) for name, (v, at) in packed.items()})


def _unpacked(part: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(part.column(name).to_pylist()), dtype=kind)


def _count_shared(parts: int):
    """Per document, its shingles in a bucket that others have too."""

    def run(bucket: pa.Table) -> pa.Table:
        _, ids, seen = _seen(bucket, np.uint32)
        return _by_part(*np.unique(ids[seen > 1], return_counts=True), parts)

    return run


def _add_up(part: pa.Table) -> pa.Table:
    ids, place = np.unique(_unpacked(part, "doc_ids"), return_inverse=True)
    return pa.table({"doc_id": ids, "shared": np.bincount(place, _unpacked(part, "counts", np.int32), len(ids)).astype(np.int64)})


def _list_shared(parts: int):
    """Per document, its shingles in a bucket that others have too, with the number of documents."""

    def run(bucket: pa.Table) -> pa.Table:
        hashes, ids, seen = _seen(bucket, np.int64)
        at = np.flatnonzero(seen > 1)
        at = at[np.argsort(ids[at], kind="stable")]
        return _by_part(*np.unique(ids[at], return_counts=True), parts, seen=seen[at], shingles=hashes[at])

    return run


def _rank(part: pa.Table) -> pa.Table:
    """Each document's shared shingles from all buckets, rare ones first."""
    ids = np.repeat(_unpacked(part, "doc_ids"), _unpacked(part, "counts", np.int32))
    seen, shingles = _unpacked(part, "seen"), _unpacked(part, "shingles")
    order = np.lexsort((shingles, seen, ids))
    there, first = np.unique(ids[order], return_index=True)
    bounds = pa.array(np.append(first, len(ids)), pa.int32())
    return pa.table({"doc_id": there, "shared": pa.ListArray.from_arrays(bounds, pa.array(shingles[order])), "seen": pa.ListArray.from_arrays(bounds, pa.array(seen[order]))})


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each document's set, in all and in the probed part, and a number that equal sets share."""
    for batch in batches:
        for texts in bytehash.slices(batch.column("text")):
            hashes, offsets = shingle_sets(texts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(bytehash.mix(hashes), dtype=np.uint64)])[offsets]
            probed = np.concatenate([[0], np.cumsum(hashes <= _bound(PROBE_PART))])[offsets]
            yield pa.record_batch(
                [_numbers(batch, texts), pa.array(np.diff(offsets)), pa.array(np.diff(probed)), pa.array(np.diff(sums).view(np.int64))],
                ["doc_id", "n_shingles", "n_probed", "set_key"],
            )


def _least_shared(n: str) -> str:
    """Fewest shingles that a set of ``n`` shares with any set alike enough."""
    return f"({PERCENT} * {n} + 99) div 100"


def _buckets(described: DataFrame, part: float) -> int:
    """Number of buckets that keeps each one within a task's memory, whatever the input's size."""
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    return 1 + int(total * part) // BUCKET_SHINGLES


def _with_possible_partner(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Documents left after those with too many shingles of their own are put aside.

    A shingle seen once in the probed part of the hash range belongs to one
    document only, whatever the other part holds.
    """
    buckets = _buckets(described, PROBE_PART)
    shared = (
        docs.mapInArrow(_dealt(PROBE_PART, buckets, brief=True), DEALT)
        .groupBy("bucket").applyInArrow(_count_shared(buckets), COUNTED)
        .groupBy("part").applyInArrow(_add_up, "doc_id long, shared long")
    )
    own = "n_probed - coalesce(shared, 0)"
    return described.where("n_shingles > 0").join(shared, "doc_id", "left").where(f"{own} <= n_shingles - {_least_shared('n_shingles')}").drop("shared")


def _rare_first(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per distinct set: its size ``n``, and the shingles it shares with others, rare ones first."""
    texts = docs.join(sized(nodes.select("doc_id")), "doc_id", "left_semi")
    buckets = _buckets(nodes, 1)
    shared = (
        texts.mapInArrow(_dealt(1, buckets, brief=False), DEALT)
        .groupBy("bucket").applyInArrow(_list_shared(buckets), LISTED)
        .groupBy("part").applyInArrow(_rank, "doc_id long, shared array<long>, seen array<long>")
        .join(nodes.select("doc_id", F.col("n_shingles").alias("n")), "doc_id")
        .where(f"size(shared) >= {_least_shared('n')}")
    )
    return stored(shared.select("doc_id", "n", "shared", "seen"), "shared")


def _boundary(sets: DataFrame) -> int:
    """Set size from which scanning lists costs less than listing pairs of shingles.

    A posting is compared with the hubs of its list, or with all of a shorter one.  Sizes are taken in steps of 4/3, so the table of costs has some
    dozens of rows.
    """
    first = "n - size(shared)"
    room = f"greatest(0, n - {_least_shared('n')} + 1 - ({first}))"
    costs = (
        sets.selectExpr("floor(ln(n) / ln(4/3)) as step", f"{room} as r", "seen")
        .selectExpr("step", "r * (r + 1) / 2D as pairs", f"aggregate(slice(seen, 1, int(r)), 0D, (s, x) -> s + least(x, {HUBS})) as lists")
        .groupBy("step").agg(F.sum("pairs").alias("pairs"), F.sum("lists").alias("lists")).orderBy("step").collect()
    )
    best, cost = 0, sum(c.lists for c in costs)
    for i, row in enumerate(costs):
        # Sets one step below the boundary take part in both ways.
        now = sum(c.pairs for c in costs[: i + 1]) + sum(c.lists for c in costs[i:])
        if now < cost:
            best, cost = int((4 / 3) ** (row.step + 1)), now
    return best


def _postings(sets: DataFrame, boundary: int) -> DataFrame:
    """Rows (doc_id, n, rest, key): two sets that are alike enough have a key in common.

    Order all shingles from rare to common.  Of a set of n shingles that must
    share at least c, the first n - c + k hold k of the shared ones.  Shingles
    that no other set has come first and need no key.  ``rest`` counts the
    set's shingles from the key on: the first key that two sets have in common
    bounds by it how many they can share.
    """
    room = f"int(greatest(0, n - {_least_shared('n')} + 1 - (n - size(shared))))"
    single = sets.where(F.col("n") * 100 >= boundary * PERCENT).selectExpr(
        "doc_id", "n", "size(shared) as own", f"posexplode(slice(shared, 1, {room})) as (at, key)").selectExpr(
        "doc_id", "n", "own - at as rest", "key")
    double = sets.where(F.col("n") < boundary).selectExpr("doc_id", "n", "size(shared) as own", f"slice(shared, 1, {room} + 1) as s").selectExpr(
        "doc_id", "n",
        "inline(flatten(transform(s, (x, i) -> transform(slice(s, i + 2, size(s)), y -> struct(own - i as rest, xxhash64(x, y) as key)))))")
    return single.unionByName(double)


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored ``pairs`` (a, b) whose sets are alike enough, compared in full."""
    left = sets.selectExpr("doc_id as a", "n as n_a", "shared as s_a")
    right = sets.selectExpr("doc_id as b", "n as n_b", "shared as s_b")
    common = "size(array_intersect(s_a, s_b))"
    return left.join(sized(pairs), "a").join(right, "b").where(f"100 * {common} >= {PERCENT} * (n_a + n_b - {common})").select(*pairs.columns)


def _open_lists(postings: DataFrame, turn: int) -> DataFrame:
    """Lists whose documents are in several groups: how many pairs of them are, and the list's hubs.

    Hubs are the first documents in a few random orders.  The orders are the same
    for all lists, so a group of copies has the same hubs in most of its lists.
    """
    hubs = [f"min(struct(xxhash64(doc_id, {turn * HUBS + i}) as place, doc_id as b, n as m, rest as rest_b, label as label_b)) as h{i}" for i in range(HUBS)]
    groups = postings.groupBy("key", "label").agg(F.count("*").alias("c"), *map(F.expr, hubs))
    lists = groups.groupBy("key").agg(
        F.count("*").alias("groups"), F.expr("(sum(c) * sum(c) - sum(c * c)) / 2D as pairs"), F.array(*[F.min(f"h{i}") for i in range(HUBS)]).alias("hubs"))
    return stored(lists.where("groups > 1").drop("groups"), "open-lists")


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups (node, root) after joining those that ``links`` (label, label_b) connect."""
    joined = components(links.select(F.col("label").alias("a"), F.col("label_b").alias("b")))
    if labels is None:
        return joined
    moved = labels.join(joined.select(F.col("node").alias("root"), F.col("root").alias("now")), "root", "left")
    return stored(moved.select("node", F.coalesce("now", "root").alias("root")).union(joined), "labels")


def _groups(sets: DataFrame) -> DataFrame | None:
    """Groups of sets that links connect, as (node, root) for every node but the roots; None without any.

    Two alike sets have a key in common.  Documents are compared with the hubs of
    their lists as long as each turn takes away a good part of the pairs that are
    still in different groups.  What is left is compared in blocks.
    """
    postings = stored(_postings(sets, _boundary(sets)), "postings")
    labels, turn, before = None, 0, None
    while True:
        if labels is None:
            labelled = postings.withColumn("label", F.col("doc_id"))
        else:
            labelled = postings.join(sized(labels), F.col("doc_id") == F.col("node"), "left").select(*postings.columns, F.coalesce("root", "doc_id").alias("label"))
        lists = _open_lists(labelled, turn)
        left = lists.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            return labels
        hubs = labelled.join(lists.select("key", F.explode("hubs").alias("h")), "key").select(*labelled.columns, "h.*")
        last = before is not None and left > (1 - GAIN) * before
        if last:
            links = _linked_blocks(labelled, hubs, sets)
        else:
            pairs = hubs.where(f"label <> label_b and {_NEAR} and {_ENOUGH}").select(F.col("doc_id").alias("a"), "b", "label", "label_b").distinct()
            links = _alike(stored(pairs, "candidates"), sets)
        links = stored(links, "links")
        if not links.isEmpty():
            labels = _merged(labels, links)
        if last:
            return labels
        turn, before = turn + 1, left


#: What sizes, and the shingles left from a common key on, allow two sets to be alike enough.
_NEAR = f"least(n, m) * 100 >= {PERCENT} * greatest(n, m)"
_ENOUGH = f"{100 + PERCENT} * least(rest, rest_b) >= {PERCENT} * (n + m)"


def _linked_blocks(labelled: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups (label, label_b) that links between any two of their documents connect.

    Documents that have their first hub in common form blocks.  Two blocks are
    compared if documents of different groups in them share a list.
    """
    near_hub = hubs.groupBy("doc_id", "label", "n").agg(F.min(F.struct("place", "b")).alias("hub"))
    share = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)
    parts = near_hub.groupBy("hub").agg(F.ceil(share).alias("parts"))
    members = stored(near_hub.join(parts, "hub").select("doc_id", "label", F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")), "blocks")

    inside = hubs.select("key", "doc_id", "n", "rest").distinct().join(members, "doc_id").groupBy("key", "block").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"))
    other = inside.select("key", *[F.col(c).alias(f"{c}_b") for c in inside.columns[1:]])
    apart = "block <= block_b and least(low, low_b) < greatest(high, high_b)"
    near = f"most * 100 >= {PERCENT} * least_b and most_b * 100 >= {PERCENT} * least"
    enough = f"{100 + PERCENT} * least(rest, rest_b) >= {PERCENT} * (least + least_b)"
    pairs = stored(inside.join(other, "key").where(f"{apart} and {near} and {enough}").select("block", "block_b").distinct(), "block-pairs")

    sides = pairs.select(F.xxhash64("block", "block_b").alias("pair"), F.explode(F.array_distinct(F.array("block", "block_b"))).alias("block"))
    rows = members.join(sized(stored(sides, "block-sides")), "block").join(sets.select("doc_id", "n", "shared"), "doc_id")
    tasks = 1 + rows.count() // TASK_ROWS
    dealt = rows.select(F.pmod("pair", F.lit(tasks)).alias("task"), "pair", "block", "label", "n", "shared")
    return dealt.groupBy("task").applyInArrow(_compare_blocks, "label long, label_b long").distinct()


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Groups that alike sets connect in each pair of blocks (or single block) of ``rows``, as few links as do."""
    rows = rows.combine_chunks().sort_by([("pair", "ascending"), ("block", "ascending")])
    pair, block, label, n = (rows.column(c).to_numpy() for c in ("pair", "block", "label", "n"))
    lists = rows.column("shared").combine_chunks()
    bounds, shingles = lists.offsets.to_numpy(), lists.values.to_numpy()
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    found, root = [], {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    for i, k in zip(start, np.append(start[1:], len(pair))):
        j = i + int(np.searchsorted(block[i:k], block[i], side="right"))
        j, first = (i, k) if j == k else (j, j)  # a single block is compared with itself
        a, b = shingles[bounds[i] : bounds[first]], shingles[bounds[j] : bounds[k]]
        common = np.intersect1d(a, b)
        both = np.zeros((first - i, k - j), dtype=np.float32)
        for at in range(0, len(common), 8192):
            some = common[at : at + 8192]
            both += _incidence(a, bounds[i : first + 1], some) @ _incidence(b, bounds[j : k + 1], some).T
        alike = (100 * both >= PERCENT * (n[i:first, None] + n[None, j:k] - both)) & (label[i:first, None] != label[None, j:k])
        for x, y in zip(*np.nonzero(alike)):
            one, two = top(int(label[i + x])), top(int(label[j + y]))
            if one != two:
                root[max(one, two)] = min(one, two)
                found.append((one, two))
    return pa.table({"label": pa.array([x for x, _ in found], pa.int64()), "label_b": pa.array([y for _, y in found], pa.int64())})


def _incidence(shingles: np.ndarray, bounds: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Which of the sorted ``columns`` each set has."""
    place = np.minimum(np.searchsorted(columns, shingles), len(columns) - 1)
    there = columns[place] == shingles
    out = np.zeros((len(bounds) - 1, len(columns)), dtype=np.float32)
    out[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[there], place[there]] = 1
    return out


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents are linked when the sets of their distinct five-word shingles
    have a Jaccard likeness of at least 0.75; ``component_id`` is the smallest
    doc_id that links lead to, the document's own included.  Shingles are
    compared by 64-bit hashes.

    A null or empty text, or one of white space only, has no shingles and is
    linked with nothing, not even with another empty one.  Equal texts are
    linked.  Rows without a doc_id get no component_id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    described = stored(docs.mapInArrow(_describe, "doc_id long, n_shingles long, n_probed long, set_key long"), "described")
    kept = stored(_with_possible_partner(docs.where("doc_id is not null"), described.where("doc_id is not null")), "kept")
    nodes = stored(kept.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "nodes")
    roots = _groups(_rare_first(docs, nodes))
    if roots is None:
        roots = nodes.selectExpr("doc_id as node", "doc_id as root").limit(0)
    nodes = nodes.join(roots, nodes.doc_id == roots.node, "left").select(
        "set_key", "n_shingles", F.coalesce("root", "doc_id").alias("group"))
    return described.join(sized(stored(nodes, "groups")), ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))
