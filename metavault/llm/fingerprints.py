"""Fingerprints of documents from their most improbable byte windows.

Every 64-byte window has an entropy.  How often each entropy occurs is counted
over all documents; rare ones rank first.  Windows that stay the best-ranked of
their neighbourhood are a text's features.  They go into a chain of Bloom
filters, and two fingerprints are compared by the overlap of their filters'
bits beyond what chance gives.

Short texts hold few such windows or none, so they have features from 8-byte
windows as well.  Those follow in filters of their own, behind an empty one, and
the kind of features that two texts share more of decides.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.llm import bytehash
from metavault.llm.tables import stored

WINDOW_BYTES = 64
#: A feature is the best-ranked window in one run of so many that hold it; a run has as many windows as a window has bytes.
POPULAR = 4

#: Texts under SHORT_BYTES have features from windows of FINE_BYTES too, and under TINY_BYTES from every TINY_WINDOW bytes.
SHORT_BYTES = 768
FINE_BYTES = 8
TINY_BYTES = 64
TINY_WINDOW = 3

FILTER_BITS = 2048
FILTER_FEATURES = 128
FEATURE_BITS = 5
ENTROPY_STEPS = 1000

#: Documents fingerprinted at once.
BATCH_ROWS = 500

#: Bytes compared at once, few enough to stay in a core's own cache.
BLOCK_BYTES = 1 << 15

_LOGS = np.zeros(WINDOW_BYTES + 2, dtype=np.int64)
_LOGS[1:] = np.round(np.arange(1, WINDOW_BYTES + 2) * np.log2(np.arange(1, WINDOW_BYTES + 2)) * (1 << 20))


def _repeats(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step of the window, how often the leaving byte stands in it, and the entering byte in the rest of the next one."""
    ahead, behind = np.ones(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for start in range(0, len(data), BLOCK_BYTES):
        end = start + BLOCK_BYTES
        for distance in range(1, window):
            same = data[start : min(end, len(data) - distance)] == data[start + distance : end + distance]
            ahead[start : start + len(same)] += same
            behind[start + distance : start + distance + len(same)] += same
    return ahead[: len(data) - window].astype(np.int64), behind[window:].astype(np.int64)


def entropies(data: np.ndarray, window: int = WINDOW_BYTES) -> np.ndarray:
    """Entropy of each window of ``window`` bytes in whole steps from 0 to ENTROPY_STEPS."""
    n = len(data)
    if n < window:
        return np.zeros(0, dtype=np.int64)
    left, here = _repeats(data, window)
    first = _LOGS[np.bincount(data[:window])].sum()
    total = first + np.concatenate([[0], np.cumsum(_LOGS[left - 1] - _LOGS[left] + _LOGS[here + 1] - _LOGS[here])])
    top = _LOGS[window]
    return (top - total) * ENTROPY_STEPS // top


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, ENTROPY_STEPS + 1), dtype=np.int64)
    for batch in batches:
        column = batch.column("text")
        short = column.filter(pc.less(pc.binary_length(column), SHORT_BYTES))
        for kind, (part, window) in enumerate(((column, WINDOW_BYTES), (short, FINE_BYTES))):
            for texts in bytehash.slices(part):
                found = entropies(texts.data, window)
                # Windows across the border of two texts do not count.
                end = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(found)]
                seen[kind] += np.bincount(found[np.arange(len(found)) + window <= end], minlength=ENTROPY_STEPS + 1)
    kind, entropy = np.nonzero(seen)
    yield pa.record_batch([pa.array(kind), pa.array(entropy), pa.array(seen[kind, entropy])], ["kind", "entropy", "n"])


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy by its frequency over all documents, rare first; never seen ones rank last.

    The second row ranks the entropies of 8-byte windows by their frequency over all short documents.
    """
    found = docs.select("text").mapInArrow(_histogram, "kind long, entropy long, n long")
    seen = np.full((2, ENTROPY_STEPS + 1), np.iinfo(np.int64).max)
    for row in found.groupBy("kind", "entropy").agg(F.sum("n").alias("n")).collect():
        seen[row.kind, row.entropy] = row["n"]
    # Windows of few distinct bytes are filler, such as rules and blanks, and say little about a text.
    seen[:, : ENTROPY_STEPS // 6] = np.iinfo(np.int64).max
    ranks = np.empty((2, ENTROPY_STEPS + 1), dtype=np.uint64)
    for kind in (0, 1):
        ranks[kind, np.argsort(seen[kind], kind="stable")] = np.arange(ENTROPY_STEPS + 1)
    return ranks


def _features(texts: bytehash.Texts, hashes: bytehash.RangeHash, window: int, ranks: np.ndarray) -> list[np.ndarray]:
    """Hashes of each text's features, in their order."""
    best = bytehash.last_least(ranks[entropies(texts.data, window)] << np.uint64(32), window)
    # Runs of windows across the border of two texts do not count.
    end = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(best)]
    places, times = np.unique(best[np.arange(len(best)) + 2 * window - 1 <= end], return_counts=True)
    places = places[times >= window // POPULAR]
    return np.split(hashes.of(places, places + window), np.searchsorted(places, texts.offsets[1:-1]))


def _filters(features: np.ndarray) -> np.ndarray:
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    link = np.arange(len(features)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        bits[link, (features >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """For each text a chain of Bloom filters, one row of bytes each; an empty text has none.

    Features of short texts' smaller windows follow behind a row of zeros.
    """
    out = []
    for part in bytehash.slices(pa.array(texts, pa.binary())):
        hashes = bytehash.byte_hash(part.data)
        sizes = np.diff(part.offsets)
        large = _features(part, hashes, WINDOW_BYTES, ranks[0])
        short = np.flatnonzero((sizes > 0) & (sizes < SHORT_BYTES))
        small = dict(zip(short.tolist(), _fine_features([texts[part.first + i] for i in short], ranks[1])))
        for i, size in enumerate(sizes.tolist()):
            if not size:
                out.append(np.zeros((0, FILTER_BITS // 8), dtype=np.uint8))
            elif i in small and len(small[i]):
                out.append(np.concatenate([_filters(large[i]), np.zeros((1, FILTER_BITS // 8), dtype=np.uint8), _filters(small[i])]))
            else:
                out.append(_filters(large[i] if len(large[i]) else hashes.of(part.offsets[i : i + 1], part.offsets[i + 1 : i + 2])))
    return out


def _fine_features(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Features of short texts from smaller windows, and of the shortest ones from every few bytes."""
    out = []
    for part in bytehash.slices(pa.array(texts, pa.binary())):
        hashes = bytehash.byte_hash(part.data)
        for start, end, fine in zip(part.offsets[:-1], part.offsets[1:], _features(part, hashes, FINE_BYTES, ranks)):
            if end - start < TINY_BYTES:
                places = np.arange(start, max(start, end - TINY_WINDOW + 1))
                fine = np.concatenate([fine, hashes.of(places, places + TINY_WINDOW)])
            out.append(fine)
    return out


def _kinds(chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the large and of the small windows."""
    border = np.flatnonzero(~chain.any(axis=1))
    at = border[0] if len(border) else len(chain)
    return chain[:at], chain[at + 1 :]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of the kind of features that both share more of; 1 for equal, 0 against an empty chain."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    return max(_overlap(x, y) for x, y in zip(_kinds(a), _kinds(b)))


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain of the best bit overlap with the other; 0 against an empty one."""
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    many = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for one in a:
        own = int(np.bitwise_count(one).sum(dtype=np.int64))
        both = np.bitwise_count(b & one).sum(axis=1, dtype=np.int64)
        chance = own * many / FILTER_BITS
        total += max(0.0, float(((both - chance) / np.maximum(np.minimum(own, many) - chance, 1e-9)).max()))
    return min(1.0, total / len(a))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first as many characters of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


OUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
ENDS = "part int, place int, number long, words string"


def _packed(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def _rows(documents: list[tuple], following: list[tuple], ranks: np.ndarray) -> list[tuple]:
    """Results for documents (number, text, fingerprint), each with the one that follows it."""
    changed = [edited(text, after[1]).encode() for (_, text, _), after in zip(documents, following)]
    rows = []
    for (number, text, own), after, data, other in zip(documents, following, changed, fingerprints(changed, ranks)):
        rows.append((number, len(text), hashlib.sha256(data).hexdigest(), _packed(own), _packed(other), likeness(own, other), likeness(own, after[2])))
    return rows


def _documents(numbers: list, texts: list[str], ranks: np.ndarray) -> list[tuple]:
    return list(zip(numbers, texts, fingerprints([text.encode() for text in texts], ranks)))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text), its edited form and the next document.

    The next document is the one with the next smaller doc_id (after the last:
    the first); equal doc_ids follow each other by content, rows without one come
    last.  The edited text has its last half replaced by the beginning of the
    next document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Null texts count as empty and
    have an empty fingerprint; a single document follows itself.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranks = docs.sparkSession.sparkContext.broadcast(entropy_ranks(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish all rows but the last of a partition, whose next document lies elsewhere."""
        from pyspark import TaskContext

        part, table, last, opening = TaskContext.get().partitionId(), ranks.value, [], None
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                rows = batch.slice(first, BATCH_ROWS)
                found = last + _documents(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), table)
                opening, last = opening or found[0][:2], found[-1:]
                yield _batch([(*row, None, None, None, None) for row in _rows(found[:-1], found[1:], table)])
        if last:
            none = (None,) * 7
            yield _batch([(*none, part, 0, *opening), (*none, part, 1, *last[0][:2])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        for batch in batches:
            numbers, texts, following = (batch.column(c).to_pylist() for c in ("number", "words", "following"))
            rows = _rows(_documents(numbers, texts, table), _documents(numbers, following, table), table)
            yield _batch([(*row, None, None, None, None) for row in rows]).select(_NAMES[:7])

    tied = docs.withColumn("tie", F.xxhash64("text"))
    order = [F.desc("doc_id"), F.desc("tie")]
    done = stored(tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").mapInArrow(run, f"{OUT}, {ENDS}"), "fingerprints")
    # Two rows per partition: its first and its last document.
    ends = done.where("part is not null")
    parts = [r.part for r in ends.select("part").distinct().orderBy("part").collect()]
    if not parts:
        return done.select(*_NAMES[:7])
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    heads = ends.where("place = 0").select(F.col("part").alias("next"), F.col("words").alias("following"))
    open_rows = ends.where("place = 1").join(F.broadcast(after), "part").join(heads, "next").select("number", "words", "following")
    return done.where("part is null").select(*_NAMES[:7]).union(open_rows.mapInArrow(finish, OUT))


_TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.int32(), pa.int64(), pa.string()]
_NAMES = [c.split()[0] for c in f"{OUT}, {ENDS}".split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_TYPES)
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, _TYPES)], _NAMES)
