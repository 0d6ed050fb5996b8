"""Find stretches of text that repeat the same words with a fixed period, and cut them to one period.

Most words of most texts are in no such run.  A run of LEAST_WORDS words or more
that holds its period twice repeats at least half of LEAST_WORDS words in a row,
so each of its words lies in a string of that many words that occurs again in
the run.  Words without such a string occur too rarely to join a run and split
the text; the same holds again inside each part, until nothing more splits.

What is left is scanned lag by lag.  A run of period q holds two neighbouring
multiples of q, so for each lag only these places are compared, and a match is
extended to both sides.  All lags of a part of n words take about n log n
comparisons, so a long text that repeats from end to end stays affordable.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.llm.bytehash import EXACT, NON_SPACE, SLICE_BYTES, WORD_BASE, RangeHash, Texts, mix, slices, words
from metavault.llm.tables import extended

#: Fewest words of a run.
LEAST_WORDS = 12

#: Most places compared at once.
PAIRS = 1 << 21


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, letter case kept, and the first word of each text; a very long text is read in pieces."""
    if len(texts.data) <= 2 * SLICE_BYTES:
        found = words(texts, NON_SPACE, EXACT)
        return found.hashes, found.offsets
    blanks = np.flatnonzero(~NON_SPACE[texts.data])
    cuts = blanks[np.minimum(np.searchsorted(blanks, np.arange(SLICE_BYTES, len(texts.data), SLICE_BYTES)), len(blanks) - 1)] if len(blanks) else []
    bounds = np.unique(np.concatenate([texts.offsets, cuts]).astype(np.int64))
    hashes, first = [], [0]
    for start, end in zip(bounds[:-1], bounds[1:]):
        hashes.append(words(Texts(0, texts.data[start:end], np.array([0, end - start])), NON_SPACE, EXACT).hashes)
        first.append(first[-1] + len(hashes[-1]))
    return np.concatenate(hashes), np.array(first)[np.searchsorted(bounds, texts.offsets)]


def _places(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers first[i], first[i] + 1, ... (count[i] of them), with i beside each."""
    of = np.repeat(np.arange(len(count)), count)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]


def split_rare(ranges: RangeHash, start: np.ndarray, end: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Split parts [start, end) at words that are too rare for a run, until none is left."""
    size = least // 2
    while True:
        long = end - start >= least
        start, end = start[long], end[long]
        if not len(start):
            return start, end
        part, at = _places(start, end - start - size + 1)
        key = ranges.of(at, at + size) ^ mix(part.astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        twice = np.zeros(len(key) + 1, dtype=bool)
        twice[1:-1] = key[order][1:] == key[order][:-1]
        again = order[twice[:-1] | twice[1:]]
        # Words that lie in a repeated string, counted from where such strings begin and end.
        change = np.zeros(int(end[-1]) + 2, dtype=np.int64)
        np.add.at(change, at[again], 1)
        np.add.at(change, at[again] + size, -1)
        inside = np.cumsum(change) > 0
        word_part, word = _places(start, end - start)
        keep = inside[word]
        joined = np.zeros(len(word) + 1, dtype=bool)
        joined[1:-1] = keep[1:] & keep[:-1] & (word_part[1:] == word_part[:-1])
        now = word[keep & ~joined[:-1]], word[keep & ~joined[1:]] + 1
        if len(now[0]) == len(start) and (now[0] == start).all() and (now[1] == end).all():
            return now
        start, end = now


def _alike(ranges: RangeHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words after (or before) places ``a`` and ``b`` are the same, at most ``most``."""
    got = np.zeros(len(a), dtype=np.int64)
    for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
        more = got + (1 << bit)
        fits = np.flatnonzero(more <= most)
        x, y, n = a[fits], b[fits], more[fits]
        same = ranges.of(x - n, x) == ranges.of(y - n, y) if back else ranges.of(x, x + n) == ranges.of(y, y + n)
        got[fits[same]] = n[same]
    return got


def _same(ranges: RangeHash, start: np.ndarray, lag: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the words [start, end) are those ``lag`` words later."""
    return ranges.of(start, end) == ranges.of(start + lag, end + lag)


def scan_lags(hashes: np.ndarray, ranges: RangeHash, start: np.ndarray, end: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of the parts [start, end) as rows (first word, end, smallest period)."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    part, lag = _places(np.ones(len(start), dtype=np.int64), (end - start) // 2)
    count = (end[part] - start[part] - 1) // lag
    total = np.cumsum(count)
    low = 0
    while low < len(lag):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + PAIRS, side="right")))
        pair, step = _places(np.zeros(high - low, dtype=np.int64), count[low:high])
        q, s, e = lag[low:high][pair], start[part[low:high]][pair], end[part[low:high]][pair]
        a = s + step * q
        # Words q apart are the same on q places in a row, so at least on half of them before or after this one.
        half = np.maximum(least // 2, q) // 2
        hit = (hashes[a] == hashes[a + q]) & (_same(ranges, a, q, np.minimum(a + half, e - q)) | _same(ranges, np.maximum(a - half, s), q, a))
        q, s, e, a = q[hit], s[hit], e[hit], a[hit]
        first = a - _alike(ranges, a, a + q, a - s, back=True)
        last = a + q + _alike(ranges, a, a + q, e - a - q, back=False)
        long = last - first >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack([first[long], last[long], q[long]], axis=1), axis=0))
        low = high
    runs = np.unique(np.concatenate(found), axis=0)
    # Sorted by place, then period: the first of each stretch has its smallest period.
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[fresh]


def _runs(texts: Texts) -> Iterator[np.ndarray]:
    """Runs of each text as rows (first word, end, period), by first word and period."""
    hashes, offsets = word_hashes(texts)
    ranges = RangeHash(hashes, WORD_BASE)
    runs = scan_lags(hashes, ranges, *split_rare(ranges, offsets[:-1], offsets[1:]))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], offsets)
    for i, first in enumerate(offsets[:-1]):
        yield runs[bounds[i] : bounds[i + 1]] - [first, first, 0]


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by single blanks, without those that a run repeats after its first period."""
    parts = text.split()
    if len(runs):
        change = np.zeros(len(parts) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        parts = compress(parts, (np.cumsum(change) == 0).tolist())
    return b" ".join(parts)


def find_runs(docs: DataFrame) -> DataFrame:
    """Return doc_id, ``runs`` (start, length, period; by start, then period) and ``collapsed`` text of every row of ``docs``.

    Words are separated by blanks, tabs and line ends, compared exactly and
    numbered from 0.  A run is a stretch of LEAST_WORDS words or more, and of at
    least twice its smallest period, that its neighbours don't continue.
    ``collapsed`` keeps a run's first period only.  A null text has no words;
    rows with equal doc_id are handled one by one; other columns are ignored.
    """
    kind = "array<struct<start:long,length:long,period:long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                every, out = list(_runs(texts)), []
                raw, bounds = texts.data.tobytes(), texts.offsets.tolist()
                for i, runs in enumerate(every):
                    out.append(collapsed(raw[bounds[i] : bounds[i + 1]], runs))
                flat = np.concatenate(every)
                struct = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1] - flat[:, 0]), pa.array(flat[:, 2])], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(r) for r in every])]), pa.int32()), struct)
                yield pa.record_batch([batch.column("doc_id").slice(texts.first, len(texts)), lists, pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, extended(rows.select("doc_id").schema, f"runs {kind}, collapsed string"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return per row of ``docs`` its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smallest period; a
    text without runs has nulls there.  ``exponent_milli`` is the number of
    periods in the longest run, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = find_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("x"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id", "n_runs", (-F.col("x.before")).alias("start"), F.col("x.length").alias("length"), (-F.col("x.shorter")).alias("period"),
        F.floor(F.col("x.length") * 1000 / -F.col("x.shorter")).alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat("lines", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
