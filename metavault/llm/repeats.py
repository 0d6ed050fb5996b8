"""Removal of long byte strings that occur more than once in a corpus.

The documents are parsed the prefix-free way: triggers, the least rolling hash
of every 200-byte string, cut each document into phrases that overlap by less
than one such string.  Equal strings hold equal triggers at equal places, and
at least 84 of their bytes lie on one side of the 32-byte trigger.  So each
phrase is cut in two there and keyed by its trigger with the 84 bytes before or
after it: equal strings always lie in phrases with the same key, and a trigger
that stands everywhere spreads over many keys.

The parse says where phrases stand, the dictionary keeps each distinct phrase
once.  A phrase that occurs again is repeated as a whole.  Different phrases
with the same key are brought together once each, and the suffix array of their
texts puts equal strings next to each other.  Keys of very many phrases are
dealt out in blocks; strings found once in their block are then compared
between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metavault.llm import bytehash
from metavault.llm.tables import extended, sized, stored

#: Length of a string that counts as repeated, and of the windows that make triggers.
SPAN_BYTES = 200
TRIGGER_BYTES = 32

#: Bytes that a string has at least before or after its trigger.
SIDE_BYTES = (SPAN_BYTES - TRIGGER_BYTES) // 2

#: Phrases of one key, and bytes of any keys, whose suffixes are sorted together; a phrase has at most 284 bytes.
BLOCK_PHRASES = 4_000
SORTED_BYTES = 1 << 21

RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per phrase: its text, first string, number of strings, key and content hash."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        for texts in bytehash.slices(batch.column("text")):
            n = len(texts.data)
            if n < SPAN_BYTES:
                continue
            hashes = bytehash.byte_hash(texts.data)
            at = np.arange(n - TRIGGER_BYTES + 1)
            trigger = bytehash.last_least(hashes.of(at, at + TRIGGER_BYTES), SPAN_BYTES - TRIGGER_BYTES + 1)
            text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(trigger)]
            whole = np.flatnonzero(np.arange(len(trigger)) + SPAN_BYTES <= texts.offsets[text + 1])
            if not len(whole):
                continue
            trigger = trigger[whole]
            late = trigger - whole >= SIDE_BYTES
            first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (late[1:] != late[:-1])]))
            count = np.diff(np.append(first, len(whole)))
            start, trigger, late = whole[first], trigger[first], late[first]
            key = hashes.of(trigger - SIDE_BYTES * late, trigger + TRIGGER_BYTES + SIDE_BYTES * ~late) ^ late.astype(np.uint64)
            phrase = hashes.of(start, start + count - 1 + SPAN_BYTES)
            yield pa.record_batch(
                [pa.array(keys[texts.first + text[start]]), pa.array(start - texts.offsets[text[start]]), pa.array(count.astype(np.int32)),
                 pa.array(key.view(np.int64)), pa.array(phrase.view(np.int64))],
                ["text_key", "start", "strings", "key", "phrase"],
            )


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given phrases of each text."""
    for batch in batches:
        for key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "parts"))):
            yield pa.record_batch(
                [pa.array([p["key"] for p in parts], pa.int64()), pa.array([p["block"] for p in parts], pa.int32()),
                 pa.array([key if p["seen"] == 1 else None for p in parts], pa.int64()), pa.array([p["start"] for p in parts], pa.int64()),
                 pa.array([text[p["start"] : p["start"] + p["strings"] - 1 + SPAN_BYTES] for p in parts], pa.binary())],
                ["key", "block", "text_key", "start", "bytes"],
            )


def _ranks(data: np.ndarray) -> np.ndarray:
    """Place of every suffix in the order of their first 200 bytes; suffixes that agree in those share one.

    Suffixes are ranked by 5 bytes, and two ranks at a time give those by 10 to
    160 and by 200 bytes.  Both ranks and the suffix fit in one number, so each
    turn sorts plain numbers.  Suffixes with fewer bytes left get some place.
    """
    n = len(data)
    bits, low = np.uint64(21), np.uint64((1 << 21) - 1)
    padded = np.concatenate([data, np.zeros(5, dtype=np.uint8)]).astype(np.uint64)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(5):
        value = (value << np.uint64(8)) | padded[i : n + i]
    rank = np.empty(n, dtype=np.uint64)
    for step in (5, 10, 20, 40, 80, SPAN_BYTES - 160, 0):
        ordered = np.sort((value << bits) | np.arange(n, dtype=np.uint64))
        value = ordered >> bits
        rank[ordered & low] = np.cumsum(np.concatenate([[False], value[1:] != value[:-1]]))
        value = rank << bits
        value[: n - step] |= rank[step:]
    return rank.astype(np.int64)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted phrases into tables of at most SORTED_BYTES that hold all phrases of their keys and blocks."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            rest.append(batch)
        if not rest:
            continue
        rows = pa.Table.from_batches(rest).combine_chunks()
        key, block = (rows.column(c).to_numpy() for c in ("key", "block"))
        edges = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
        if batch is None:
            edges = np.append(edges, len(rows))
        size = np.concatenate([[0], np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy(), dtype=np.int64)])
        first = 0
        while len(edges) and first < edges[-1]:
            end = edges[max(np.searchsorted(size[edges], size[first] + SORTED_BYTES, side="left") - 1, np.searchsorted(edges, first, side="right"))]
            yield rows.slice(first, end - first)
            first = int(end)
        rest = rows.slice(first).to_batches()


def _shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the strings that two phrases of a key share.

    Where a key has several blocks, a string found once in its block comes with
    its hash, and one found there more often also gives a row of its hash alone.
    """
    for rows in _whole_keys(batches):
        size = pc.binary_length(rows.column("bytes")).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), dtype=np.uint8)
        strings = size - SPAN_BYTES + 1
        phrase = np.repeat(np.arange(len(size)), strings)
        inner = np.arange(len(phrase)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = np.repeat(np.cumsum(size) - size, strings) + inner
        rank = _ranks(data)[at]
        shared = np.bincount(rank)[rank] > 1
        known = rows.column("text_key").is_valid().to_numpy()
        start = rows.column("start").to_numpy()

        # Neighbouring shared strings of a phrase make one run.
        one = np.flatnonzero(shared & known[phrase])
        head = np.flatnonzero(np.concatenate([[True], (np.diff(one) != 1) | (np.diff(phrase[one]) != 0)])[: len(one)])
        run = one[head]
        split = rows.column("block").to_numpy()[phrase] > 0
        alone = np.flatnonzero(split & ~shared)
        once = np.flatnonzero(split & shared)
        once = once[np.unique(rank[once], return_index=True)[1]]
        looked = np.concatenate([alone, once])
        hashes = bytehash.byte_hash(data).of(at[looked], at[looked] + SPAN_BYTES) if len(looked) else np.zeros(0, dtype=np.uint64)

        place = np.concatenate([run, looked])
        text_key = rows.column("text_key").combine_chunks().take(pa.array(phrase[place]))
        decided = np.arange(len(place)) >= len(run) + len(alone)
        yield pa.record_batch(
            [pc.if_else(pa.array(decided), pa.scalar(None, pa.int64()), text_key), pa.array(start[phrase[place]] + inner[place]),
             pa.array(np.concatenate([np.diff(np.append(head, len(one))), np.ones(len(looked), dtype=np.int64)]).astype(np.int32)),
             pa.array(np.concatenate([np.zeros(len(run), dtype=np.int64), hashes.view(np.int64)]), mask=np.arange(len(place)) < len(run))],
            ["text_key", "start", "strings", "suffix"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated bytes out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            if runs:
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(edge, [r["start"] for r in runs], 1)
                np.add.at(edge, [r["start"] + r["strings"] - 1 + SPAN_BYTES for r in runs], -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                text = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text)
        others = [c for c in batch.schema.names if c not in ("text", "runs", "text_key")]
        yield pa.record_batch(
            [batch.column(c) for c in others]
            + [pa.array([len(t) + r for t, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
               pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()), pa.array(kept, pa.binary())],
            [*others, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a 200-byte string occurring more than once covers.

    The result has one row per row of ``docs``, with all its columns but ``text``,
    and n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    ``kept``, the remaining bytes.  All occurrences go, the first included;
    overlapping ones in one text count.  A null text counts as empty; texts
    under 200 bytes stay whole; equal rows get equal results; columns with the
    names of results are replaced; an empty table gives an empty result.  Whole
    phrases, and strings of different blocks, are compared by 64-bit hashes.
    """
    docs = docs.drop(*StructType.fromDDL(RESULT).names, "text_key", "runs")
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")).cast("binary")).withColumn("text_key", F.xxhash64("text"))
    texts = rows.where(F.length("text") >= SPAN_BYTES).select("text_key", "text")
    parse = stored(texts.mapInArrow(_phrases, "text_key long, start long, strings int, key long, phrase long"), "parse")
    keys = parse.groupBy("key").agg(F.count("*").alias("n"), F.min("phrase").alias("least"), F.max("phrase").alias("most")).where("n > 1")
    keys = stored(keys.select("key", F.when(F.col("least") < F.col("most"), F.ceil(F.col("n") / BLOCK_PHRASES)).alias("blocks")), "keys")
    again = stored(parse.join(keys, "key"), "again")

    # Keys of one phrase need no comparison: it is repeated as a whole.
    dictionary = again.where("blocks is not null").groupBy("key", "phrase", "blocks").agg(
        F.count("*").alias("seen"), F.min(F.struct("text_key", "start", "strings")).alias("at"))
    dictionary = stored(dictionary, "dictionary")
    whole = again.where("blocks is null").select("text_key", "start", "strings").union(
        again.join(sized(dictionary.where("seen > 1").select("key", "phrase")), ["key", "phrase"], "left_semi").select("text_key", "start", "strings"))

    # A phrase may stand in many texts; one place is enough to read its bytes.
    block = F.when(F.col("blocks") > 1, F.pmod("phrase", "blocks") + 1).otherwise(0).cast("int")
    parts = dictionary.groupBy("at.text_key").agg(F.collect_list(F.struct("key", block.alias("block"), "at.start", "at.strings", "seen")).alias("parts"))
    phrases = texts.groupBy("text_key").agg(F.first("text").alias("text")).join(parts, "text_key").mapInArrow(
        _phrase_texts, "key long, block int, text_key long, start long, bytes binary")
    shared = stored(
        phrases.repartition("key", "block").sortWithinPartitions("key", "block")
        .mapInArrow(_shared_strings, "text_key long, start long, strings int, suffix long"), "shared")
    between = shared.where("suffix is not null").groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix")
    single = shared.where("suffix is null").union(shared.where("text_key is not null").join(between, "suffix", "left_semi").select(*shared.columns))

    runs = whole.union(single.select("text_key", "start", "strings")).distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    return rows.join(stored(runs, "runs"), "text_key", "left").mapInArrow(_cut, extended(docs.drop("text").schema, RESULT))
