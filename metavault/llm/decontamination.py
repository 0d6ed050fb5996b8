"""Find benchmark passages in documents by winnowed word fingerprints.

Of all five-word hashes in a window of ten words, the least is kept.  Two equal
windows keep the same one, so a join on the kept hashes finds every window that
a document shares with a benchmark item; the hits are then extended to whole
windows and compared in full.  Items under ten words are one window each and
are looked up by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.llm import bytehash
from metavault.llm.tables import sized, stored

WINDOW_WORDS = 10
GRAM_WORDS = 5
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _windows(words: bytehash.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, content hash and winnowed fingerprint of all windows of ``size`` words."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = bytehash.RangeHash(words.hashes, bytehash.WORD_BASE)
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    whole = hashes.of(at, at + size)
    if size < WINDOW_WORDS:
        return at, whole, whole
    every = np.arange(n - GRAM_WORDS + 1)
    grams = hashes.of(every, every + GRAM_WORDS)
    return at, whole, grams[bytehash.last_least(grams, size - GRAM_WORDS + 1)[at]]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in bytehash.slices(batch.column("text")):
            words = bytehash.words(texts, bytehash.ALNUM)
            count = np.diff(words.offsets)
            for size in range(1, WINDOW_WORDS + 1):
                at, whole, kept = _windows(words, size)
                text = words.text_of()[at]
                fits = (count[text] == size) | (size == WINDOW_WORDS)
                yield pa.record_batch(
                    [batch.column("item_id").take(pa.array(text[fits] + texts.first)), pa.array(np.full(fits.sum(), size, np.int32)),
                     pa.array(whole[fits].view(np.int64)), pa.array(kept[fits].view(np.int64))],
                    ["item_id", "size", "whole", "kept"],
                )


def _fingerprints(sizes: list[int]):
    """Distinct winnowed fingerprints of each text, for the window sizes that items have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for texts in bytehash.slices(batch.column("text")):
                words = bytehash.words(texts, bytehash.ALNUM)
                for size in sizes:
                    at, _, kept = _windows(words, size)
                    text = words.text_of()[at]
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (kept[1:] != kept[:-1]) | (text[1:] != text[:-1])
                    yield pa.record_batch(
                        [pa.array(keys[texts.first + text[new]]), pa.array(np.full(new.sum(), size, np.int32)), pa.array(kept[new].view(np.int64))],
                        ["text_key", "size", "kept"],
                    )

    return run


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole windows around the fingerprints that a text shares with the benchmark."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        hits = batch.column("hits").to_pylist()
        for texts in bytehash.slices(batch.column("text"), most=1):
            words = bytehash.words(texts, bytehash.ALNUM)
            found = hits[texts.first]
            for size in {h["size"] for h in found}:
                at, whole, kept = _windows(words, size)
                near = np.isin(kept.view(np.int64), np.array([h["kept"] for h in found if h["size"] == size]))
                yield pa.record_batch(
                    [pa.array(np.full(near.sum(), keys[texts.first])), pa.array(np.full(near.sum(), size, np.int32)),
                     pa.array(whole[near].view(np.int64)), pa.array(at[near])],
                    ["text_key", "size", "whole", "at"],
                )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count, per row of ``docs`` (doc_id, text), the words that lie in a window of a benchmark item.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item_ids) and contaminated.  Null and empty texts have no words
    and no hits; an item without words or without item_id matches nothing; equal
    rows get equal results; other columns are ignored; empty tables are fine.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = stored(items.mapInArrow(_item_windows, "item_id string, size int, whole long, kept long").distinct(), "item-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    wanted = sized(stored(windows.select("size", "kept").distinct(), "item-fingerprints"))
    hits = (
        texts.mapInArrow(_fingerprints(sizes), "text_key long, size int, kept long")
        .join(wanted, ["size", "kept"], "left_semi").distinct()
        .groupBy("text_key").agg(F.collect_list(F.struct("size", "kept")).alias("hits"))
    )
    hits = stored(hits, "hits")
    contents = sized(stored(windows.select("size", "whole").distinct(), "item-contents"))
    found = stored(
        texts.join(sized(hits.select("text_key")), "text_key", "left_semi").dropDuplicates(["text_key"]).join(hits, "text_key")
        .mapInArrow(_extended, "text_key long, size int, whole long, at long")
        .join(contents, ["size", "whole"], "left_semi"), "found")
    words = found.groupBy("text_key").agg(F.collect_list(F.struct("at", "size")).alias("w")).selectExpr(
        "text_key", "cast(size(array_distinct(flatten(transform(w, x -> sequence(x.at, x.at + x.size - 1))))) as long) as n_hit")
    named = (
        found.select("text_key", "size", "whole").distinct().join(windows.select("size", "whole", "item_id").distinct(), ["size", "whole"])
        .groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    result = stored(words.join(named, "text_key"), "overlap")
    return texts.join(result, "text_key", "left").select(
        "doc_id",
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
