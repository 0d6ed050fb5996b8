"""Labelled documents to fit classifiers on: all of them, or a bounded, balanced sample."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.llm.tables import sized, stored

#: Most documents per class, and characters of each, that a classifier is fitted on.
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 20_000


def remainder(modulus: int, column: str = "doc_id") -> Column:
    """Fold of a document: CRC-32 of its number as text, modulo ``modulus``; 0 for a missing number."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(0))


def known_labels(labels: DataFrame, label: str, rows: Column) -> DataFrame:
    """One ``label`` per doc_id among the labels that ``rows`` allows; 1 for a document labelled both ways."""
    return labels.where(rows & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, rows: Column) -> DataFrame:
    """The whole text and ``label`` of every labelled document; repeated rows of ``docs`` stay."""
    known = sized(stored(known_labels(labels, label, rows), "known-labels"))
    return docs.join(known, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: Column) -> pa.Table:
    """Return up to SAMPLE_ROWS texts of each class as ``text``, ``label`` and ``weight``.

    ``weight`` is the number of labelled documents that a sampled one stands for,
    so weighted counts follow the classes' shares among all labels.

    ``rows`` says which labels may be learnt from.  Labels are picked by a hash
    of their doc_id, so the sample does not depend on partitioning.  Missing
    labels and repeated rows are left out; a document labelled both ways counts as 1.
    """
    known = known_labels(labels, label, rows)
    sizes = known.groupBy("label").agg(F.greatest(F.count("*") / SAMPLE_ROWS, F.lit(1.0)).alias("weight"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        picked = part if picked is None else picked.union(part)
    picked = picked.join(F.broadcast(sizes), "label")
    found = docs.join(F.broadcast(picked), "doc_id").select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, SAMPLE_CHARS).alias("text"), "label", "weight")
    return found.dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "label", "weight").toArrow()
