"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, encode.

``run(spark, sf_dir)`` applies STAGES to the ``documents`` of a data folder.
Each stage takes (spark, docs, sf_dir) and works on all that the one before
kept; its result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.llm import decontamination, repeats, shingle_join, tokens, toxicity
from metavault.llm.jobs import table, word_tokenizer
from metavault.llm.tables import stored, without


def packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all columns but the text as ``row``, out of the way of columns that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scored = toxicity.score_toxicity(packed(docs), table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where("predicted = 0").select("row.*", "text").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; equal rows count once.

    Rows without a doc_id stay, and so do different texts under one doc_id.
    """
    groups = shingle_join.near_duplicate_groups(docs)
    extra = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-duplicates")
    kept = without(docs, extra)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))


def without_broken_characters(text: Column) -> Column:
    """Take bytes that are no whole character out of a text; replacement characters that it held before stay."""
    for old, new in (("\x10", "\x10a"), ("\ufffd", "\x10b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in (("\ufffd", ""), ("\x10b", "\ufffd"), ("\x10a", "\x10")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; a character cut in two goes whole."""
    cut = repeats.remove_repeats(packed(docs).withColumn("missing", F.col("text").isNull()))
    kept = F.col("kept").cast("string")
    text = F.when(~F.col("missing"), F.when(F.col("n_removed") == 0, kept).otherwise(without_broken_characters(kept)))
    n_chars = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length(text))
    changed = {"text": text, "n_chars": n_chars}
    return cut.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = decontamination.benchmark_overlap(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, stored(hits.where("contaminated").select("doc_id").distinct(), "contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return tokens.encode_decode(docs, word_tokenizer()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
