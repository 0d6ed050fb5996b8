"""Ready-to-run corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text) as Parquet.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metavault.llm import decontamination, fingerprints, license_scan, quality, repeats, shingle_join, tokens, toxicity, turn_repair, url_filter, warc, word_runs
from metavault.llm.samples import remainder
from metavault.session import new_run_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the word-end BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    return repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that come from benchmark items."""
    return decontamination.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report, from the files, each document's place and checksum."""
    path = new_run_root(spark, "token-files")
    tokens.write_token_files(table(spark, data_dir, "documents"), word_tokenizer(), path)
    return tokens.token_checksums(tokens.read_token_files(spark, path))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every third label is held out to measure the classifier."""
    held_out = remainder(3) == 1
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited form, and how alike they are."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return tokens.encode_decode(table(spark, data_dir, "documents"), word_tokenizer()).drop("ids", "decoded")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; every fifth label is held out to measure the classifier."""
    held_out = remainder(5) == 0
    scored = quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return shingle_join.near_duplicate_groups(table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of each conversation and the cheapest edits that let user and assistant take turns."""
    return turn_repair.repair_report(table(spark, data_dir, "conversations"))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of each document that repeat the same words, and the text without the repeats."""
    return word_runs.summarize_runs(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report each page's record from them."""
    path = new_run_root(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
