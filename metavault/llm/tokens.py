"""Encode texts through a table of distinct words, and decode ids through a table of pieces.

White space never lies inside a token of a word-end vocabulary, nor does the
border between a letter and a full stop, so a text's ids are those of its words
in their order.  Spark counts the distinct words of all documents and encodes
each once.  The most frequent words, a bounded number, go to every task, where
ids are joined back by position; the long tail of rare words is encoded once per
batch.  Token files need no such table: each task remembers the words it met.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Most words that are sent to every task, and the longest of them.
TABLE_WORDS = 200_000
WORD_CHARS = 64

#: Words that a task remembers between batches.
REMEMBERED_WORDS = 400_000

#: Words that the tokenizer itself encodes at a time; each takes about a kilobyte meanwhile.
ENCODED_TOGETHER = 10_000

#: Letters that stand for themselves alone, and marks between which and a letter every word ends:
#: those of ASCII but apostrophes, which belong to endings, and < = > |, which combine or make special tokens.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = re.escape('!"#$%&()*+,-./:;?@[\\]^_`{}~')

#: A run of letters or of marks with a certain border on both sides, or else all up to the next blank.
WORDS = re.compile(rf"[{LETTERS}]++(?=[ \t\n\r{MARKS}]|\Z)|[{MARKS}]++(?=[ \t\n\r{LETTERS}]|\Z)|[^ \t\n\r]+")
PLAIN = re.compile(f"[{LETTERS}]+")


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition, with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _open(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def word_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Return a function that gives the packed ids of words as WORDS cuts them.

    Runs of plain letters go straight to the tokenizer's merges, letter by
    letter in the form that its normalizer and pre-tokenizer give them; this
    takes a fifth of the time.  The tokenizer deals with all other words itself.
    """
    tokenizer = _open(definition)
    merge = tokenizer.model.tokenize
    letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in map(chr, range(256)) if PLAIN.match(c)}

    def encode(words: list[str]) -> list[bytes]:
        found = [None] * len(words)
        others = []
        for i, word in enumerate(words):
            if PLAIN.fullmatch(word):
                ids = [token.id for token in merge(word.translate(letters))]
                found[i] = pack(f"<{len(ids)}I", *ids)
            else:
                others.append(i)
        for first in range(0, len(others), ENCODED_TOGETHER):
            part = others[first : first + ENCODED_TOGETHER]
            for i, e in zip(part, tokenizer.encode_batch([words[i] for i in part], add_special_tokens=False)):
                found[i] = pack(f"<{len(e.ids)}I", *e.ids)
        return found

    return encode


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = Counter()
        for text in batch.column("text").to_pylist():
            seen.update(WORDS.findall(text or ""))
        # A word seen once in a batch is most likely rare, and rare words need no place in the table.
        often = [(w, n) for w, n in seen.items() if n > 1 and len(w) <= WORD_CHARS]
        yield pa.record_batch([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"])


def word_table(docs: DataFrame, definition: str) -> dict[str, bytes]:
    """Ids of the most frequent words of all documents, as packed 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = word_encoder(shared.value)
        for batch in batches:
            yield pa.record_batch([batch.column("word"), pa.array(encode_words(batch.column("word").to_pylist()), pa.binary())], ["word", "ids"])

    words = docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table = words.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).select("word").mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist()))


def text_encoder(docs: DataFrame, definition: str) -> Callable[[], Callable[[list[str]], list[bytes]]]:
    """Return a function for tasks that makes an encoder of texts to packed ids."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, word_table(docs, definition)))

    def make() -> Callable[[list[str]], list[bytes]]:
        definition, table = shared.value
        encode_words = word_encoder(definition)

        def encode(texts: list[str]) -> list[bytes]:
            split = [WORDS.findall(text or "") for text in texts]
            rare = list({w for words in split for w in words if w not in table})
            own = dict(zip(rare, encode_words(rare)))
            return [b"".join([table[w] if w in table else own[w] for w in words]) for words in split]

        return encode

    return make


def remembering_encoder(definition: str) -> Callable[[list[str]], Iterator[bytes]]:
    """Return an encoder of texts to packed ids that keeps the words it met, up to a bound."""
    encode_words, known = word_encoder(definition), {}

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = WORDS.findall(text or "")
            new = list({w for w in words if w not in known})
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(zip(new, encode_words(new)))
            yield b"".join(map(known.__getitem__, words))

    return encode


def pieces(definition: str) -> list[str]:
    """The vocabulary's pieces, by id."""
    tokenizer = Tokenizer.from_str(definition)
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    numbers), decoded_sha256, and the ids and decoded text themselves.  A null
    text counts as empty and has no ids; every input row gives one row; other
    columns are ignored.  The tokenizer must have no decoder of its own, so
    that decoding joins pieces by blanks.
    """
    definition = read_tokenizer(tokenizer_path)
    make = text_encoder(docs, definition)
    shared = docs.sparkSession.sparkContext.broadcast(pieces(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, piece = make(), shared.value
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                packed = encode(part.column("text").to_pylist())
                ids = [np.frombuffer(p, dtype="<u4") for p in packed]
                decoded = [" ".join([piece[i] for i in x.tolist()]) for x in ids]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string()),
                     pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string()),
                     pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>, decoded string")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Write the ids of all texts as Parquet lists in ascending doc_id order.

    Each document ends with ``end_id``.  Ids are dictionary encoded, with
    delta encoding where a dictionary grows too large; small pages with page
    indexes and bounded row groups let readers fetch single documents or only
    the metadata columns.  Rows with equal doc_id are ordered by content, rows
    without one come first.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, before = TaskContext.get().partitionId(), remembering_encoder(shared.value), 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [np.frombuffer(p + end, dtype="<i4") for p in encode(rows.column("text").to_pylist())]
                count = np.array([len(x) for x in ids], dtype=np.int64)
                until = before + np.cumsum(count)
                yield pa.record_batch(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(until - count), pa.array(count),
                     pa.array(ids, pa.list_(pa.int32()))],
                    ["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before = int(until[-1])

    tied = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = tied.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    (
        ordered.mapInArrow(run, "doc_id long, part int, before long, n_tokens long, ids array<int>").write
        .option("parquet.block.size", 32 << 20).option("parquet.page.size", 256 << 10)
        .option("parquet.enable.dictionary", "true").option("parquet.writer.version", "PARQUET_2_0")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in parts:
        starts.append((row.part, total))
        total += row.n
    # One row per written part.
    known = spark.createDataFrame(starts, "part int, first long")
    return rows.join(F.broadcast(known), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of read token files, the CRC-32 of its ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<i4").tobytes()) for x in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
