"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters over one, two and three words run along
the text, and the strongest answer of each filter decides.  The network is
trained on the whole texts of all labelled documents, which stay in Spark's tasks.
The first value of each embedding is the word's evidence in them, taken from the
other half of them while training, so rare words do not pass for signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.llm import bytehash
from metavault.llm.samples import labelled_documents
from metavault.llm.tables import extended, stored

BUCKET_BITS = 18

#: Words count by their first bytes, which inflected and compound forms share.
STEM_BYTES = 6

#: Standard errors by which a word must lean to one side to count as evidence.
CHANCE = 2.5

#: Logarithm of the ratio between both classes' shares from which a word counts as a strong signal.
STRONG = 3.0

#: Bend that every parameter has at least while training, so the nearly random values of an embedding stay unimportant.
SLACK = 1e-2

DEPTH = 4
FILTERS = 4
WIDTHS = (1, 2, 3)
THRESHOLD = 0.7

#: Words that a task takes at once while training; only a longer text is taken whole.
PIECE_WORDS = 1 << 17

#: Frequent short words that tell a text's language.
LANGUAGE_WORDS = {
    "en": "the of and to in is that for it with",
    "de": "der die und das ist nicht ein mit von zu",
    "fr": "le la les des et est une que pour dans",
    "es": "el los las y en es una por con del",
}


def _buckets(texts: bytehash.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = bytehash.words(texts, bytehash.ALNUM)
    stems = bytehash.byte_hash(bytehash.LOWER[texts.data]).of(words.start, np.minimum(words.end, words.start + STEM_BYTES))
    return (stems >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), words.offsets


def _language_table() -> np.ndarray:
    table = np.zeros((1 << BUCKET_BITS, len(LANGUAGE_WORDS)), dtype=np.float32)
    for i, words in enumerate(LANGUAGE_WORDS.values()):
        table[_buckets(next(bytehash.slices(pa.array([words]))))[0], i] = 1
    return table


@dataclass
class Model:
    """Embeddings, one filter bank per width, output layer and a logit shift per language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float
    shift: np.ndarray

    def pooled(self, ids: np.ndarray, offsets: np.ndarray, embedding: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer (at least 0) of each filter per text, and its place."""
        table = self.embedding if embedding is None else embedding
        n, count = len(ids), np.diff(offsets)
        vectors = table[ids]
        left = np.repeat(offsets[1:], count) - np.arange(n)
        filled = np.flatnonzero(count)
        pooled, places = [], []
        for width, bank in zip(WIDTHS, self.filters):
            answer = np.zeros((n, FILTERS), dtype=np.float32)
            for j in range(width):
                answer[: n - j if j else n] += vectors[j:] @ bank[j]
            answer[left < width] = 0
            best = np.zeros((len(count), FILTERS), dtype=np.float32)
            if len(filled):
                best[filled] = np.maximum.reduceat(answer, offsets[filled], axis=0)
            pooled.append(np.maximum(best, 0))
            places.append(answer)
        return np.concatenate(pooled, axis=1), places

    def logits(self, ids: np.ndarray, offsets: np.ndarray, embedding: np.ndarray | None = None) -> np.ndarray:
        return self.pooled(ids, offsets, embedding)[0] @ self.out + self.bias


def _languages(ids: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Language of each text by its frequent words; the last number stands for unknown."""
    sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[ids], axis=0, dtype=np.float64)])
    seen = sums[offsets[1:]] - sums[offsets[:-1]]
    return np.where(seen.max(axis=1) > 0, seen.argmax(axis=1), table.shape[1])


def _encoded(examples: DataFrame) -> DataFrame:
    """Each labelled text once, as the buckets of all its words, in one of two halves (``half``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in bytehash.slices(batch.column("text")):
                ids, offsets = _buckets(texts)
                part = batch.slice(texts.first, len(texts))
                words = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([part.column("doc_id"), part.column("label"), part.column("half"), words], ["doc_id", "label", "half", "ids"])

    halves = examples.select("doc_id", "text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    schema = extended(halves.drop("text").schema, "ids array<int>")
    return stored(halves.mapInArrow(run, schema).dropDuplicates(["doc_id"]), "labelled-words")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Encoded texts in pieces of one half and bounded size: half, labels, word buckets and offsets."""
    for batch in batches:
        for half in (0, 1):
            rows = pa.Table.from_batches([batch]).filter(pc.equal(batch.column("half"), half)).combine_chunks()
            if not len(rows):
                continue
            words = rows.column("ids").chunk(0)
            labels, offsets = rows.column("label").to_numpy().astype(np.int64), words.offsets.to_numpy().astype(np.int64)
            ids = words.values.to_numpy()
            first = 0
            while first < len(labels):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_WORDS, side="right")) - 1)
                yield half, labels[first:last], ids[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                first = last


def _word_counts(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each half and label, in all and per word bucket."""
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last bucket of each row counts the texts themselves.
        seen = np.zeros((4, size + 1), dtype=np.int64)
        for half, labels, ids, offsets in _pieces(batches):
            text = np.repeat(np.arange(len(labels)), np.diff(offsets))
            once = np.unique(text * size + ids)
            for label in (0, 1):
                seen[2 * half + label, :size] += np.bincount(once[labels[once // size] == label] % size, minlength=size)
                seen[2 * half + label, size] += np.count_nonzero(labels == label)
        cells = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(cells), pa.array(seen.ravel()[cells])], ["cell", "n"])

    found = encoded.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(4 * (size + 1), dtype=np.int64)
    seen[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    seen = seen.reshape(2, 2, size + 1)
    return seen[:, :, size], seen[:, :, :size]


def _evidence(texts: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Per word, how strongly it speaks for (above 0) or against toxicity at least, between -1 and 1."""
    ratio = np.log((seen[1] + 0.5) / (texts[1] + 1)) - np.log((seen[0] + 0.5) / (texts[0] + 1))
    error = np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    # What chance explains well enough says nothing, and a slight lean stays slight however many texts show it.
    return np.tanh(np.sign(ratio) * np.maximum(np.abs(ratio) - CHANCE * error, 0) / STRONG)


def _bends(model: Model, table: np.ndarray, ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Sums over texts: their weighted loss, its slope along every parameter of :func:`_flat`, and how the slopes bend."""
    pooled, answers = model.pooled(ids, offsets, table)
    filled, count = np.flatnonzero(np.diff(offsets)), np.diff(offsets)
    parts = []
    for w, width in enumerate(WIDTHS):
        own = slice(w * FILTERS, (w + 1) * FILTERS)
        part = np.zeros((len(count), width, DEPTH, FILTERS))
        if len(filled):
            place = np.where(answers[w] == np.repeat(pooled[:, own], count, axis=0), np.arange(len(ids))[:, None], len(ids))
            at = np.minimum.reduceat(place, offsets[filled], axis=0)
            # Only answers above 0 depend on their filter; others may have no place.
            share = model.out[own] * (pooled[filled, own] > 0)
            for j in range(width):
                part[filled, j] = (table[ids[np.minimum(at + j, len(ids) - 1)]] * share[:, :, None]).transpose(0, 2, 1)
        parts.append(part.reshape(len(count), -1))
    by = np.concatenate([*parts, pooled, np.ones((len(count), 1))], axis=1)
    logits = (pooled @ model.out + model.bias).astype(np.float64)
    chance, share = 1 / (1 + np.exp(-logits)), weight[labels]
    loss = share @ np.logaddexp(0, np.where(labels == 1, -logits, logits))
    return np.concatenate([[loss], by.T @ ((chance - labels) * share), ((by * (chance * (1 - chance) * share)[:, None]).T @ by).ravel()])


def _flat(model: Model) -> np.ndarray:
    return np.concatenate([*[bank.ravel() for bank in model.filters], model.out, [model.bias]]).astype(np.float64)


def _with(model: Model, flat: np.ndarray) -> Model:
    """``model`` with the parameters ``flat``."""
    ends = np.cumsum([bank.size for bank in model.filters])
    filters = [part.reshape(bank.shape).astype(np.float32) for part, bank in zip(np.split(flat[: ends[-1]], ends[:-1]), model.filters)]
    return replace(model, filters=filters, out=flat[ends[-1] : -1].astype(np.float32), bias=float(flat[-1]))


def train(examples: DataFrame, steps: int = 8) -> Model:
    """Fit a model on all rows of ``doc_id``, ``text`` and ``label`` (0 or 1); without both classes every text scores low.

    Each step sums the loss, its slopes and their bends over all texts.  Only
    these sums reach the driver, which takes a damped Newton step from them.
    """
    random = np.random.default_rng(7)
    base = random.normal(0, 0.01, (1 << BUCKET_BITS, DEPTH)).astype(np.float32)
    filters = [random.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0, :] += 1 / len(bank)
    languages = len(LANGUAGE_WORDS) + 1
    model = Model(base, filters, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -3.0, np.zeros(languages, np.float32))
    encoded = _encoded(examples)
    texts, seen = _word_counts(encoded)
    sizes = texts.sum(axis=0)
    if not sizes.all():
        return model
    tables = []
    for half in (0, 1):
        table = base.copy()
        table[:, 0] = _evidence(texts[1 - half], seen[1 - half])
        tables.append(table)
    shared = examples.sparkSession.sparkContext.broadcast(tables)
    weight = 1 / (2 * sizes)
    bare = replace(model, embedding=base[:0])
    flat, damping = _flat(bare), 0.3
    loss, slope, bend = _summed(encoded, bare, shared, weight)
    for _ in range(steps):
        moved = flat - np.linalg.solve(bend + damping * np.diag(np.diag(bend) + SLACK), slope)
        after = _summed(encoded, _with(bare, moved), shared, weight)
        if after[0] < loss:
            flat, (loss, slope, bend), damping = moved, after, damping / 4
        else:
            damping *= 4
    bare = _with(bare, flat)
    # Thresholds: per language, the logit that errs least on texts whose own evidence was held back.
    found = _logit_counts(encoded, bare, shared)
    spoken, logits, labels, n = (found.column(c).to_numpy() for c in ("language", "logit", "label", "n"))
    overall = _threshold(logits, labels, n)
    for language in range(languages):
        own = spoken == language
        enough = np.bincount(labels[own], weights=n[own], minlength=2).min() >= 20
        model.shift[language] = np.log(THRESHOLD / (1 - THRESHOLD)) - (_threshold(logits[own], labels[own], n[own]) if enough else overall)
    base[:, 0] = _evidence(texts.sum(axis=0), seen.sum(axis=0))
    return replace(bare, embedding=base)


def _summed(encoded: DataFrame, model: Model, tables: Broadcast, weight: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss of all texts, its slopes and their bends; large output weights cost a little."""
    flat = _flat(model)
    size = len(flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for half, labels, ids, offsets in _pieces(batches):
            total += _bends(model, tables.value[half], ids, offsets, labels, weight)
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    sums = encoded.select("label", "half", "ids").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    total = sums.toArrow().sort_by("place").column("part").to_numpy()
    loss, slope, bend = total[0], total[1 : 1 + size].copy(), total[1 + size :].reshape(size, size).copy()
    outs = np.arange(size - 1 - len(model.out), size - 1)
    slope[outs] += 1e-3 * flat[outs]
    bend[outs, outs] += 1e-3
    return loss + 5e-4 * flat[outs] @ flat[outs], slope, bend


def _logit_counts(encoded: DataFrame, model: Model, tables: Broadcast) -> pa.Table:
    """Number of texts per language, label and logit, which is rounded to a thousandth."""
    words = _language_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, labels, ids, offsets in _pieces(batches):
            logits = np.round(np.clip(model.logits(ids, offsets, tables.value[half]).astype(np.float64), -30, 30) * 1000)
            yield pa.record_batch([pa.array(_languages(ids, offsets, words)), pa.array(labels), pa.array(logits / 1000)], ["language", "label", "logit"])

    rows = encoded.select("label", "half", "ids").mapInArrow(run, "language long, label long, logit double")
    return rows.groupBy("language", "label", "logit").agg(F.count("*").alias("n")).toArrow()


def _threshold(logits: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> float:
    """Middle of the widest gap between logits that gives the fewest wrong answers, each counted by its share."""
    order = np.argsort(logits)
    ranked, toxic, clean = logits[order], (shares * labels)[order], (shares * (1 - labels))[order]
    wrong = (np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])).astype(np.float64)
    # No threshold parts equal logits.
    wrong[1:-1][np.diff(ranked) == 0] = np.inf
    edges = np.concatenate([[ranked[0] - 2], ranked, [ranked[-1] + 2]])
    gaps = np.where(np.isclose(wrong, wrong.min(), rtol=1e-9, atol=1e-6), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.7) to ``docs``.

    The model learns ``labels.toxic`` from the label rows that ``learn_from``
    allows.  Only a text's words enter its score; a null or empty text gets the
    score of no signal.  All columns and rows of ``docs`` are kept; columns
    named score or predicted are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((train(labelled_documents(docs, labels, "toxic", learn_from)), _language_table()))
    kept = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = model.value
        for batch in batches:
            for texts in bytehash.slices(batch.column("text")):
                ids, offsets = _buckets(texts)
                logits = network.logits(ids, offsets) + network.shift[_languages(ids, offsets, languages)]
                score = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
                part = batch.slice(texts.first, len(texts))
                yield pa.record_batch([*part.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                                      [*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, extended(kept.schema, "score double, predicted int"))
