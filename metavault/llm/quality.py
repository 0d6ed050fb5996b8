"""Quality scores from how well a text compresses with good and with bad examples.

Two zstandard dictionaries hold labelled good and bad text.  A text resembles
the side whose dictionary makes it smaller; the difference of the two sizes,
divided by their sum, is turned into a probability by a logistic curve fitted
on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.llm.samples import labelled_sample
from metavault.llm.tables import extended

THRESHOLD = 0.3

#: Bytes of each dictionary, of one example in it, and of the pieces that texts are compressed in.
DICTIONARY_BYTES = 256 << 10
EXAMPLE_BYTES = 1 << 10
PIECE_BYTES = 4 << 10


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False))
    return made


def difference(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Size with the bad dictionary less size with the good one, over their sum; 0 for an empty text."""
    if not text:
        return 0.0
    bad, good = (sum(len(c.compress(text[i : i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES)) for c in compressors)
    return (bad - good) / (bad + good)


def fit(sample: pa.Table) -> tuple[tuple[bytes, bytes], float, float]:
    """Return the two dictionaries, and slope and offset of the score's curve."""
    labels = sample.column("label").to_numpy().astype(np.int64)
    texts = [t.encode() for t in sample.column("text").to_pylist()]
    order = np.random.default_rng(11).permutation(len(texts))
    content, rest = [bytearray(), bytearray()], []
    sides = [order[labels[order] == side] for side in (0, 1)]
    room = min(DICTIONARY_BYTES, *(sum(min(len(texts[i]), EXAMPLE_BYTES) for i in side[: len(side) // 2]) for side in sides))
    for value, side in enumerate(sides):
        for i in side:
            if len(content[value]) < room:
                content[value] += texts[i][:EXAMPLE_BYTES]
            else:
                rest.append(i)
    if not room:
        return (b"no examples", b"no examples"), 0.0, 0.0
    dictionaries = (bytes(content[0][:room]), bytes(content[1][:room]))
    compressors = _compressors(dictionaries)
    x = np.array([difference(texts[i], compressors) for i in rest])
    y = labels[rest]
    weight = len(y) / (2 * np.maximum(np.bincount(y, minlength=2), 1))[y]
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    curve = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ ((p - y) * weight) + 0.1 * curve
        bend = (design * (p * (1 - p) * weight)[:, None]).T @ design + 0.1 * np.eye(2)
        curve -= np.linalg.solve(bend, slope)
    # Put the place that errs least, both classes counting alike, at the threshold.
    ranked = np.argsort(x)
    good, bad = (y[ranked] * weight[ranked]), ((1 - y[ranked]) * weight[ranked])
    wrong = np.concatenate([[0], np.cumsum(good)]) + bad.sum() - np.concatenate([[0], np.cumsum(bad)])
    at = int(wrong.argmin())
    edges = np.concatenate([[x[ranked[0]]], x[ranked], [x[ranked[-1]]]])
    middle = (edges[at] + edges[at + 1]) / 2
    slope = max(curve[0] / scale, 1e-3)
    return dictionaries, float(slope), float(np.log(THRESHOLD / (1 - THRESHOLD)) - slope * middle)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.3) to ``docs``.

    The dictionaries hold ``labels.quality`` examples from the label rows that
    ``learn_from`` allows.  Whole texts are compressed, in pieces.  A null or
    empty text scores as one that resembles both sides alike.  All rows and
    columns of ``docs`` are kept; columns named score or predicted are replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "quality", learn_from)))
    kept = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionaries, slope, offset = fitted.value
        compressors = _compressors(dictionaries)
        for batch in batches:
            x = np.array([difference((t or "").encode(), compressors) for t in batch.column("text").to_pylist()], dtype=np.float64)
            score = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                                  [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, extended(kept.schema, "score double, predicted int"))
