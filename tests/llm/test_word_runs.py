"""Periodic runs of words against a scan of every lag, on texts made up for these tests."""

import hashlib
import random

import numpy as np

from metavault.llm import bytehash, word_runs

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def brute_force(text):
    words = (text or "").encode().split()
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    runs = sorted((s, e - s, q) for (s, e), q in best.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w.decode() for i, w in enumerate(words) if i not in gone)


def invented_texts():
    r = random.Random(3)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "a b " * 6, "A a " * 20, "x  y\tz\r\n" * 9 + "x", "é b c " * 7]
    for _ in range(150):
        words = r.choices("abcdefgh"[: r.randint(1, 8)], k=r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            block = r.choices("abcxyz", k=r.randint(1, 30))
            at = r.randint(0, len(words))
            n = r.randint(0, 4 * len(block))
            words[at:at] = (block * 5)[:n]
        texts.append(" ".join(words))
    return texts


def test_runs_match_a_scan_of_every_lag(spark):
    texts = invented_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[20], None, None), (None, texts[21], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.find_runs(docs).collect()), key=repr)
    assert got == sorted(((n, *brute_force(t)) for n, t, *_ in rows), key=repr)
    assert any(len(runs) > 1 for _, runs, _ in got)
    assert word_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b c " * 5 + "stop " + "d e " * 8 + "end"
    got = word_runs.summarize_runs(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    lines = "0,15,3\n16,16,2\n"
    assert tuple(got[0])[:6] == (1, 2, 16, 16, 2, 8000)
    assert got[0].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"a b c stop d e end").hexdigest()
    assert tuple(got[1])[:6] == (2, 0, None, None, None, None) and got[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_texts_are_hashed_in_pieces():
    text = ("word " * 9 + "x" * 50 + "\n").encode() * 60_000
    texts = bytehash.Texts(0, np.frombuffer(text + b"last one", dtype=np.uint8), np.array([0, len(text), len(text) + 8]))
    hashes, offsets = word_runs.word_hashes(texts)
    whole = bytehash.words(texts, bytehash.NON_SPACE, bytehash.EXACT)
    assert (hashes == whole.hashes).all() and (offsets == whole.offsets).all()
    runs = [r.tolist() for r in word_runs._runs(texts)]
    assert runs == [[[10 * i, 10 * i + 9, 1] for i in range(0)] + [[0, 600_000, 10]], []]
