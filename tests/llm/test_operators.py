"""Corpus operators against brute-force versions on small, invented documents."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from metavault.llm import decontamination, fingerprints, license_scan, repeats, shingle_join, tokens, url_filter

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, ids string, n_words string"


def invented_texts():
    """Texts made up for these tests: copies, near copies, shared passages, empty and odd ones."""
    r = random.Random(5)

    def words(n):
        return " ".join("".join(r.choices("abcdeéß", k=r.randint(2, 6))) for _ in range(n))

    passage, long = words(70), words(300)
    texts = [words(r.randint(1, 120)) for _ in range(20)]
    texts += [long, long, long.replace("a", "A", 3), long + " " + words(5), words(30) + " " + passage, passage + words(40), words(10) + passage + "\n" + passage]
    texts += ["", None, " \n ", "x" * 450, "ab" * 300, "one two", "one two", "ONE two", "<|endoftext|> a<|startoftext|>b", "It's 12.5\u00a0km\u2003Σίσυφος ΣΣ", "a\tb\r\nc  d"]
    texts += ["MIT License mit license", "the Apache License, and the GNU General Public License.", "Licensed under CC BY-NC 4.0.", words(2000)]
    return texts, passage


@pytest.fixture(scope="module")
def rows():
    texts, _ = invented_texts()
    return [(i, t, None, "x", None) for i, t in enumerate(texts)] + [(3, texts[3], 1.0, None, "y"), (None, "no number", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def same(got, want):
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))


@pytest.mark.parametrize("block", [repeats.BLOCK_PHRASES, 1])
def test_repeats_match_brute_force(docs, rows, nothing, block, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_PHRASES", block)
    data = [(n, (t or "").encode()) for n, t, *_ in rows]
    seen = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    want = []
    for n, t in data:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((n, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    same(repeats.remove_repeats(docs).select(columns).collect(), want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_suffixes_are_ranked_by_their_first_200_bytes():
    r = random.Random(3)
    part = bytes(r.choices(b"ab\xff", k=260))
    data = b"".join([part, b"x", part[:230], part[10:], b"\x00" * 450, part])
    ranks = repeats._ranks(np.frombuffer(data, dtype=np.uint8))
    whole = range(len(data) - 199)
    order = {s: i for i, s in enumerate(sorted({data[i : i + 200] for i in whole}))}
    places = sorted({int(ranks[i]) for i in whole})
    assert [places.index(ranks[i]) for i in whole] == [order[data[i : i + 200]] for i in whole]


def test_benchmark_overlap_matches_brute_force(spark, docs, rows, nothing):
    def words(text):
        return [w for w in WORD.findall((text or "").encode().lower())]

    texts, passage = invented_texts()
    items = [(1, passage), (2, " ".join(passage.split()[5:25])), (10, "One, TWO"), (11, "a"), (12, None), (13, ""), (2, passage), (None, texts[0]), (14, texts[0])]
    want = []
    for n, text, *_ in rows:
        have, hit, found = words(text), set(), set()
        for item, other in items:
            w = words(other)
            size = min(10, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w and item is not None else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        want.append((n, len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    same(decontamination.benchmark_overlap(docs, benchmark).collect(), want)
    assert decontamination.benchmark_overlap(nothing, benchmark).count() == 0
    assert not decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("contaminated or n_items > 0").count()


def test_license_phrases_match_brute_force(docs, rows, nothing):
    want = []
    for n, text, *_ in rows:
        words = [w.decode() for w in WORD.findall((text or "").encode().lower())]
        found = [(i, label) for i in range(len(words)) for p, label in license_scan.PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        want.append((n, len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({x for _, x in found}))))
    got = license_scan.scan_licenses(docs)
    same(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect(), want)
    assert [r.labels for r in got.where("score = 1 and n_base = 0").collect()] == ["cc-by-nc"]
    assert license_scan.scan_licenses(nothing).count() == 0


def test_encoding_matches_whole_text(docs, rows, nothing, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    want = []
    for n, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want.append((n, len(ids), ids, whole.decode(ids, skip_special_tokens=False)))
    got = tokens.encode_decode(docs, tokenizer_path).select("doc_id", "n_tokens", "ids", "decoded").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert tokens.encode_decode(nothing, tokenizer_path).count() == 0


def test_words_cut_at_marks_have_the_librarys_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["\u0130. I", "a.<|endoftext|>.b", "foo.,<x \"q\" (it's) don't. 12.5,a e\u0301. \u0958. a\u00a0b.", "\u017ftop. ÀÉ,ß;ÿ? µª.", "\"'s", ".\u0338 a", "x\u0338.", "a\x0b.b", "", None]
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    definition = tokens.read_tokenizer(path)
    assert list(tokens.remembering_encoder(definition)(texts)) == want
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    assert list(tokens.remembering_encoder(definition)(texts * 2)) == want * 2


def test_token_files_round_trip(spark, docs, rows, nothing, tokenizer_path, tmp_path):
    whole = Tokenizer.from_file(tokenizer_path)
    tokens.write_token_files(docs, tokenizer_path, str(tmp_path / "ids"))
    got = tokens.token_checksums(tokens.read_token_files(spark, str(tmp_path / "ids"))).orderBy("start").collect()
    before, want = 0, []
    for n, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((n, before, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        before += len(ids)
    assert [tuple(r) for r in got] == want
    tokens.write_token_files(nothing, tokenizer_path, str(tmp_path / "none"))
    assert tokens.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_fingerprints_follow_descending_numbers(docs, rows, nothing):
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    want = []
    for i, (n, text, *_) in enumerate(order):
        text, after = text or "", order[(i + 1) % len(order)][1] or ""
        half = len(text) // 2
        want.append((n, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    got = fingerprints.fingerprint_edits(docs).collect()
    same([r[:3] for r in got], want)
    prints = {}
    texts = {n: t or "" for n, t, *_ in rows}
    for r in got:
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert fingerprints.fingerprint_edits(nothing).count() == 0


def test_half_edited_short_texts_stay_alike(spark):
    r = random.Random(8)
    texts = [" ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(200))[:size] for size in (12, 20, 40, 63, 64, 100, 141, 200, 283, 400, 767, 768, 1000)]
    ranks = fingerprints.entropy_ranks(spark.createDataFrame([(t,) for t in texts], "text string"))
    prints = fingerprints.fingerprints([t.encode() for t in texts], ranks)
    for i, text in enumerate(texts):
        changed = fingerprints.fingerprints([fingerprints.edited(text, texts[i - 1]).encode()], ranks)[0]
        unrelated = max(fingerprints.likeness(prints[i], p) for k, p in enumerate(prints) if k != i)
        assert fingerprints.likeness(prints[i], changed) > max(0.2, unrelated)


def test_entropy_of_every_window():
    data = np.frombuffer(invented_texts()[0][4].encode() * 2, dtype=np.uint8)
    for i, got in enumerate(fingerprints.entropies(data)):
        p = np.bincount(data[i : i + 64]) / 64
        assert abs(-(p[p > 0] * np.log2(p[p > 0])).sum() / 6 * 1000 - got) < 1.01


def test_longest_url_rule_wins(spark):
    # Addresses invented for this test.
    urls = {
        "http://A.example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/#a": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "https://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/", "block"),
        "x://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"),
        "http://b.net?q=/": ("b.net", "", None, None),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for row, (host, path, rule, verdict) in zip(url_filter.judge_urls(pages).orderBy("page_id").collect(), urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id = 2")).collect()} == {"allow"}


def linked_groups(rows):
    """Size of each document's shingle set and the smallest number that links lead to, from all pairs."""
    sets = {}
    for n, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[n] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {n: n for n in sets if n is not None}
    links = [(a, b) for a in group for b in group if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return [(n, len(sets[n]), group.get(n)) for n, *_ in rows]


def test_near_duplicate_groups_match_brute_force(docs, rows, nothing):
    same(shingle_join.near_duplicate_groups(docs).collect(), linked_groups(rows))
    assert shingle_join.near_duplicate_groups(nothing).count() == 0


def test_large_groups_of_near_copies_match_brute_force(spark):
    r = random.Random(6)
    rows = []
    for group, edits in enumerate([1, 2, 3, 4]):
        base = [f"w{r.randint(0, 500)}" for _ in range(130)]
        for _ in range(90):
            words = list(base)
            for at in r.sample(range(130), r.randint(0, edits)):
                words[at] = f"x{r.random()}"
            rows.append((len(rows) * 7 % 1000 + 1000 * group, " ".join(words)))
    got = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    same(got, linked_groups(rows))
    assert len({c for *_, c in got}) > 4
