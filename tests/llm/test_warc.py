"""WARC archives written and read back, with pages made up for these tests."""

import base64
import hashlib
import os
import random
from collections import Counter

import pytest

from metavault.llm import warc

SCHEMA = "page_id long, url string, html string, file string, key int, shard string"


def invented_pages():
    r = random.Random(4)
    bodies = ["<p>" + "".join(r.choices("abc é<>\r\n", k=r.randint(0, 3000))) for _ in range(40)]
    pages = [(i, f"https://example.com/{i}", r.choice(bodies)) for i in range(400)]
    pages += [(900 + i, None if i % 2 else "https://example.com/a\r\nX: y", html) for i, html in enumerate([None, "", "tiny", "tiny", "x" * 300_000, "WARC/1.1\r\n\r\n"])]
    return pages + [(7, "again", "other text"), (None, "no number", bodies[0]), pages[3], (-5, " blank ", bodies[0])]


def expected(pages, least):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = Counter()
    for page_id, _, html in pages:
        data = (html or "").encode()
        holder = first.get(html or "")
        revisit = page_id is not None and len(data) >= least and page_id > holder
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page_id, len(data), digest, "revisit" if revisit else "response", holder if revisit else None] += 1
    return out


@pytest.mark.parametrize("least", [0, 100])
def test_archives_hold_every_page(spark, tmp_path, least):
    pages = invented_pages()
    df = spark.createDataFrame([(*p, "own", 1, "own") for p in pages], SCHEMA)
    manifest = warc.write_archives(df.repartition(5), str(tmp_path / "a"), revisit_from=least, shards=4, file_bytes=20_000).collect()
    assert len(manifest) > 8 and len({m.shard for m in manifest}) == 4
    assert {m.file for m in manifest} | {"manifest"} == set(os.listdir(tmp_path / "a"))
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == expected(pages, least)
    stored = {r.page_id: bytes(r.payload) for r in rows if r.record_type == "response"}
    html = {p[0]: (p[2] or "").encode() for p in pages}
    assert all(stored[r.refers_to if r.refers_to is not None else r.page_id] == html[r.page_id] for r in rows if r.page_id not in (None, 7))
    assert {r.url for r in rows} >= {None, " blank ", "https://example.com/a%0D%0AX: y"}


def test_same_pages_give_the_same_files(spark, tmp_path):
    df = spark.createDataFrame([(*p, "own", 1, "own") for p in invented_pages()], SCHEMA)
    for name, parts in (("a", 3), ("b", 7)):
        warc.write_archives(df.repartition(parts), str(tmp_path / name), shards=3, file_bytes=50_000)
    files = [p for p in os.listdir(tmp_path / "a") if p != "manifest"]
    assert files and all((tmp_path / "a" / f).read_bytes() == (tmp_path / "b" / f).read_bytes() for f in files)
    with pytest.raises(FileExistsError):
        warc.write_archives(df, str(tmp_path / "a"))


def test_no_pages_and_damaged_archives(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "text", None, None, None)], SCHEMA)
    warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    file = warc.write_archives(df, str(tmp_path / "one")).first().file
    data = (tmp_path / "one" / file).read_bytes()
    (tmp_path / "one" / file).write_bytes(data[:-30])
    with pytest.raises(Exception, match="ended before|cut off|corrupt"):
        warc.read_archives(spark, str(tmp_path / "one")).collect()
