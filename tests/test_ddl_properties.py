"""Definition rewrites against a character-by-character Python reading of the same rules."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metavault.functions import ddl


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each single-quoted literal; a backslash escapes the next character."""
    spans, i = [], 0
    while i < len(text):
        if text[i] == "'":
            j = i + 1
            while j < len(text) and text[j] != "'":
                j += 2 if text[j] == "\\" else 1
            end = min(j + 1, len(text))
            spans.append((i, end))
            i = end
        else:
            i += 1
    return spans


def blocked(ch: str) -> bool:
    return ch in "_./-" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"


def retarget_reference(text: str, source: str, target: str) -> str:
    inside = set()
    for a, b in literal_spans(text):
        inside.update(range(a, b))
    out, i = [], 0
    while i < len(text):
        if i not in inside and (i == 0 or not blocked(text[i - 1])):
            for quoted in (True, False):
                token = f"`{source}`" if quoted else source
                end = i + len(token)
                if text.startswith(token, i) and end < len(text) and text[end] == "." and not (set(range(i, end + 1)) & inside):
                    out.append((f"`{target}`" if quoted else target) + ".")
                    i = end + 1
                    break
            else:
                out.append(text[i])
                i += 1
            continue
        out.append(text[i])
        i += 1
    return "".join(out)


def properties_reference(text: str) -> str:
    for m in re.finditer(r"(?m)^TBLPROPERTIES", text):
        after = text[m.end() : m.end() + 1]
        if not (after and (after.isascii() and (after.isalnum() or after == "_"))):
            return text[: m.start()]
    return text


def location_reference(text: str) -> str:
    lines = text.split("\n")
    kept = []
    for k, line in enumerate(lines):
        last = k == len(lines) - 1
        if line.startswith("LOCATION '"):
            continue
        kept.append(line + ("" if last else "\n"))
    return "".join(kept)


alphabet = st.sampled_from(["src", "src.", "`src`.", "`", "'", "\\", ".", "/", "-", "_", "a", "é", " ", "\n", "x.", "LOCATION '", "TBLPROPERTIES", "TBLPROPERTIES_", "CREATE TABLE "])
texts = st.lists(alphabet, max_size=14).map("".join)


def run(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "ddl string")
    return [r[0] for r in df.select(fn(F.col("ddl"))).collect()]


@settings(max_examples=20, deadline=None)
@given(batch=st.lists(texts, min_size=1, max_size=25))
def test_rewrites_match_reference(spark, batch):
    got = run(spark, batch, lambda c: ddl.retarget_catalog(c, "src", "dst"))
    assert got == [retarget_reference(t, "src", "dst") for t in batch]
    assert run(spark, batch, ddl.strip_properties) == [properties_reference(t) for t in batch]
    assert run(spark, batch, ddl.strip_location) == [location_reference(t) for t in batch]


def idempotent_reference(text: str) -> str:
    if text.startswith("CREATE TABLE ") and not text.startswith("CREATE TABLE IF NOT EXISTS "):
        return "CREATE TABLE IF NOT EXISTS " + text[len("CREATE TABLE "):]
    return text


@settings(max_examples=15, deadline=None)
@given(batch=st.lists(texts, min_size=1, max_size=25))
def test_make_idempotent_and_production_chain_are_stable(spark, batch):
    assert run(spark, batch, ddl.make_idempotent) == [idempotent_reference(t) for t in batch]
    once = run(spark, batch, lambda c: ddl.restore_statement(c, "src", "dst", test_mode=False))
    twice = run(spark, once, lambda c: ddl.restore_statement(c, "src", "dst", test_mode=False))
    assert once == twice
    assert not any(line.startswith("TBLPROPERTIES") and not line[13:14].isalnum() and line[13:14] != "_"
                   for t in once for line in t.split("\n"))
