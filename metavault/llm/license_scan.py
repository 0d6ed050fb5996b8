"""Find licence texts in documents by phrases and by set similarity with templates.

Each paragraph is a set of words.  A template is found where a paragraph holds
at least 90 % of its words.  The words of a template are ordered from rare to
frequent over all documents: a paragraph that holds enough of them must hold one
of the first few (prefix filter), and the place of the first one found bounds
how many can follow (positional filter).  Paragraphs with too few words are
skipped (length filter).  Templates are a fixed, small list, so their side of
the join travels inside the expressions and no document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Part of a template's distinct words, in percent, that a paragraph must hold.
CONTAINED_PERCENT = 90

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences of well-known licences and licence notices, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASE = " (?:" + "|".join(PHRASES) + ")(?= )"


def _plain(text: Column) -> Column:
    """Lower-case words separated by single blanks."""
    return F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " "))


def _template_words() -> list[tuple[str, list[str]]]:
    out = []
    for label, text in TEMPLATES:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        out.append((label, list(dict.fromkeys(words))))
    return out


def _paragraphs(text: Column) -> Column:
    blocks = F.split(F.translate(text, _UPPER, _LOWER), r"\n\s*\n")
    return F.transform(blocks, lambda b: F.array_distinct(F.split(F.trim(F.regexp_replace(b, _BETWEEN, " ")), " ")))


def _containment(paragraphs: Column, words: list[str]) -> Column:
    """Largest part of ``words`` that a paragraph holds, or 0 where none holds enough; ``words`` are rare first."""
    need = -(-len(words) * CONTAINED_PERCENT // 100)
    prefix = F.array(*map(F.lit, words[: len(words) - need + 1]))
    every = F.array(*map(F.lit, words))
    likely = F.filter(paragraphs, lambda p: (F.size(p) >= need) & F.arrays_overlap(p, prefix))
    held = F.array_max(F.transform(likely, lambda p: F.size(F.array_intersect(every, p))))
    return F.when(held >= need, held / len(words)).otherwise(0.0)


def word_frequencies(docs: DataFrame) -> dict[str, int]:
    """Number of documents that hold each template word; as many rows as the templates have words."""
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, words in _template_words() for w in words})])
    held = docs.select(F.explode(F.array_intersect(vocabulary, F.split(_plain(F.col("text")), " "))).alias("word"))
    return {r.word: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return the licences that each row of ``docs`` (doc_id, text) names or quotes.

    Columns: doc_id, n_words, n_base (places of naming phrases), first_word and
    last_word (their smallest and largest start, null without any),
    base_labels, labels (with those of the templates found) and score: 1 with a
    naming phrase, else the largest part of a template found, else 0.  A null or
    empty text has no words and empty labels.  Every row gives one row; other
    columns are ignored.
    """
    often = word_frequencies(docs)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", _plain(text).alias("words"), _paragraphs(text).alias("paragraphs"))
    templates = _template_words()
    found = [
        _containment(F.col("paragraphs"), sorted(words, key=lambda w: (often.get(w, 0), w))).alias(f"t{i}")
        for i, (_, words) in enumerate(templates)
    ]
    padded = F.concat(F.lit(" "), "words", F.lit(" "))
    rows = rows.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.split(padded, _PHRASE).alias("around"), F.regexp_extract_all(padded, F.lit(_PHRASE), F.lit(0)).alias("phrases"), *found)

    def blanks(c: Column) -> Column:
        return F.length(c) - F.length(F.replace(c, F.lit(" ")))

    some = F.size("phrases") > 0
    last = F.element_at("around", -1)
    base = F.array_compact(F.array(*[F.when(F.array_contains("phrases", " " + p), F.lit(label)) for p, label in PHRASES.items()]))
    own = F.array_compact(F.array(*[F.when(F.col(f"t{i}") > 0, F.lit(label)) for i, (label, _) in enumerate(templates)]))
    return rows.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.when(some, blanks(F.get("around", F.lit(0)))).cast("long").alias("first_word"),
        F.when(some, F.col("n_words") - (blanks(last) - 1) - blanks(F.element_at("phrases", -1))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.when(some, 1.0).otherwise(F.greatest(*[F.col(f"t{i}") for i in range(len(templates))])).cast("double").alias("score"),
    )
