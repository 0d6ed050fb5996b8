"""Restore order of views: each view after the views it reads.

References are taken from the view text, outside string literals and
comments, and compared without regard to letter case.  Only references to
other views of the same set become dependency edges (an equi-join, never a
pairing of all views).  Levels are then assigned in rounds: a view gets level
k when all the views it reads have levels below k.  Each round is one join
and one aggregate over the edges; the assigned levels are checkpointed every
round so the plan does not grow with the depth.  Views on or behind a cycle
never get a level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.functions.ddl import retarget_catalog
from metavault.operators.filters import INFORMATION_SCHEMA, KEY, NO_DEFINITION
from metavault.session import checkpoint_root

_PART = r"(?:`[^`]*`|[\p{L}\p{Nd}_]+)"
_NAME = rf"{_PART}(?:\s*\.\s*{_PART}){{0,2}}"
_ITEM = rf"{_NAME}(?:\s+(?:AS\s+)?(?!(?:JOIN|FROM)\b){_PART})?"
# Everything between FROM or JOIN and the end of its comma-separated names.
READ_LIST = rf"(?i)\b(?:FROM|JOIN)\s+({_ITEM}(?:\s*,\s*{_ITEM})*)"
# Names that a WITH clause gives to subqueries.
SUBQUERY_NAME = rf"(?i)(?:\bWITH(?:\s+RECURSIVE)?\s|,)\s*({_PART})\s*(?:\([^()]*\)\s*)?AS\s*\("
# A name in full: catalog, schema and view, not part of a longer word, name or path.
FULL_NAME = rf"(?<![\p{{L}}\p{{Nd}}_./-]){_PART}\.{_PART}\.{_PART}(?![\p{{L}}\p{{Nd}}_])"
# Literals and comments as pieces of their own; quoted names may hold any character.
_PIECES = r"'(?:[^'\\]++|\\[\s\S])*+(?:'|\\?\z)|--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/|\z)|`[^`]*+`|[^'`/-]++|[\s\S]"
_REF = ["ref_catalog", "ref_schema", "ref_name"]


def _code(text: Column) -> Column:
    """The text with a blank for each string literal and comment."""
    hidden = lambda p: p.startswith("'") | p.startswith("--") | p.startswith("/*")
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PIECES), 0), lambda p: F.when(hidden(p), " ").otherwise(p)), "")


def _parts(name: Column) -> Column:
    """Parts of a dotted name in lower case, without backticks."""
    return F.transform(F.regexp_extract_all(name, F.lit(_PART), 0), lambda p: F.lower(F.regexp_replace(p, "^`|`$", "")))


def view_references(views: DataFrame, text_column: str = "view_definition") -> DataFrame:
    """Names (KEY, ref_catalog, ref_schema, ref_name; in lower case) after FROM or JOIN in each view's text.

    Shorter names are completed with the view's own catalog and schema; names
    of subqueries in a WITH clause are left out.
    """
    code = views.select(*KEY, _code(F.col(text_column)).alias("code")).select(
        *KEY, F.regexp_extract_all("code", F.lit(READ_LIST), 1).alias("lists"),
        F.transform(F.regexp_extract_all("code", F.lit(SUBQUERY_NAME), 1), lambda n: F.get(_parts(n), 0)).alias("subqueries"))
    names = code.select(*KEY, "subqueries", F.explode(F.flatten(F.transform("lists", lambda x: F.regexp_extract_all(
        x, F.lit(rf"(?:^|,)\s*({_NAME})"), 1)))).alias("name"))
    parts = names.select(*KEY, "subqueries", _parts(F.col("name")).alias("p"))
    n = F.size("p")
    return parts.where((n > 1) | ~F.array_contains("subqueries", F.get("p", F.lit(0)))).select(
        *KEY,
        F.when(n == 3, F.get("p", F.lit(0))).otherwise(F.lower("table_catalog")).alias("ref_catalog"),
        F.when(n > 1, F.get("p", n - 2)).otherwise(F.lower("table_schema")).alias("ref_schema"),
        F.get("p", n - 1).alias("ref_name"),
    )


def full_name_references(views: DataFrame, text_column: str = "ddl") -> DataFrame:
    """Every name in full in each view's text, in the form of :func:`view_references`."""
    names = views.select(*KEY, F.explode(F.regexp_extract_all(_code(F.col(text_column)), F.lit(FULL_NAME), 0)).alias("name"))
    return names.select(*KEY, _parts(F.col("name")).alias("p")).select(*KEY, *[F.get("p", F.lit(i)).alias(c) for i, c in enumerate(_REF)])


def view_dependency_order(views: DataFrame, text_column: str = "view_definition") -> DataFrame:
    """Each view with the number of other views it reads and its restore level (0 first).

    Views with the same level can be created in parallel; views on or behind
    a dependency cycle have ``restore_level`` NULL and ``in_cycle`` true.
    """
    return restore_levels(views, view_references(views, text_column))


def restore_levels(views: DataFrame, refs: DataFrame) -> DataFrame:
    """Levels of ``views`` from the names that they read, as :func:`view_dependency_order` gives them."""
    checkpoint_root(views.sparkSession)
    nodes = views.select(*KEY).where(F.col("table_name").isNotNull()).distinct()
    known_names = nodes.select(*[F.lower(k).alias(f"_{r}") for k, r in zip(KEY, _REF)], *[F.col(k).alias(f"_{k}") for k in KEY])
    other = ~((F.col("_table_catalog") == F.col("table_catalog")) & (F.col("_table_schema") == F.col("table_schema"))
              & (F.col("_table_name") == F.col("table_name")))
    edges = (
        refs.join(known_names, [F.col(r) == F.col(f"_{r}") for r in _REF])
        .where(other)
        .select(*KEY, *[F.col(f"_{k}").alias(r) for k, r in zip(KEY, _REF)])
        .distinct()
        .checkpoint()
    )
    degree = edges.groupBy(*KEY).agg(F.count(F.lit(1)).alias("view_dependencies"))
    graph = (
        nodes.join(degree, KEY, "left")
        .select(*KEY, F.coalesce("view_dependencies", F.lit(0)).alias("view_dependencies"))
        .checkpoint()
    )
    levels = graph.where(F.col("view_dependencies") == 0).select(*KEY, F.lit(0).alias("restore_level")).checkpoint()
    known = levels.count()
    while True:
        done = levels.select(
            F.col("table_catalog").alias("ref_catalog"),
            F.col("table_schema").alias("ref_schema"),
            F.col("table_name").alias("ref_name"),
            F.col("restore_level").alias("ref_level"),
        )
        ready = (
            edges.join(levels.select(*KEY), KEY, "left_anti")
            .join(done, ["ref_catalog", "ref_schema", "ref_name"], "inner")
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("_met"), F.max("ref_level").alias("_deepest"))
            .join(graph, KEY)
            .where(F.col("_met") == F.col("view_dependencies"))
            .select(*KEY, (F.col("_deepest") + 1).alias("restore_level"))
        )
        levels = levels.unionByName(ready).checkpoint()
        total = levels.count()
        if total == known:
            break
        known = total
    return graph.join(levels, KEY, "left").select(
        *KEY,
        "view_dependencies",
        F.col("restore_level").cast("int").alias("restore_level"),
        F.col("restore_level").isNull().alias("in_cycle"),
    )


def defined_views(views: DataFrame) -> DataFrame:
    """User views whose definition (``ddl``) was captured, once each."""
    ddl = F.col("ddl")
    return views.where((F.col("table_schema") != INFORMATION_SCHEMA) & ddl.isNotNull() & (ddl != NO_DEFINITION)).select(*KEY, "ddl").dropDuplicates(KEY)


def view_restore_statements(views: DataFrame, catalog: str, target: str) -> DataFrame:
    """Create statements of the backed-up user views of ``catalog`` for ``target``, with their restore level.

    ``views`` holds each view's definition in ``ddl``; views without one are
    left out.  A view reads another one if that one's full name stands in its
    text.  Created by ascending level, each view finds the views it reads; the
    level is NULL on or behind a ring of views.
    """
    own = defined_views(views.where(F.col("table_catalog") == catalog))
    levels = restore_levels(own, full_name_references(own))
    return own.join(levels, KEY).select(
        "table_schema", "table_name", F.col("restore_level").alias("level"), retarget_catalog(F.col("ddl"), catalog, target).alias("statement"))
