"""Rewrites of captured table definitions (``SHOW CREATE TABLE`` text) for a restore.

These edit text; they do not parse SQL.  They rely on the layout Spark
prints: each clause starts a line, string literals are single-quoted with
backslash escapes.  All rewrites are anchored so that text inside comments
and paths is not touched, and each is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metavault.functions.sqltext import quote_literal

# A single-quoted literal (backslash escapes the next character; an
# unterminated literal runs to the end) or a run of text outside literals.
# Possessive repeats keep the matcher's stack flat however long a literal is.
PIECE = r"'(?:[^'\\]++|\\[\s\S])*+(?:'|\\?\z)|[^']+"
# Characters that may not precede a catalog qualifier.
_NOT_BEFORE = r"[^\p{L}\p{Nd}_./-]"

CREATE_TABLE = "CREATE TABLE "
IF_NOT_EXISTS = "IF NOT EXISTS "
PROPERTIES_TO_END = r"(?dms)^TBLPROPERTIES(?![A-Za-z0-9_]).*"
LOCATION_LINE = r"(?dm)^LOCATION '.*\n?"
PARTITIONED_LINE = r"(?dm)^PARTITIONED BY"
DELTA_LINE = r"(?dm)^USING delta\s*$"


def _as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _replacement_text(value: Column) -> Column:
    """Escape ``\\`` and ``$`` for use as literal text in a regex replacement."""
    return F.regexp_replace(value, r"([\\$])", r"\\$1")


def retarget_catalog(ddl: Column, source: Column | str, target: Column | str) -> Column:
    """Rename qualifiers ``source.`` and ```source`.`` to the target catalog outside string literals.

    A qualifier counts only when it is not preceded by a letter, digit,
    ``_``, ``.``, ``/`` or ``-``, so paths, longer names and text in literals
    stay as they are.
    """
    source, target = _as_col(source), _as_col(target)
    repl = _replacement_text(target)
    quoted = F.concat(F.lit("(^|" + _NOT_BEFORE + r")`\Q"), source, F.lit(r"\E`\."))
    bare = F.concat(F.lit("(^|" + _NOT_BEFORE + r")\Q"), source, F.lit(r"\E\."))

    def code(piece: Column) -> Column:
        once = F.regexp_replace(piece, quoted, F.concat(F.lit("$1`"), repl, F.lit("`.")))
        return F.regexp_replace(once, bare, F.concat(F.lit("$1"), repl, F.lit(".")))

    pieces = F.regexp_extract_all(ddl, F.lit(PIECE), 0)
    rebuilt = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith("'"), p).otherwise(code(p))), "")
    return F.when(source.isNull() | target.isNull(), ddl).otherwise(rebuilt)


def make_idempotent(ddl: Column) -> Column:
    """Insert ``IF NOT EXISTS`` after a leading ``CREATE TABLE`` that lacks it."""
    needs = ddl.startswith(CREATE_TABLE) & ~ddl.startswith(CREATE_TABLE + IF_NOT_EXISTS)
    rest = F.substring(ddl, F.lit(len(CREATE_TABLE) + 1), F.length(ddl))
    return F.when(needs, F.concat(F.lit(CREATE_TABLE + IF_NOT_EXISTS), rest)).otherwise(ddl)


def strip_properties(ddl: Column) -> Column:
    """Cut from the first line starting with the word TBLPROPERTIES to the end of the text."""
    return F.regexp_replace(ddl, PROPERTIES_TO_END, "")


def strip_location(ddl: Column) -> Column:
    """Delete every line starting with ``LOCATION '`` together with its line break."""
    return F.regexp_replace(ddl, LOCATION_LINE, "")


def replace_location(ddl: Column, location: Column) -> Column:
    """Let every line that :func:`strip_location` would delete name ``location`` instead; line breaks stay."""
    line = F.concat(F.lit("LOCATION "), quote_literal(location))
    return F.regexp_replace(ddl, F.lit(LOCATION_LINE.removesuffix(r"\n?")), _replacement_text(line))


def needs_partition_recovery(ddl: Column) -> Column:
    """True for a partitioned definition that is not Delta: its partitions must be recovered after create."""
    return ddl.rlike(PARTITIONED_LINE) & ~ddl.rlike(DELTA_LINE)


def restore_statement(ddl: Column, source: Column | str, target: Column | str, test_mode: bool) -> Column:
    """The create statement of a restore: retarget, make idempotent, drop properties and, in test mode, the location."""
    statement = strip_properties(make_idempotent(retarget_catalog(ddl, source, target)))
    return strip_location(statement) if test_mode else statement
