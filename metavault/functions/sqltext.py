"""Quoting of values and names inside generated SQL statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_literal(value: Column) -> Column:
    """A single-quoted SQL string: backslashes doubled, apostrophes escaped with a backslash."""
    escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def quote_ident(name: Column) -> Column:
    """A backtick-quoted identifier with inner backticks doubled."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def qualified(*parts: Column) -> Column:
    """Dotted name of quoted identifiers, e.g. `c`.`s`.`t`."""
    return F.concat_ws(".", *[quote_ident(p) for p in parts])


def dotted(*parts: Column) -> Column:
    """Plain dotted name, e.g. c.s.t, as stored."""
    return F.concat_ws(".", *parts)
