"""Strict text-to-number parsing as column expressions.

Spark's casts accept more than the feeds allow (surrounding white space, 'Infinity',
exponents), so each value is first matched against a pattern and only then cast
with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed integer, digits only.
INTEGER_BODY = r"[+-]?[0-9]+"
INTEGER_PATTERN = rf"^{INTEGER_BODY}\z"
# An optionally signed decimal number with at most one decimal point: 4, 4.5, 4.0, .5, 4.
DECIMAL_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_PATTERN = rf"^{DECIMAL_BODY}\z"


def strict_long(text: Column) -> Column:
    """The integer in ``text`` as a bigint, or null unless it is digits that fit 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """The decimal number in ``text`` as a double, or null unless it matches the pattern."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def trim_spaces(text: Column) -> Column:
    """Remove surrounding space characters only (not tabs or line breaks)."""
    return F.trim(text)


# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def trim_whitespace(text: Column) -> Column:
    """Remove surrounding white space of any kind (a character-set trim, no regex)."""
    return F.trim(text, F.lit(WHITESPACE))


def computed_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus the expressions in ``columns``, each evaluated once per row.

    Catalyst copies a projected expression into every later filter that uses it, so
    one regular-expression parse can otherwise run many times per row. The values
    are passed through a one-row generator (``inline``), whose output later
    filters and projections read as plain columns. Kept columns go around it, so that
    unused ones aren't read and filters on them reach the scan.
    """
    packed = F.struct(*[e.alias(n) for n, e in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
