"""The movie tables as '%'-separated text lines, parsed line by line.

A field may stand in double quotes; inside them '%' is text and a doubled quote is one
quote. An unquoted empty field is null. One carriage return at the end of a line is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import DECIMAL_PATTERN, computed_once, strict_long
from tessera.sources.files import MOVIE_SCHEMAS

WIDE = "decimal(38,18)"
FIELD = r'("(?:[^"]++|"")*+"|[^%"]*+)'


def _value(raw: Column) -> Column:
    unquoted = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), unquoted).when(raw != "", raw)


def wide_decimal(text: Column) -> Column:
    """A decimal number with room for far more digits than the table's own type.

    So a range check sees the number as written, not rounded; one too large even for this
    becomes the largest.
    """
    most = "9" * 20
    return F.when(text.rlike(DECIMAL_PATTERN), F.coalesce(
        text.try_cast(WIDE), F.when(text.startswith("-"), F.lit("-" + most)).otherwise(F.lit(most)).cast(WIDE)))


def parse_movie_lines(lines: DataFrame, table: str) -> DataFrame:
    """``good`` and the typed columns of ``table`` for every row of ``lines`` (column ``line``).

    A line is good if it has exactly the table's fields and each is null or fits its type.
    Decimal columns are wider than the table's; cast them after checking their range.
    """
    fields = StructType.fromDDL(MOVIE_SCHEMAS[table]).fields
    pattern = "^" + "%".join([FIELD] * len(fields)) + r"\z"
    text = F.regexp_replace("line", r"\r\z", "")
    raw = computed_once(lines, [], {
        "shaped": F.coalesce(text.rlike(pattern), F.lit(False)),
        **{f.name: _value(F.regexp_extract(text, pattern, i + 1)) for i, f in enumerate(fields)}})

    def typed(field) -> Column:
        value, kind = F.col(field.name), field.dataType.typeName()
        if kind == "long":
            return strict_long(value)
        return wide_decimal(value) if kind == "decimal" else value

    fits = [F.col(f.name).isNull() | typed(f).isNotNull() for f in fields]
    return raw.select(reduce(Column.__and__, fits, F.col("shaped")).alias("good"),
                      *[typed(f).alias(f.name) for f in fields])
