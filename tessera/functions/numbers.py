"""Number parsing and rounding expressions.

Parsing never fails a job: a value that does not parse becomes NULL, and the
load reports count such rejects separately. Values are matched against a
strict pattern first, so the result does not depend on the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col

_DIGITS = r"^[0-9]+\z"
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_unsigned(c: str | Column, trim: bool = True) -> Column:
    """Non-negative integer as bigint; signs, decimals and overflow give NULL."""
    v = F.trim(col(c)) if trim else col(c)
    return F.when(v.rlike(_DIGITS), v.try_cast("bigint"))


def parse_integer(c: str | Column) -> Column:
    """Signed integer as bigint; anything else gives NULL."""
    v = F.trim(col(c))
    return F.when(v.rlike(_SIGNED_INT), v.try_cast("bigint"))


def parse_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text as decimal(p, s), rounded half up; overflow gives NULL."""
    v = F.trim(col(c))
    return F.when(v.rlike(_DECIMAL), v.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: str | Column) -> Column:
    """Decimal or scientific text as double."""
    v = F.trim(col(c))
    return F.when(v.rlike(_FLOAT), v.try_cast("double"))


def clean_money(c: str | Column, precision: int = 10, scale: int = 2,
                strip: str = "$,") -> Column:
    """'$1,234.50' -> 1234.50 as decimal; blank gives NULL."""
    return parse_decimal(F.translate(col(c), strip, ""), precision, scale)


def clean_percent(c: str | Column) -> Column:
    """'98%' -> 0.980000 as decimal(9,6); blank or 'N/A' gives NULL."""
    v = F.trim(col(c))
    number = parse_decimal(F.regexp_replace(v, "%", ""), 5, 2)
    return F.when(v != F.lit("N/A"), (number / F.lit(100)).cast("decimal(9,6)"))
