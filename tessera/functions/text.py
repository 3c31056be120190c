"""Text cleaning expressions. Each takes and returns a Column, JVM-side."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column, sentinels: Iterable[str] = ()) -> Column:
    """Trimmed value; '' (and any sentinel such as 'N/A') becomes NULL."""
    t = F.trim(col(c))
    bad = t == F.lit("")
    for s in sentinels:
        bad = bad | (t == F.lit(s))
    return F.when(~bad, t)


def null_if_blank_keep(c: str | Column, sentinels: Iterable[str] = ()) -> Column:
    """The untrimmed value, or NULL when its trimmed form is '' or a sentinel."""
    c = col(c)
    return F.when(blank_to_null(c, sentinels).isNotNull(), c)


def fill_missing(c: str | Column, default: str) -> Column:
    """'' or NULL becomes ``default``; other values are kept as they are."""
    c = col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def strip_quotes(c: str | Column) -> Column:
    """Removes every double quote."""
    return F.translate(col(c), '"', "")


def fixed_width(c: str | Column, n: int) -> Column:
    """First ``n`` characters, without padding or trimming."""
    return F.substring(col(c), 1, n)


def capitalize_first(c: str | Column) -> Column:
    """First character upper case, the rest lower case ('mARY ann' -> 'Mary ann')."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def recode(c: str | Column, mapping: dict[str, Iterable[str]], default: str | None) -> Column:
    """Maps values, compared lower-cased, to labels; anything else is ``default``."""
    low = F.lower(col(c))
    expr = None
    for label, values in mapping.items():
        cond = low.isin([v.lower() for v in values])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def label_flag(c: str | Column, true_label: str, false_label: str | None,
               true_values: Iterable[str] = ("t",), false_values: Iterable[str] | None = ("f",),
               ignore_case: bool = True, default: str | None = None) -> Column:
    """Turns a flag into a label.

    ``false_values=None`` labels everything that is not a true value (NULL
    included) with ``false_label``; otherwise unlisted values get ``default``.
    """
    c = col(c)
    probe = F.lower(c) if ignore_case else c
    tv = [v.lower() for v in true_values] if ignore_case else list(true_values)
    is_true = probe.isin(tv)
    if false_values is None:
        return F.when(is_true, F.lit(true_label)).otherwise(F.lit(false_label))
    fv = [v.lower() for v in false_values] if ignore_case else list(false_values)
    return (F.when(is_true, F.lit(true_label))
            .when(probe.isin(fv), F.lit(false_label))
            .otherwise(F.lit(default)))


def sanitize_text(c: str | Column) -> Column:
    """NULL becomes ''; each tab, CR or LF becomes one space; '"' becomes "'"."""
    return F.translate(F.coalesce(col(c), F.lit("")), '\t\r\n"', "   '")


def truncate_text(c: str | Column, n: int) -> Column:
    """First ``n`` characters (Unicode code points, not bytes)."""
    return F.substring(col(c), 1, n)


def split_city_state(c: str | Column) -> tuple[Column, Column]:
    """City = trimmed text before the first comma; state = last 2 characters, trimmed.

    The state is cut before it is trimmed, so 'Austin, TX ' gives state 'X'.
    """
    c = col(c)
    return F.trim(F.substring_index(c, ",", 1)), F.trim(F.substring(c, -2, 2))


def city_label(address: str | Column) -> Column:
    """'street, city, ST zip' -> 'city (ST)'; NULL with fewer than three fields."""
    parts = F.split(col(address), ",")
    city = F.trim(F.get(parts, 1))
    state = F.get(F.split(F.trim(F.get(parts, 2)), " "), 0)
    return F.when(F.size(parts) >= 3, F.concat(city, F.lit(" ("), state, F.lit(")")))


def route(src: str | Column, dst: str | Column) -> Column:
    """'src -> dst'; NULL when either side is NULL."""
    return F.concat(col(src), F.lit(" -> "), col(dst))


def keyword_pattern(words: Iterable[str]) -> str:
    """A regular expression matching any of the words as a plain substring."""
    import re
    return "|".join(re.escape(w.lower()) for w in words)


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """Case-blind substring match on any word; no word boundary, no negation."""
    return F.lower(col(c)).rlike(keyword_pattern(words))
