"""Date and time parsing and labelling expressions.

Strict patterns guard every parse, so a malformed or impossible value gives
NULL whatever the session's ANSI setting, and date-times are read as local
date-times without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_SHORT_TS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"
_DMY = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"


def parse_iso_date(c: str | Column) -> Column:
    """Trimmed 'YYYY-MM-DD' as a date; blank, malformed or impossible gives NULL."""
    v = F.trim(col(c))
    return F.when(v.rlike(_ISO_DATE), v.try_cast("date"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (quotes removed, trimmed) as timestamp_ntz."""
    v = F.trim(F.translate(col(c), '"', ""))
    return F.when(v.rlike(_ISO_TS), v.try_cast("timestamp_ntz"))


def parse_us_short_timestamp(c: str | Column) -> Column:
    """'MM/DD/YY HH:MM' as timestamp_ntz; years 69-99 are 19xx, 00-68 are 20xx."""
    v = F.trim(col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(v, _US_SHORT_TS, i)

    yy = part(3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d %02d:%02d:00", year, part(1).cast("int"),
                          part(2).cast("int"), part(4).cast("int"), part(5).cast("int"))
    return F.when(v.rlike(_US_SHORT_TS), iso.try_cast("timestamp_ntz"))


def parse_day_month_year(c: str | Column, trim: bool = True) -> Column:
    """'d.M.yyyy' (one or two digit day and month) as a date. Without ``trim``, edge spaces make it none."""
    v = F.trim(col(c)) if trim else col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(v, _DMY, i).cast("int")

    iso = F.format_string("%04d-%02d-%02d", part(3), part(2), part(1))
    return F.when(v.rlike(_DMY), iso.try_cast("date"))


def parse_any_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' or 'd.M.yyyy', whichever matches."""
    return F.coalesce(parse_iso_date(c), parse_day_month_year(c))


def month_name_label(c: str | Column) -> Column:
    """'January, 2025' (English month name, comma, four-digit year)."""
    return F.date_format(col(c), "MMMM, yyyy")


def year_month(c: str | Column) -> Column:
    """'2025-01'."""
    return F.date_format(col(c), "yyyy-MM")


def day_gap(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))
