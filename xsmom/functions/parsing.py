"""Column expressions that read the raw text of the return feeds.

Every function here returns a ``Column`` built from Spark's own functions, so
parsing stays inside whole-stage generated code and never calls Python per row.

Month labels are ``YYYYMM`` text. Returns are percent text such as ``1.23%``;
three readings exist because the feeds were produced under different habits:

* strict: every ``%`` is deleted and the number is always divided by 100,
  so a bare ``1.5`` also means 1.5%; unreadable text is *bad*;
* coerce: as strict, but unreadable text simply becomes missing;
* suffix: the number is divided by 100 only when the text ends in ``%``;
  a bare ``1.5`` stays 1.5.

Blank text, ``NULL`` and ``nan`` in any letter case mean *missing* under all
three readings; missing is never bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, at most one decimal point, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Six digits, the last two a month 01-12.
MONTH_LABEL = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

PARSERS = ("strict", "coerce", "suffix")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of raw text.
WHITESPACE = " \t\n\r\f\v"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


# ---------------------------------------------------------------- months


def month_is_valid(c: Column | str) -> Column:
    """True when the trimmed label is six digits ``YYYYMM`` with a month 01-12."""
    return F.coalesce(strip_text(c).rlike(MONTH_LABEL), F.lit(False))


def parse_month(c: Column | str) -> Column:
    """First day of the labelled month, or NULL for an invalid label."""
    t = strip_text(c)
    return F.when(
        month_is_valid(c),
        F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 5, 2).cast("int"), F.lit(1)),
    )


def month_end(c: Column | str) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_col(c))


# --------------------------------------------------------------- percents


def percent_is_missing(c: Column | str) -> Column:
    """NULL, blank or ``nan`` (any case): a missing return, not an error."""
    t = strip_text(c)
    return F.coalesce((t == "") | (F.lower(t) == "nan"), F.lit(True))


def _number(text: Column) -> Column:
    """Text already checked against ``PLAIN_DECIMAL`` as a double."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def strict_percent_value(c: Column | str) -> Column:
    """Strict reading: delete every ``%``, read the rest, divide by 100."""
    body = F.replace(strip_text(c), F.lit("%"), F.lit(""))
    return F.when(~percent_is_missing(c), _number(body) / 100.0)


def strict_percent_bad(c: Column | str) -> Column:
    """Strict reading cannot read the text (missing text is not bad)."""
    body = F.replace(strip_text(c), F.lit("%"), F.lit(""))
    return ~percent_is_missing(c) & ~F.coalesce(body.rlike(PLAIN_DECIMAL), F.lit(False))


def coerce_percent_value(c: Column | str) -> Column:
    """Lenient reading: the strict value, with unreadable text as missing."""
    return strict_percent_value(c)


def suffix_percent_value(c: Column | str) -> Column:
    """Divide by 100 only when the trimmed text ends in ``%``."""
    t = strip_text(c)
    ends = t.endswith("%")
    stem = F.when(ends, F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    value = F.when(ends, _number(stem) / 100.0).otherwise(_number(stem))
    return F.when(~percent_is_missing(c), value)


def suffix_percent_bad(c: Column | str) -> Column:
    """Suffix reading cannot read the text (missing text is not bad)."""
    t = strip_text(c)
    stem = F.when(t.endswith("%"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    return ~percent_is_missing(c) & ~F.coalesce(stem.rlike(PLAIN_DECIMAL), F.lit(False))


def percent_value(c: Column | str, parser: str = "strict") -> Column:
    """Value of percent text under one of ``strict``, ``coerce`` or ``suffix``."""
    if parser in ("strict", "coerce"):
        return strict_percent_value(c)
    if parser == "suffix":
        return suffix_percent_value(c)
    raise ValueError(f"unknown percent parser {parser!r}")


def percent_bad(c: Column | str, parser: str = "strict") -> Column:
    """Bad flag of percent text; the lenient parser never calls text bad."""
    if parser == "strict":
        return strict_percent_bad(c)
    if parser == "coerce":
        return F.lit(False)
    if parser == "suffix":
        return suffix_percent_bad(c)
    raise ValueError(f"unknown percent parser {parser!r}")


def percent_or_raise(c: Column | str, parser: str = "strict") -> Column:
    """Value of percent text that fails the query on unreadable text."""
    return F.when(
        percent_bad(c, parser),
        F.raise_error(F.concat(F.lit("unreadable percent text: "), F.coalesce(_col(c), F.lit("NULL")))),
    ).otherwise(percent_value(c, parser))
