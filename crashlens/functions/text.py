"""Column expressions for text-typed records.

Every record column arrives as text, so numbers, levels and categories are
read out of strings here.  All helpers are built-in Spark expressions: they
stay inside whole-stage code generation and never fail on malformed text,
whatever the session's ANSI setting (``try_cast`` returns null instead of
raising).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to read counts held as text: wide enough for any count or
# year, exact for fractions such as '1.5'.
NUMBER_TYPE = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: str | Column) -> Column:
    """Text read as a decimal number, surrounding spaces ignored; null when the
    text is null or does not read as a number ('NA', '', 'n/a')."""
    return F.trim(_col(c)).try_cast(NUMBER_TYPE)


def read_count(c: str | Column) -> Column:
    """Text read as a decimal number and truncated toward zero to a 64-bit
    integer ('1.0' gives 1, '01' gives 1, 'NA' gives null)."""
    return read_number(c).try_cast("bigint")


def is_readable_number(c: str | Column) -> Column:
    return read_number(c).isNotNull()


def has_fraction(c: str | Column) -> Column:
    n = read_number(c)
    return n != F.floor(n)


def number_equals(c: str | Column, value: int) -> Column:
    """Exact numeric comparison of text with an integer: '1', '01', '1.0' equal 1,
    while '1.5', '2', 'NA' and null do not (null compares false)."""
    return F.coalesce(read_number(c) == F.lit(value), F.lit(False))


def casualties(deaths: str | Column, injuries: str | Column) -> Column:
    """Deaths plus injuries of one row, each read as a decimal number, the sum
    truncated toward zero; null when either side is null or unreadable."""
    return (read_number(deaths) + read_number(injuries)).try_cast("bigint")


def first_number(c: str | Column) -> Column:
    """The first run of digits 0-9 in the text, read as an integer: 'DAMAGED 7
    HIGHEST' gives 7, 'DAMAGED 10' gives 10; null when the text is null or holds
    no digit."""
    return F.regexp_extract(_col(c), "[0-9]+", 0).try_cast("int")


def contains_all(c: str | Column, terms: Iterable[str]) -> Column:
    """True when the text contains every term, case-sensitively, in any order."""
    col = _col(c)
    out = None
    for term in terms:
        cond = col.contains(term)
        out = cond if out is None else (out & cond)
    return F.coalesce(out, F.lit(False))


def upper_contains(c: str | Column, term: str) -> Column:
    """True when the upper-cased text contains ``term`` (null is false)."""
    return F.coalesce(F.upper(_col(c)).contains(term), F.lit(False))


def not_marker(c: str | Column, markers: Iterable[str]) -> Column:
    """True for a non-null value that is none of the markers, compared exactly
    (case and spaces matter)."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & ~col.isin(list(markers)), F.lit(False))


def clean_upper(c: str | Column) -> Column:
    """Upper-case with Unicode rules, then collapse and strip white space."""
    up = F.upper(_col(c))
    return F.regexp_replace(F.regexp_replace(up, r"^\s+|\s+$", ""), r"\s+", " ")
