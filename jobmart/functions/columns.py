"""Column expressions shared by the readers, transforms and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: digits between optional white space.
_INT_PATTERN = r"^\s*[0-9]+\s*$"
WHITE_SPACE = " \t\n\r\v\f"
# Decimal text with '.' as separator: '24123.50', '7', '.5', '12.'.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Postings and companies text: trimmed; empty and the literal 'NA' become null."""
    t = F.trim(as_col(c), F.lit(WHITE_SPACE))
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def blank_to_null(c: str | Column) -> Column:
    """Skills text: kept as delivered, only an empty value becomes null."""
    v = as_col(c)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def parse_int(c: str | Column) -> Column:
    """Text read as a 64-bit integer; null when null or no such integer."""
    v = as_col(c)
    return F.when(v.rlike(_INT_PATTERN), F.trim(v, F.lit(WHITE_SPACE)).try_cast("long"))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text read as a decimal number with '.' as separator, else null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.cast("double"))


def assemble_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """A date from text parts; null if a part is missing or not an integer, or
    if the parts form no calendar date (31 April, 30 February, month 13)."""
    y, m, d = parse_int(year), parse_int(month), parse_int(day)
    ok = (y.between(1, 9999) & m.between(1, 12) & d.between(1, 31))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def desc_rank(c: Column) -> Column:
    """Turns 'greatest first, null last' into an ascending sort key."""
    return F.coalesce(-c, F.lit(2**62).cast("long"))
