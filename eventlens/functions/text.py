"""Text helpers: space-separated words and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only (no spaces).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def words(line: Column | str) -> Column:
    """Non-empty pieces of ``line`` between single U+0020 spaces.

    Leading, doubled and trailing spaces give no words; tabs and other
    characters stay inside words; case and Unicode form are kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(line, " "), lambda w: w != F.lit(""))


def strict_long(field: Column) -> Column:
    """Parse an optional sign and ASCII digits into bigint; null when invalid or out of range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def strict_int(field: Column) -> Column:
    """Parse an optional sign and ASCII digits into int; null when invalid or out of range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a delimited line, dropping trailing empty fields; empty middle fields stay ''.

    A line of separators only gives no fields, an empty line gives none.
    """
    parts = F.split(line, sep, -1)
    # 0-based index of the last non-empty field; null when every field is empty.
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != F.lit(""), i)))
    return F.when(last.isNull(), F.array().cast("array<string>")).otherwise(F.slice(parts, 1, last + 1))
