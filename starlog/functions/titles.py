"""Catalogue title parsing: clean name and release year.

A title is normally ``Name (1994)``.  After trimming Unicode white space, a title
ending in a space, an opening bracket, only digits, spaces and hyphens, and a
closing bracket is split there (the last bracket wins, so inner brackets stay in
the name).  Bracket text longer than four characters is a range and gives its
first year; text that is not an integer gives no year.  Anything else keeps the
whole trimmed title and has no year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.functions.text import trim_unicode

TITLE_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)\z"


def title_parts(title: Column) -> tuple[Column, Column]:
    """Return ``(title_clean, year)`` column expressions for a raw title column."""
    trimmed = trim_unicode(title)
    matched = trimmed.rlike(TITLE_PATTERN)
    year_text = F.regexp_extract(trimmed, TITLE_PATTERN, 2)
    first_year = F.when(F.length(year_text) > 4, F.substring_index(year_text, "-", 1)) \
        .otherwise(year_text)
    clean = F.when(matched, F.regexp_extract(trimmed, TITLE_PATTERN, 1)).otherwise(trimmed)
    year = F.when(matched, first_year.try_cast("int"))
    return clean, year


def with_title_parts(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``title_clean`` and ``year``; the raw title is left unchanged."""
    clean, year = title_parts(F.col(title_col))
    return df.withColumns({"title_clean": clean, "year": year})
