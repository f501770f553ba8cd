"""Parsing delivered text lines: rating exports and catalogue corrections.

Lines arrive as a DataFrame ``(file_name, line_no, line)``.  Parsing is plain
column expressions, so it runs inside whole-stage code generation; every line
ends up either typed (accepted) or in a quarantine with the first failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.ratings import INT_TEXT, parse_rating_line


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add typed ``user_id, film_id, stars, rated_at`` and ``reason`` (NULL if valid)."""
    parsed = parse_rating_line(F.col("line"))
    return lines.withColumns(parsed)


def accepted_ratings(parsed: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *keys, "user_id", "film_id", "stars", "rated_at")


def rejected_lines(parsed: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


BOM = "﻿"


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Parse ``film_id::title[::genres]`` correction lines.

    A leading byte-order mark and a trailing carriage return are removed; empty
    lines and lines starting with '#' are skipped (reason 'skipped'); a valid line
    has two or three fields and a 64-bit decimal film id.  The title is kept as
    written; a missing or empty genres field is NULL.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), f"^{BOM}", ""), r"\r\z", "")
    parts = F.split(text, "::", -1)
    n = F.size(parts)
    id_text = F.get(parts, 0)
    film_id = F.when(id_text.rlike(INT_TEXT), id_text.try_cast("bigint"))
    genres = F.get(parts, 2)
    reason = (F.when((text == "") | text.startswith("#"), F.lit("skipped"))
              .when(~n.isin(2, 3), F.lit("not two or three fields"))
              .when(film_id.isNull(), F.lit("bad film_id")))
    return lines.withColumns({
        "film_id": film_id,
        "title": F.get(parts, 1),
        "genres": F.when(genres != "", genres),
        "reason": reason,
    })


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse catalogue dump lines ``film_id::title::genres`` (exactly three fields).

    Only a trailing carriage return is removed: the title keeps its quotes,
    commas, colons, accents and surrounding white space.  Empty genres is NULL.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(text, "::", -1)
    id_text = F.get(parts, 0)
    film_id = F.when(id_text.rlike(INT_TEXT), id_text.try_cast("bigint"))
    genres = F.get(parts, 2)
    reason = (F.when(F.size(parts) != 3, F.lit("not three fields"))
              .when(film_id.isNull(), F.lit("bad film_id")))
    return lines.withColumns({
        "film_id": film_id, "title": F.get(parts, 1),
        "genres": F.when(genres != "", genres), "reason": reason})
