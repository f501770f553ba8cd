"""Splitting the pipe-separated genre list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def genre_pieces(genres: Column) -> Column:
    """Array of the pieces of a genre list split on the literal '|', empties kept.

    A NULL list gives a one-element array holding NULL, so it survives the explode
    as one NULL genre.
    """
    return F.when(genres.isNull(), F.array(F.lit(None).cast("string"))) \
        .otherwise(F.split(genres, r"\|", -1))


def explode_genres(df: DataFrame, genres_col: str = "genres", genre_col: str = "genre",
                   position_col: str = "position") -> DataFrame:
    """One row per input row and genre piece, numbered from 1 in list order."""
    others = [c for c in df.columns if c != genres_col]
    return (df.select(*others, F.posexplode(genre_pieces(F.col(genres_col)))
                      .alias("_pos", genre_col))
            .withColumn(position_col, (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))
