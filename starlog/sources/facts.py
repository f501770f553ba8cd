"""The clean rating fact table.

A fact is one distinct rating: log rows with a film id and stars on the half-star
scale, with exact redeliveries (same user, film, stars and time) counted once.
A user who re-rates a film later is a new fact.  Facts keep ratings of films the
catalogue does not know (title and genres NULL).

The catalogue title is parsed once per film, before the join, and the review week
is derived per fact, so every later job reads ready-made feature columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.ratings import is_valid_stars, rating_id
from starlog.functions.titles import with_title_parts
from starlog.functions.weeks import nearest_week

FACT_COLUMNS = ["rating_id", "user_id", "film_id", "stars", "rated_at", "title", "genres"]
FEATURE_COLUMNS = ["title_clean", "year", "review_week"]
DERIVED_COLUMNS = ["rating_id", "review_week"]


def valid_ratings(log: DataFrame) -> DataFrame:
    """Log rows that can be facts: a film id and stars on the half-star scale."""
    return log.where(F.col("film_id").isNotNull() & is_valid_stars(F.col("stars")))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, film, stars, time): redeliveries count once.

    Ratings are dealt out by film, so that the catalogue can be joined where they are.
    """
    return ratings.select("user_id", "film_id", "stars", "rated_at").repartition("film_id").distinct()


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join distinct ratings to the catalogue and add the fact key and features.

    ``catalogue`` must hold at most one row per film_id.  Titles are parsed on the
    catalogue side (one regex per film, not per rating).
    """
    films = with_title_parts(catalogue.select("film_id", "title", "genres"))
    joined = ratings.join(films, "film_id", "left")
    return joined.select(
        rating_id(F.col("user_id"), F.col("film_id"), F.col("rated_at"), F.col("stars"))
        .alias("rating_id"),
        "user_id", "film_id", "stars", "rated_at", "title", "genres",
        "title_clean", "year", nearest_week(F.col("rated_at")).alias("review_week"))


def with_derived(stored: DataFrame) -> DataFrame:
    """Add the columns that follow from a fact's own numbers, so that tables need not store them."""
    return stored.withColumns({
        "rating_id": rating_id(F.col("user_id"), F.col("film_id"), F.col("rated_at"), F.col("stars")),
        "review_week": nearest_week(F.col("rated_at"))})


def build_facts(log: DataFrame, films: DataFrame) -> DataFrame:
    """Facts with features from the raw rating log and the catalogue."""
    return enrich(distinct_ratings(valid_ratings(log)), films)
