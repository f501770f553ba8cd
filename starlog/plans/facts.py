"""Fact-level jobs: the fact table and its per-row features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.genres import explode_genres as explode_pieces
from starlog.functions.titles import with_title_parts
from starlog.plans.store import RatingStore
from starlog.sources.facts import FACT_COLUMNS
from starlog.sources.tables import read_table

# DuckDB SQL over the stored tables, shared by the checks of every job that
# starts from the facts.  WHITE is the Unicode White_Space class.
WHITE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
TITLE_RX = r"^(.*) \(([0-9 \-]*)\)$"

FACTS_CTE = f"""
facts AS (
  SELECT concat_ws('-', CAST(r.user_id AS VARCHAR), CAST(r.film_id AS VARCHAR),
                   CAST(r.rated_at AS VARCHAR),
                   CAST(CAST(r.stars AS DECIMAL(3,1)) AS VARCHAR)) AS rating_id,
         r.user_id, r.film_id, r.stars, r.rated_at, f.title, f.genres
  FROM (SELECT DISTINCT user_id, film_id, stars, rated_at FROM film_ratings
        WHERE film_id IS NOT NULL
          AND stars IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) r
  LEFT JOIN films f ON f.film_id = r.film_id
),
parsed AS (
  SELECT *, regexp_matches(tt, '{TITLE_RX}') AS m,
         regexp_extract(tt, '{TITLE_RX}', 2) AS yt
  FROM (SELECT *, regexp_replace(title, '^{WHITE}+|{WHITE}+$', '', 'g') AS tt FROM facts)
),
features AS (
  SELECT rating_id, user_id, film_id, stars, rated_at, title, genres,
         CASE WHEN m THEN regexp_extract(tt, '{TITLE_RX}', 1) ELSE tt END AS title_clean,
         CASE WHEN m THEN TRY_CAST(CASE WHEN length(yt) > 4 THEN split_part(yt, '-', 1)
                                        ELSE yt END AS INTEGER) END AS year,
         DATE '1970-01-01' + TRY_CAST(floor((rated_at + 43200) / 604800) * 7 + 3 AS INTEGER)
           AS review_week
  FROM parsed
)"""

RATING_FACTS_SQL = f"WITH {FACTS_CTE} SELECT {', '.join(FACT_COLUMNS)} FROM facts"

MODEL_FEATURES_SQL = f"""WITH {FACTS_CTE}
SELECT rating_id, title_clean, year, review_week FROM features"""

CLEAN_TITLE_SQL = f"""
WITH p AS (
  SELECT film_id, tt, regexp_matches(tt, '{TITLE_RX}') AS m,
         regexp_extract(tt, '{TITLE_RX}', 2) AS yt
  FROM (SELECT film_id, regexp_replace(title, '^{WHITE}+|{WHITE}+$', '', 'g') AS tt
        FROM films))
SELECT film_id,
       CASE WHEN m THEN regexp_extract(tt, '{TITLE_RX}', 1) ELSE tt END AS title_clean,
       CASE WHEN m THEN TRY_CAST(CASE WHEN length(yt) > 4 THEN split_part(yt, '-', 1)
                                      ELSE yt END AS INTEGER) END AS year
FROM p"""

NEAREST_WEEK_SQL = f"""WITH {FACTS_CTE}
SELECT rating_id, rated_at, review_week FROM features"""

EXPLODE_GENRES_SQL = f"""WITH {FACTS_CTE}
SELECT rating_id, CAST(1 AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS genre
FROM facts WHERE genres IS NULL
UNION ALL
SELECT rating_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position,
       unnest(pieces) AS genre
FROM (SELECT rating_id, string_split(genres, '|') AS pieces FROM facts
      WHERE genres IS NOT NULL)"""


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts: valid, de-duplicated ratings joined to the catalogue, with a row key."""
    return RatingStore.from_tables(spark, data_dir).facts().select(*FACT_COLUMNS)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean title, release year and review week of every fact."""
    return RatingStore.from_tables(spark, data_dir).facts().select(
        "rating_id", "title_clean", "year", "review_week")


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean name and release year of every catalogue title."""
    films = read_table(spark, data_dir, "films")
    return with_title_parts(films).select("film_id", "title_clean", "year")


def nearest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact's rating time rounded to the nearest Sunday (UTC)."""
    return RatingStore.from_tables(spark, data_dir).facts().select(
        "rating_id", "rated_at", "review_week")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact and genre piece, numbered from 1; NULL genres give one NULL row."""
    facts = RatingStore.from_tables(spark, data_dir).facts().select("rating_id", "genres")
    return explode_pieces(facts).select("rating_id", "position", "genre")
