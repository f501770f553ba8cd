"""Exploration jobs over the fact table: sizes, means, counts, rankings and shares.

Every aggregate is a scan, a map-side partial aggregate, one shuffle of partial
results and a final aggregate; the hot film and the shared import account only
add to one partial buffer per task.  Genre statistics aggregate per genre string
first and explode the (much smaller) result, not every fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.functions.genres import genre_pieces
from starlog.functions.weeks import nearest_week
from starlog.operators.ranking import rank_by_count, top_by_count, with_positions
from starlog.plans.facts import FACTS_CTE
from starlog.plans.store import RatingStore
from starlog.sources.facts import FACT_COLUMNS, valid_ratings
from starlog.sources.tables import read_table

MIN_SHARE = 0.01
TOP_K = 10
MIN_RATINGS = 100


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingStore.from_tables(spark, data_dir).facts()


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct users and distinct films of the fact table."""
    return _facts(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(FACT_COLUMNS)).cast("int").alias("n_columns"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("film_id").alias("n_films"))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the user by film matrix, ratings present and their ratio."""
    prof = dataset_profile(spark, data_dir)
    cells = F.col("n_users") * F.col("n_films")
    return prof.select(cells.alias("cells"), "n_rows",
                       F.try_divide(F.col("n_rows").cast("double"), cells).alias("density"))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of facts and their mean stars."""
    return _facts(spark, data_dir).agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("stars").alias("mean_stars"))


def _group_mean(spark, data_dir, key):
    return _facts(spark, data_dir).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def _group_count(spark, data_dir, key):
    return _facts(spark, data_dir).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and mean stars per film (films missing from the catalogue included)."""
    return _group_mean(spark, data_dir, "film_id")


def item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per film."""
    return _group_count(spark, data_dir, "film_id")


def user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and mean stars per user."""
    return _group_mean(spark, data_dir, "user_id")


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per user."""
    return _group_count(spark, data_dir, "user_id")


def year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and mean stars per release year (NULL year is a group)."""
    return _group_mean(spark, data_dir, "year")


def year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per release year."""
    return _group_count(spark, data_dir, "year")


def week_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and mean stars per review week."""
    return _group_mean(spark, data_dir, "review_week")


def first_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest rounded review week and its calendar year."""
    return _facts(spark, data_dir).agg(F.min("review_week").alias("first_week")) \
        .select("first_week", F.year("first_week").alias("first_year"))


def _genre_sums(spark, data_dir) -> DataFrame:
    """(genre, n, total stars): per genre string first, then exploded."""
    per_string = _facts(spark, data_dir).groupBy("genres").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s"))
    pieces = per_string.select(F.explode(genre_pieces(F.col("genres"))).alias("genre"),
                               "_n", "_s")
    return pieces.groupBy("genre").agg(F.sum("_n").alias("n"), F.sum("_s").alias("_s"))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean stars per single genre; a fact counts once per genre piece."""
    return _genre_sums(spark, data_dir).select(
        "genre", "n", (F.col("_s") / F.col("n")).alias("mean_stars"))


def genre_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct single genres (NULL counts as one)."""
    return _genre_sums(spark, data_dir).agg(F.count(F.lit(1)).alias("n_genres"))


def ranked_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single genres by number of ratings, most first, with unique positions."""
    g = _genre_sums(spark, data_dir).select("genre", "n")
    return with_positions(g, [F.desc("n"), F.asc_nulls_last("genre")]) \
        .select("genre", "n", F.col("position").cast("int").alias("position"))


def genre_combo_stats(spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE
                      ) -> DataFrame:
    """Well-supported genre strings: n, mean, standard error, two-SE band, rank by mean."""
    facts = _facts(spark, data_dir)
    total = facts.count()
    stats = facts.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"),
        (F.stddev_samp("stars") / F.sqrt(F.count(F.lit(1)))).alias("se"))
    kept = stats.where(F.col("n").cast("double") >= F.lit(min_share * total))
    kept = kept.withColumns({"lower": F.col("mean_stars") - 2 * F.col("se"),
                             "upper": F.col("mean_stars") + 2 * F.col("se")})
    return with_positions(kept, [F.asc("mean_stars"), F.asc_nulls_last("genres")]) \
        .select("genres", "n", "mean_stars", "se", "lower", "upper",
                F.col("position").cast("int").alias("position"))


def order_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre string's position by ascending mean stars."""
    stats = _facts(spark, data_dir).groupBy("genres").agg(F.avg("stars").alias("mean_stars"))
    return with_positions(stats, [F.asc("mean_stars"), F.asc_nulls_last("genres")]) \
        .select("genres", "mean_stars", F.col("position").cast("int").alias("position"))


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each star value, its rank by count, and the whole-star share."""
    facts = _facts(spark, data_dir)
    per_value = facts.groupBy("stars").agg(F.count(F.lit(1)).alias("n"))
    totals = per_value.agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("stars") == F.floor("stars"), F.col("n")).otherwise(0))
        .alias("_whole"))
    t = totals.first()
    total, whole = t["_total"] or 0, t["_whole"] or 0
    ranked = rank_by_count(per_value, "n", "rank")
    return ranked.select(
        "stars", "n", F.try_divide(F.col("n").cast("double"), F.lit(float(total))).alias("share"),
        "rank", (F.col("stars") == F.floor("stars")).alias("whole"),
        F.lit(whole / total if total else None).cast("double").alias("whole_share"))


def top_titles(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most-rated titles (exact stored text), ties kept."""
    counts = _group_count(spark, data_dir, "title")
    return top_by_count(counts, k).select("title", "n", "rank")


def most_rated_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title(s) with the most ratings."""
    return top_titles(spark, data_dir, 1).select("title", "n")


def peak_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release year(s) with the most ratings."""
    return top_by_count(year_count(spark, data_dir), 1).select("year", "n")


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film ranked by its number of ratings; ties share a rank."""
    return rank_by_count(item_count(spark, data_dir), "n", "rank") \
        .select("film_id", "n", "rank")


def top_rated_films(spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS) -> DataFrame:
    """Films with at least ``min_n`` facts, ranked by mean stars; ties share a rank."""
    films = _facts(spark, data_dir).groupBy("film_id").agg(
        F.max("title").alias("title"), F.count(F.lit(1)).alias("n"),
        F.avg("stars").alias("mean_stars")).where(F.col("n") >= min_n)
    placed = with_positions(films, [F.desc("mean_stars"), F.col("film_id")])
    ranks = placed.groupBy("mean_stars").agg(F.min("position").cast("int").alias("rank"))
    return placed.join(ranks, "mean_stars").select("film_id", "title", "n", "mean_stars", "rank")


def feed_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean stars per feed channel and review week, to watch channels drift.

    A rating that came through two feeds counts once in each; NULL is a channel of its own.
    """
    ratings = valid_ratings(read_table(spark, data_dir, "film_ratings")) \
        .select("feed", "user_id", "film_id", "stars", "rated_at").distinct()
    return ratings.groupBy("feed", nearest_week(F.col("rated_at")).alias("review_week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and single genre: facts, their share of the user's facts, and mean stars.

    A fact counts once for each distinct genre of its film.
    """
    # Facts are dealt out by user once; all that follows stays within a user.
    facts = _facts(spark, data_dir).select("user_id", "genres", "stars").repartition("user_id")
    per_string = facts.groupBy("user_id", "genres").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s"))
    pieces = per_string.withColumn("_total", F.sum("_n").over(Window.partitionBy("user_id"))).select(
        "user_id", "_total", F.explode(F.array_distinct(genre_pieces(F.col("genres")))).alias("genre"),
        "_n", "_s")
    return (pieces.groupBy("user_id", "genre", "_total")
            .agg(F.sum("_n").alias("n"), F.sum("_s").alias("_s"))
            .select("user_id", "genre", "n", (F.col("n") / F.col("_total")).alias("share"),
                    (F.col("_s") / F.col("n")).alias("mean_stars")))


# -- DuckDB SQL stating each result, used to check the jobs --------------------

_W = f"WITH {FACTS_CTE}"
_GENRES = f"""{_W},
pieces AS (
  SELECT CASE WHEN genres IS NULL THEN NULL ELSE unnest(string_split(genres, '|')) END AS genre,
         stars FROM facts WHERE genres IS NOT NULL
  UNION ALL SELECT NULL, stars FROM facts WHERE genres IS NULL),
gstats AS (SELECT genre, count(*) AS n, avg(stars) AS mean_stars FROM pieces GROUP BY genre)"""

DATASET_PROFILE_SQL = f"""{_W}
SELECT count(*) AS n_rows, CAST(7 AS INTEGER) AS n_columns,
       count(DISTINCT user_id) AS n_users, count(DISTINCT film_id) AS n_films FROM facts"""
MATRIX_SPARSITY_SQL = f"""{_W}
SELECT CAST(count(DISTINCT user_id) * count(DISTINCT film_id) AS BIGINT) AS cells,
       count(*) AS n_rows,
       count(*) / CAST(count(DISTINCT user_id) * count(DISTINCT film_id) AS DOUBLE) AS density
FROM facts"""
GLOBAL_MEAN_SQL = f"{_W} SELECT count(*) AS n, avg(stars) AS mean_stars FROM facts"
ITEM_MEAN_SQL = f"""{_W}
SELECT film_id, count(*) AS n, avg(stars) AS mean_stars FROM facts GROUP BY film_id"""
ITEM_COUNT_SQL = f"{_W} SELECT film_id, count(*) AS n FROM facts GROUP BY film_id"
USER_MEAN_SQL = f"""{_W}
SELECT user_id, count(*) AS n, avg(stars) AS mean_stars FROM facts GROUP BY user_id"""
USER_COUNT_SQL = f"{_W} SELECT user_id, count(*) AS n FROM facts GROUP BY user_id"
YEAR_MEAN_SQL = f"""{_W}
SELECT year, count(*) AS n, avg(stars) AS mean_stars FROM features GROUP BY year"""
YEAR_COUNT_SQL = f"{_W} SELECT year, count(*) AS n FROM features GROUP BY year"
WEEK_MEAN_SQL = f"""{_W}
SELECT review_week, count(*) AS n, avg(stars) AS mean_stars FROM features GROUP BY review_week"""
FIRST_REVIEW_YEAR_SQL = f"""{_W}
SELECT min(review_week) AS first_week, CAST(year(min(review_week)) AS INTEGER) AS first_year
FROM features"""
GENRE_STATS_SQL = f"{_GENRES} SELECT genre, n, mean_stars FROM gstats"
GENRE_CARDINALITY_SQL = f"{_GENRES} SELECT count(*) AS n_genres FROM gstats"
RANKED_GENRES_SQL = f"""{_GENRES}
SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER)
       AS position FROM gstats"""
GENRE_COMBO_STATS_SQL = f"""{_W},
s AS (SELECT genres, count(*) AS n, avg(stars) AS mean_stars,
             stddev_samp(stars) / sqrt(count(*)) AS se FROM facts GROUP BY genres)
SELECT genres, n, mean_stars, se, mean_stars - 2 * se AS lower, mean_stars + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean_stars, genres NULLS LAST) AS INTEGER) AS position
FROM s WHERE CAST(n AS DOUBLE) >= CAST(0.01 AS DOUBLE) * (SELECT count(*) FROM facts)"""
ORDER_BY_MEAN_SQL = f"""{_W},
s AS (SELECT genres, avg(stars) AS mean_stars FROM facts GROUP BY genres)
SELECT genres, mean_stars,
       CAST(row_number() OVER (ORDER BY mean_stars, genres NULLS LAST) AS INTEGER) AS position
FROM s"""
RATING_SHARES_SQL = f"""{_W},
s AS (SELECT stars, count(*) AS n FROM facts GROUP BY stars)
SELECT stars, n, n / CAST((SELECT count(*) FROM facts) AS DOUBLE) AS share,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank, stars = floor(stars) AS whole,
       (SELECT count(*) FROM facts WHERE stars = floor(stars))
         / CAST((SELECT count(*) FROM facts) AS DOUBLE) AS whole_share
FROM s"""
TOP_TITLES_SQL = f"""{_W},
s AS (SELECT title, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
      FROM facts GROUP BY title)
SELECT title, n, rank FROM s WHERE rank <= 10"""
MOST_RATED_TITLE_SQL = f"""{_W},
s AS (SELECT title, count(*) AS n FROM facts GROUP BY title)
SELECT title, n FROM s WHERE n = (SELECT max(n) FROM s)"""
PEAK_RELEASE_YEAR_SQL = f"""{_W},
s AS (SELECT year, count(*) AS n FROM features GROUP BY year)
SELECT year, n FROM s WHERE n = (SELECT max(n) FROM s)"""
POPULARITY_RANK_SQL = f"""{_W}
SELECT film_id, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM facts GROUP BY film_id"""
TOP_RATED_FILMS_SQL = f"""{_W},
s AS (SELECT film_id, max(title) AS title, count(*) AS n, avg(stars) AS mean_stars
      FROM facts GROUP BY film_id HAVING count(*) >= 100)
SELECT film_id, title, n, mean_stars,
       CAST(rank() OVER (ORDER BY mean_stars DESC) AS INTEGER) AS rank FROM s"""
FEED_WEEKLY_ACTIVITY_SQL = """
SELECT feed, DATE '1970-01-01' + TRY_CAST(floor((rated_at + 43200) / 604800) * 7 + 3 AS INTEGER)
         AS review_week, count(*) AS n, avg(stars) AS mean_stars
FROM (SELECT DISTINCT feed, user_id, film_id, stars, rated_at FROM film_ratings
      WHERE film_id IS NOT NULL AND stars * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
GROUP BY ALL"""
USER_GENRE_PROFILE_SQL = f"""{_W},
pieces AS (
  SELECT DISTINCT rating_id, user_id, stars, unnest(string_split(genres, '|')) AS genre
  FROM facts WHERE genres IS NOT NULL
  UNION ALL SELECT rating_id, user_id, stars, NULL FROM facts WHERE genres IS NULL),
totals AS (SELECT user_id, count(*) AS total FROM facts GROUP BY user_id)
SELECT p.user_id, genre, count(*) AS n, count(*) / CAST(any_value(total) AS DOUBLE) AS share,
       avg(stars) AS mean_stars
FROM pieces p JOIN totals t ON p.user_id IS NOT DISTINCT FROM t.user_id
GROUP BY p.user_id, genre"""
