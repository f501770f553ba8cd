"""Data-quality jobs: why log rows are excluded, catalogue flags, quick sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.ratings import is_valid_stars
from starlog.functions.text import trim_unicode
from starlog.functions.titles import with_title_parts
from starlog.plans.facts import CLEAN_TITLE_SQL as _CLEAN_TITLE
from starlog.plans.facts import WHITE
from starlog.plans.store import RatingStore
from starlog.sources.tables import read_table

# Check names in report order.
LOG_CHECKS = ("null_film", "null_stars", "off_scale", "unknown_film", "redelivery",
              "repeat_fact", "null_feed")
QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def rating_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw log failing each check (a row can fail several)."""
    log = read_table(spark, data_dir, "film_ratings")
    films = read_table(spark, data_dir, "films").select("film_id").distinct() \
        .withColumn("_known", F.lit(True))

    def count_if(cond):
        return F.count(F.when(cond, 1))

    # Rows are counted by film first, so the catalogue meets one row for each film.
    by_film = log.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("_n"), count_if(F.col("stars").isNull()).alias("null_stars"),
        count_if(F.col("stars").isNotNull() & ~is_valid_stars(F.col("stars"))).alias("off_scale"),
        count_if(F.col("feed").isNull()).alias("null_feed")).join(films, "film_id", "left")
    simple = by_film.agg(
        F.sum(F.when(F.col("film_id").isNull(), F.col("_n"))).alias("null_film"),
        F.sum(F.when(F.col("film_id").isNotNull() & F.col("_known").isNull(), F.col("_n")))
        .alias("unknown_film"),
        *[F.sum(c).alias(c) for c in ("null_stars", "off_scale", "null_feed")]).first().asDict()
    counts = {**simple, **copy_counts(log).first().asDict()}
    return spark.createDataFrame([(c, int(counts[c] or 0)) for c in LOG_CHECKS],
                                 "check string, n bigint")


def copy_counts(log: DataFrame) -> DataFrame:
    """One row: ``redelivery`` counts the log's copies of whole rows, and ``repeat_fact`` those of
    valid facts, beyond the first of each (NULL for an empty log).

    Few rows are copies, so grouping them before they are moved would only fill memory.  They
    are dealt out by fact once, and both kinds of copies are counted where they then lie.
    """
    fact = ["user_id", "film_id", "stars", "rated_at"]
    valid = F.col("film_id").isNotNull() & is_valid_stars(F.col("stars"))
    rows = log.repartition(*fact).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    facts = rows.groupBy(*fact).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    return facts.agg(F.sum(F.col("_n") - F.col("_rows")).alias("redelivery"),
                     F.sum(F.when(valid, F.col("_n") - 1)).alias("repeat_fact"))


def catalogue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: no parsable year, no genres, padded title, title shared with another id."""
    films = with_title_parts(read_table(spark, data_dir, "films")) \
        .withColumn("_trimmed", trim_unicode(F.col("title")))
    shared = films.groupBy("_trimmed").agg(F.count(F.lit(1)).alias("_uses"))
    return films.join(shared, "_trimmed", "left").select(
        "film_id",
        F.col("year").isNull().alias("no_year"),
        (F.col("genres").isNull() | (F.col("genres") == "(no genres listed)")).alias("no_genres"),
        (F.col("title") != F.col("_trimmed")).alias("padded"),
        (F.col("_uses") > 1).alias("shared_title"))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fact count; HyperLogLog++ estimates of distinct users and films."""
    facts = RatingStore.from_tables(spark, data_dir).facts()
    return facts.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.approx_count_distinct("user_id", APPROX_RSD).alias("n_users"),
                     F.approx_count_distinct("film_id", APPROX_RSD).alias("n_films"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of stars (exact minimum and maximum) in one pass."""
    facts = RatingStore.from_tables(spark, data_dir).facts()
    inner = [q for q in QUANTILE_PROBS if 0 < q < 1]
    row = facts.agg(F.min("stars").alias("lo"), F.max("stars").alias("hi"),
                    F.percentile_approx("stars", inner, QUANTILE_ACCURACY).alias("mid"))
    pairs = [F.struct(F.lit(0.0).alias("q"), F.col("lo").alias("value"))]
    pairs += [F.struct(F.lit(q).alias("q"), F.col("mid")[i].alias("value"))
              for i, q in enumerate(inner)]
    pairs += [F.struct(F.lit(1.0).alias("q"), F.col("hi").alias("value"))]
    return row.select(F.inline(F.array(*pairs)))


# -- DuckDB SQL stating each result, used to check the jobs --------------------

RATING_LOG_CHECKS_SQL = """
WITH fl AS (SELECT r.*, f.film_id IS NOT NULL AS known
            FROM film_ratings r LEFT JOIN (SELECT DISTINCT film_id FROM films) f
              ON f.film_id = r.film_id),
valid AS (SELECT * FROM film_ratings WHERE film_id IS NOT NULL
            AND stars IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT 'null_film' AS "check", count(*) FILTER (WHERE film_id IS NULL) AS n FROM fl
UNION ALL SELECT 'null_stars', count(*) FILTER (WHERE stars IS NULL) FROM fl
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE stars IS NOT NULL AND stars NOT IN
  (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM fl
UNION ALL SELECT 'unknown_film', count(*) FILTER (WHERE film_id IS NOT NULL AND NOT known) FROM fl
UNION ALL SELECT 'redelivery', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM
  (SELECT count(*) AS c FROM film_ratings
   GROUP BY user_id, film_id, stars, rated_at, loaded_at, feed)
UNION ALL SELECT 'repeat_fact', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM
  (SELECT count(*) AS c FROM valid GROUP BY user_id, film_id, stars, rated_at)
UNION ALL SELECT 'null_feed', count(*) FILTER (WHERE feed IS NULL) FROM fl"""

CATALOGUE_CHECKS_SQL = f"""
WITH ct AS ({_CLEAN_TITLE}),
t AS (SELECT film_id, title, genres,
             regexp_replace(title, '^{WHITE}+|{WHITE}+$', '', 'g') AS tt FROM films),
u AS (SELECT tt, count(*) AS uses FROM t GROUP BY tt)
SELECT t.film_id, ct.year IS NULL AS no_year,
       (t.genres IS NULL OR t.genres = '(no genres listed)') AS no_genres,
       t.title <> t.tt AS padded, u.uses > 1 AS shared_title
FROM t JOIN ct ON ct.film_id = t.film_id JOIN u ON u.tt IS NOT DISTINCT FROM t.tt"""

