"""Distribution jobs: histograms of stars, means, activity and effects; trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.genres import genre_pieces
from starlog.operators.histogram import histogram, histogram_sql
from starlog.operators.smoothing import smooth
from starlog.plans import exploration as ex
from starlog.plans.facts import FACTS_CTE
from starlog.plans.modelling import _TRAIN_FIT
from starlog.plans.store import RatingStore

STAR_BIN_WIDTH = 0.1
# Bin counts per subject.
MEAN_BINS = {"item": 25, "user": 30}
ACTIVITY_BINS = {"item": 30, "user": 30}
EFFECT_BINS = {"item": 25, "user": 30, "genres": 20, "year": 25, "week": 25}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of fact stars with bin width 0.1."""
    facts = RatingStore.from_tables(spark, data_dir).facts()
    return histogram(facts, "stars", width=STAR_BIN_WIDTH)


def mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of per-film (25 bins) and per-user (30 bins) mean stars."""
    return _union([
        histogram(ex.item_mean(spark, data_dir), "mean_stars", MEAN_BINS["item"], subject="item"),
        histogram(ex.user_mean(spark, data_dir), "mean_stars", MEAN_BINS["user"], subject="user"),
    ])


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of ratings per film and per user on a log10 scale.

    Bins are built on log10(n); edges are reported back on the count scale.
    """
    parts = []
    for subject, counts in (("item", ex.item_count(spark, data_dir)),
                            ("user", ex.user_count(spark, data_dir))):
        logs = counts.select(F.log10(F.col("n")).alias("v"))
        parts.append(histogram(logs, "v", ACTIVITY_BINS[subject], subject=subject))
    out = _union(parts)
    return out.select("subject", "bin", F.pow(F.lit(10.0), "left").alias("left"),
                      F.pow(F.lit(10.0), "right").alias("right"), "n")


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the five unregularised effects, one value per key."""
    model, slot = RatingStore.from_tables(spark, data_dir).unregularised()
    parts = []
    for (name, _), table in zip(model.keys, model.tables):
        values = table.select(F.col("b")[slot].alias("effect"))
        parts.append(histogram(values, "effect", EFFECT_BINS[name], subject=name))
    return _union(parts)


def _trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    year = ex.year_mean(spark, data_dir)
    week = ex.week_mean(spark, data_dir)
    return _union([
        year.select(F.lit("year_mean").alias("series"), F.col("year").cast("double").alias("x"),
                    F.col("mean_stars").alias("y")),
        year.select(F.lit("year_count").alias("series"), F.col("year").cast("double").alias("x"),
                    F.col("n").cast("double").alias("y")),
        week.select(F.lit("week_mean").alias("series"),
                    F.unix_date("review_week").cast("double").alias("x"),
                    F.col("mean_stars").alias("y")),
    ])


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curves of mean stars by year, ratings by year and mean stars by week."""
    return smooth(_trend_points(spark, data_dir), ["series"], "x", "y", "series string") \
        .select("series", "grid", "x", "fit")


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence band (fit +- t * se) around each trend curve."""
    return smooth(_trend_points(spark, data_dir), ["series"], "x", "y", "series string",
                  band=True).select("series", "grid", "x", "fit", "se", "lower", "upper")


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean stars by release year for every single genre, fitted in parallel."""
    facts = RatingStore.from_tables(spark, data_dir).facts().where(F.col("year").isNotNull())
    per_string = facts.groupBy("genres", "year").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.sum("stars").alias("_s"))
    points = (per_string.select(F.explode(genre_pieces(F.col("genres"))).alias("genre"),
                                "year", "_n", "_s")
              .groupBy("genre", "year").agg((F.sum("_s") / F.sum("_n")).alias("y"))
              .select("genre", F.col("year").cast("double").alias("x"), "y"))
    return smooth(points, ["genre"], "x", "y", "genre string").select("genre", "grid", "x", "fit")


# -- DuckDB SQL stating each result, used to check the jobs --------------------

RATING_HISTOGRAM_SQL = f"""WITH {FACTS_CTE}
SELECT * FROM {histogram_sql('facts', 'stars', width=STAR_BIN_WIDTH)}"""

MEAN_HISTOGRAM_SQL = f"""WITH {FACTS_CTE},
im AS (SELECT avg(stars) AS v FROM facts GROUP BY film_id),
um AS (SELECT avg(stars) AS v FROM facts GROUP BY user_id)
SELECT * FROM {histogram_sql('im', 'v', 25, subject='item')}
UNION ALL SELECT * FROM {histogram_sql('um', 'v', 30, subject='user')}"""

ACTIVITY_HISTOGRAM_SQL = f"""WITH {FACTS_CTE},
ic AS (SELECT log10(count(*)) AS v FROM facts GROUP BY film_id),
uc AS (SELECT log10(count(*)) AS v FROM facts GROUP BY user_id),
h AS (SELECT * FROM {histogram_sql('ic', 'v', 30, subject='item')}
      UNION ALL SELECT * FROM {histogram_sql('uc', 'v', 30, subject='user')})
SELECT subject, bin, pow(10.0, "left") AS "left", pow(10.0, "right") AS "right", n FROM h"""

EFFECT_HISTOGRAM_SQL = f"""WITH {_TRAIN_FIT}
""" + "\nUNION ALL\n".join(
    f"SELECT * FROM {histogram_sql(f'ue{i + 1}', 'b', bins, subject=name)}"
    for i, (name, bins) in enumerate(EFFECT_BINS.items()))


def _loess_sql(points: str, series: str) -> str:
    """DuckDB LOESS over ``points`` (series column ``series``, x, y)."""
    return f"""
lm AS (SELECT {series} AS s, count(*) AS m, min(x) AS lo, max(x) AS hi FROM {points}
       GROUP BY {series}),
lg AS (SELECT s, m, CAST(g.i AS INTEGER) AS grid, lo + g.i * ((hi - lo) / 79) AS gx
       FROM lm CROSS JOIN range(0, 80) g(i)),
ld AS (SELECT lg.s, lg.grid, lg.gx, lg.m, p.x, p.y, abs(p.x - lg.gx) AS dist,
              row_number() OVER (PARTITION BY lg.s, lg.grid ORDER BY abs(p.x - lg.gx)) AS rn
       FROM lg JOIN {points} p ON p.{series} IS NOT DISTINCT FROM lg.s),
lq AS (SELECT s, grid, max(CASE WHEN rn <= floor(0.75 * m) THEN dist END) AS dmax
       FROM ld GROUP BY s, grid),
lw AS (SELECT ld.s, ld.grid, ld.gx, ld.y, (ld.x - ld.gx) / lq.dmax AS z,
              CASE WHEN lq.dmax > 0 AND ld.dist < lq.dmax
                   THEN pow(1 - pow(ld.dist / lq.dmax, 3), 3) ELSE 0 END AS w
       FROM ld JOIN lq ON lq.s IS NOT DISTINCT FROM ld.s AND lq.grid = ld.grid),
ls AS (SELECT s, grid, min(gx) AS gx, count(CASE WHEN w > 0 THEN 1 END) AS npos,
              sum(w) AS s0, sum(w * z) AS s1, sum(w * z * z) AS s2, sum(w * z * z * z) AS s3,
              sum(w * z * z * z * z) AS s4, sum(w * y) AS t0, sum(w * z * y) AS t1,
              sum(w * z * z * y) AS t2
       FROM lw GROUP BY s, grid),
lf AS (SELECT s, grid, gx,
              CASE WHEN npos >= 3 THEN
                (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
                / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2))
              END AS fit
       FROM ls)"""


SMOOTH_TREND_SQL = f"""WITH {FACTS_CTE},
pts AS (
  SELECT 'year_mean' AS series, CAST(year AS DOUBLE) AS x, avg(stars) AS y FROM features
  WHERE year IS NOT NULL GROUP BY year
  UNION ALL
  SELECT 'year_count', CAST(year AS DOUBLE), CAST(count(*) AS DOUBLE) FROM features
  WHERE year IS NOT NULL GROUP BY year
  UNION ALL
  SELECT 'week_mean', CAST(review_week - DATE '1970-01-01' AS DOUBLE), avg(stars) FROM features
  WHERE review_week IS NOT NULL GROUP BY review_week),
{_loess_sql('pts', 'series')}
SELECT s AS series, grid, gx AS x, fit FROM lf"""

GENRE_YEAR_TRENDS_SQL = f"""WITH {FACTS_CTE},
gp AS (SELECT unnest(string_split(genres, '|')) AS genre, year, stars FROM features
       WHERE genres IS NOT NULL AND year IS NOT NULL
       UNION ALL SELECT NULL, year, stars FROM features WHERE genres IS NULL AND year IS NOT NULL),
pts AS (SELECT genre, CAST(year AS DOUBLE) AS x, avg(stars) AS y FROM gp GROUP BY genre, year),
{_loess_sql('pts', 'genre')}
SELECT s AS genre, grid, gx AS x, fit FROM lf"""
