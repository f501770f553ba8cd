"""Streaming and incremental jobs over the rating log.

Each job reads the stored log as a file stream and keeps its checkpoint and
output under the work folder, keyed by the log's location: running a job again
resumes from its checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.keyed_table import KeyedTable
from starlog.plans import facts as fact_jobs
from starlog.session import work_root
from starlog.sources.tables import read_table, read_table_stream, table_path
from starlog.streaming.log_stream import (latest_ratings, run_deduplication, run_updates,
                                          stored_log, weekly_activity)
from starlog.streaming.refresh import fact_table, refresh_facts


def _job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    key = hashlib.sha1(table_path(data_dir, "film_ratings").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/starlog/streams/{job}-{key}"


def dedup_log_to(spark: SparkSession, log_stream: DataFrame, job_dir: str) -> DataFrame:
    run_deduplication(log_stream, f"{job_dir}/rows", f"{job_dir}/checkpoint")
    return stored_log(spark, f"{job_dir}/rows").drop("loaded_span")


def latest_ratings_to(spark: SparkSession, log_stream: DataFrame, job_dir: str) -> DataFrame:
    table = KeyedTable(spark, f"{job_dir}/table", "user_id bigint, film_id bigint, stars double, "
                       "rated_at bigint, batch_id bigint", ["user_id", "film_id"], ["batch_id"])
    run_updates(latest_ratings(log_stream), table, f"{job_dir}/checkpoint")
    return table.read().drop("batch_id")


def weekly_activity_to(spark: SparkSession, log_stream: DataFrame, job_dir: str) -> DataFrame:
    table = KeyedTable(spark, f"{job_dir}/table", "review_week date, n bigint, total_stars double, "
                       "batch_id bigint", ["review_week"], ["batch_id"])
    run_updates(weekly_activity(log_stream), table, f"{job_dir}/checkpoint")
    return table.read().select("review_week", "n",
                               (F.col("total_stars") / F.col("n")).alias("mean_stars"))


def stream_dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed log with exact redeliveries dropped (appended exactly once)."""
    job = _job_dir(spark, data_dir, "distinct-log")
    return dedup_log_to(spark, read_table_stream(spark, data_dir, "film_ratings"), job)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current stars per film, maintained from the streamed log."""
    job = _job_dir(spark, data_dir, "current-ratings")
    return latest_ratings_to(spark, read_table_stream(spark, data_dir, "film_ratings"), job)


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and mean stars per review week, kept current as the log streams in."""
    job = _job_dir(spark, data_dir, "current-weeks")
    return weekly_activity_to(spark, read_table_stream(spark, data_dir, "film_ratings"), job)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into an incrementally maintained fact table and return the table."""
    table_dir = _job_dir(spark, data_dir, "fact-runs")
    refresh_facts(spark, read_table(spark, data_dir, "film_ratings"),
                  read_table(spark, data_dir, "films"), table_dir)
    return fact_table(spark, table_dir)


# -- DuckDB SQL stating each result, used to check the jobs --------------------

STREAM_DEDUP_LOG_SQL = "SELECT DISTINCT * FROM film_ratings"

STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, film_id, stars, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                               ORDER BY rated_at DESC, loaded_at DESC, stars DESC) AS rn
  FROM film_ratings
  WHERE film_id IS NOT NULL
    AND stars IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
WHERE rn = 1"""

STREAM_WEEKLY_ACTIVITY_SQL = f"""WITH {fact_jobs.FACTS_CTE}
SELECT review_week, count(*) AS n, avg(stars) AS mean_stars FROM features GROUP BY review_week"""

INCREMENTAL_FACT_REFRESH_SQL = fact_jobs.RATING_FACTS_SQL
