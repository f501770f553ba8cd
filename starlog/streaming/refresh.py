"""Incremental refresh of the fact table, run after run.

The table folder holds ``runs/attempt=*`` (the facts each run added, partitioned by
a 30-day bucket of ``rated_at``) and ``marks/attempt=*`` (the highest ``loaded_at``
each run consumed).  A run takes log rows loaded after the highest recorded mark,
builds their facts, and keeps only rating_ids not in the table yet.  A rating_id
fixes its ``rated_at``, so the check only reads the buckets the new facts fall in
(partition pruning), not the whole table.  New rows commit before the run's mark.
A run that dies before its data commits leaves nothing readable; one that dies
between data and mark is simply repeated — the repeat finds its rows already
present and adds nothing.  Every run is a merge by rating_id: insert if absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.sources.facts import FACT_COLUMNS, build_facts
from starlog.storage import committed_attempts, read_attempts, write_attempt

FACT_SCHEMA = ("rating_id string, user_id bigint, film_id bigint, stars double, "
               "rated_at bigint, title string, genres string")
RUN_SCHEMA = FACT_SCHEMA + ", rated_bucket bigint"
BUCKET_SECONDS = 30 * 86400


def bucket_30_days(epoch_seconds: Column) -> Column:
    """30-day bucket of a time (UTC epoch arithmetic, no time zone)."""
    return F.floor(epoch_seconds / F.lit(BUCKET_SECONDS)).cast("bigint")


def rated_bucket(rated_at: Column) -> Column:
    """The bucket of the rating time, by which facts are partitioned."""
    return bucket_30_days(rated_at)


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The facts of all finished runs, in one scan."""
    folder = f"{table_dir}/runs"
    return read_attempts(spark, folder, committed_attempts(spark, folder), RUN_SCHEMA)


def fact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """All facts merged so far."""
    return _runs(spark, table_dir).select(*FACT_COLUMNS)


def high_mark(spark: SparkSession, table_dir: str):
    """The highest loaded_at consumed by a finished run, or None before the first run."""
    marks = committed_attempts(spark, f"{table_dir}/marks")
    if not marks:
        return None
    return spark.read.parquet(*marks).agg(F.max("high_mark")).first()[0]


def refresh_facts(spark: SparkSession, log: DataFrame, films: DataFrame,
                  table_dir: str) -> int:
    """Merge log rows loaded after the current high mark into the fact table.

    Returns the number of facts added.  The catalogue is used as it is now.
    """
    mark = high_mark(spark, table_dir)
    new_rows = log if mark is None else log.where(F.col("loaded_at") > F.lit(mark))
    top = new_rows.agg(F.max("loaded_at")).first()[0]
    if top is None:
        return 0
    new_rows = new_rows.where(F.col("loaded_at") <= F.lit(top))
    candidates = build_facts(new_rows, films).select(*FACT_COLUMNS) \
        .withColumn("rated_bucket", rated_bucket(F.col("rated_at")))
    # Buckets span the rating time range in 30-day steps, so this list is small.
    # They come from one narrow scan of the new log rows, not from the candidate
    # facts (which would be built twice); log rows that are not facts can only
    # add a few buckets to the existence check.
    buckets = [r[0] for r in new_rows.select(rated_bucket(F.col("rated_at")).alias("b"))
               .distinct().collect() if r[0] is not None]
    existing = _runs(spark, table_dir).where(F.col("rated_bucket").isin(buckets))
    added = candidates.join(existing.select("rated_bucket", "rating_id"),
                            ["rated_bucket", "rating_id"], "left_anti")
    # Range-partition on (bucket, key) before the partitioned write: each task
    # holds a contiguous slice of buckets, so a run writes about one file per task
    # plus one per bucket boundary instead of one per task and bucket, and a
    # crowded bucket is still split across tasks by rating_id.
    path = write_attempt(added.select(*FACT_COLUMNS, "rated_bucket")
                         .repartitionByRange("rated_bucket", "rating_id"),
                         f"{table_dir}/runs", partition_by=["rated_bucket"])
    n_added = read_attempts(spark, f"{table_dir}/runs", [path], RUN_SCHEMA).count()
    write_attempt(spark.createDataFrame([(top, n_added)], "high_mark timestamp, added bigint")
                  .coalesce(1), f"{table_dir}/marks")
    return n_added
