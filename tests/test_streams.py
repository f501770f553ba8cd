"""Log streams over a log delivered in several files, with a stop and restart."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlog.plans import streams
from starlog.sources.tables import FILM_RATINGS
from starlog.streaming.refresh import fact_table, refresh_facts
from starlog.sources.facts import FACT_COLUMNS, build_facts

T0 = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)


def _log_rows():
    """A small log made up for the test: redeliveries, re-ratings, late rows, NULLs, bad stars."""
    rows = []
    for i in range(60):
        loaded = T0 + dt.timedelta(hours=i)
        rated = int((T0 + dt.timedelta(hours=i)).timestamp())
        rows.append((i % 5, 100 + i % 7, [3.0, 4.5, 2.0, 5.0][i % 4], rated, loaded,
                     ["web", None][i % 9 == 0]))
    rows.append(rows[3])                       # exact redelivery
    rows.append(rows[10])
    late = list(rows[5])                       # same user and film, older rating, loaded late
    late[3] -= 86400 * 30
    late[2] = 1.0
    late[4] = T0 + dt.timedelta(hours=70)
    rows.append(tuple(late))
    rerate = list(rows[6])                     # newer rating of the same pair
    rerate[3] += 86400 * 3
    rerate[2] = 0.5
    rerate[4] = T0 + dt.timedelta(hours=71)
    rows.append(tuple(rerate))
    rows.append((9, None, 3.0, rows[0][3], T0 + dt.timedelta(hours=72), "ios"))
    rows.append((9, 101, 3.7, rows[0][3], T0 + dt.timedelta(hours=73), "ios"))
    rows.append((9, 101, None, rows[0][3], T0 + dt.timedelta(hours=74), None))
    copy = list(rows[20])                      # same fact, another channel, a bit later
    copy[4] = copy[4] + dt.timedelta(seconds=30)
    copy[5] = "android"
    rows.append(tuple(copy))
    rows.sort(key=lambda r: r[4])
    return rows


COLS = ["user_id", "film_id", "stars", "rated_at", "loaded_at", "feed"]


def _write_parts(folder, rows, parts):
    schema = pa.schema([("user_id", pa.int64()), ("film_id", pa.int64()),
                        ("stars", pa.float64()), ("rated_at", pa.int64()),
                        ("loaded_at", pa.timestamp("us", tz="UTC")), ("feed", pa.string())])
    cut = [len(rows) * k // parts for k in range(parts + 1)]
    for k in range(parts):
        chunk = rows[cut[k]:cut[k + 1]]
        table = pa.Table.from_pylist([dict(zip(COLS, r)) for r in chunk], schema=schema)
        pq.write_table(table, os.path.join(folder, f"part-{k:03d}.parquet"))


@pytest.fixture()
def log_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.fixture(params=["memory", "rocksdb"])
def state_store(request, spark):
    """Run a stateful job with the default in-memory state store and with RocksDB."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if request.param == "rocksdb":
        spark.conf.set(key, ROCKSDB)
    yield request.param
    if before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, before)


def _stream(spark, folder):
    return spark.readStream.schema(FILM_RATINGS).parquet(folder)


def _run_in_two_deliveries(spark, log_folder, job_fn):
    rows = _log_rows()
    job = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = len(rows) // 2
    _write_parts(log_folder, rows[:half], 2)
    job_fn(spark, _stream(spark, log_folder), job)          # first run, then stop
    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_parts(later, rows[half:], 3)
    for name in sorted(os.listdir(later)):
        os.replace(os.path.join(later, name), os.path.join(log_folder, "late-" + name))
    out = job_fn(spark, _stream(spark, log_folder), job)         # resume
    return rows, out, job


def _uses_rocksdb(job):
    """Whether a job's streaming state was kept in RocksDB (it leaves SST folders)."""
    return any("SSTs" in dirs for _, dirs, _ in os.walk(os.path.join(job, "checkpoint")))


def test_dedup_log(spark, log_folder):
    rows, out, _ = _run_in_two_deliveries(spark, log_folder, streams.dedup_log_to)
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)
    def naive(r):
        return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
    got = sorted((naive(r) for r in out.select(*COLS).collect()), key=key)
    want = sorted({naive(r) for r in rows}, key=key)
    assert len(want) == len(rows) - 2
    assert got == want


def test_latest_ratings(spark, log_folder, state_store):
    rows, out, job = _run_in_two_deliveries(spark, log_folder, streams.latest_ratings_to)
    assert _uses_rocksdb(job) == (state_store == "rocksdb")
    valid = [r for r in rows if r[1] is not None and r[2] in
             (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)]
    best = {}
    for r in valid:
        key = (r[0], r[1])
        if key not in best or (r[3], r[4], r[2]) > (best[key][3], best[key][4], best[key][2]):
            best[key] = r
    got = {(r["user_id"], r["film_id"]): (r["stars"], r["rated_at"]) for r in out.collect()}
    assert got == {k: (v[2], v[3]) for k, v in best.items()}


def test_weekly_activity(spark, log_folder, state_store):
    rows, out, job = _run_in_two_deliveries(spark, log_folder, streams.weekly_activity_to)
    assert _uses_rocksdb(job) == (state_store == "rocksdb")
    df = pd.DataFrame(rows, columns=COLS)
    df = df[df.film_id.notna() & df.stars.isin([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0,
                                                4.5, 5.0])]
    df = df.drop_duplicates(["user_id", "film_id", "stars", "rated_at"])
    weeks = (df.rated_at + 43200) // 604800 * 7 + 3
    df = df.assign(week=pd.to_datetime(weeks, unit="D").dt.date)
    want = df.groupby("week").stars.agg(["count", "mean"])
    got = {r["review_week"]: (r["n"], r["mean_stars"]) for r in out.collect()}
    assert set(got) == set(want.index)
    for w, row in want.iterrows():
        assert got[w][0] == row["count"]
        assert got[w][1] == pytest.approx(row["mean"])


def test_incremental_refresh_equals_one_build(spark, log_folder):
    rows = _log_rows()
    films = spark.createDataFrame([(100, "A (1999)", "X"), (101, "B", None)],
                                  "film_id bigint, title string, genres string")
    log = spark.createDataFrame(rows, FILM_RATINGS)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    cuts = [T0 + dt.timedelta(hours=h) for h in (10, 40, 100)]
    for cut in cuts:
        refresh_facts(spark, log.where(log.loaded_at <= cut), films, table)
    assert refresh_facts(spark, log, films, table) == 0       # a repeat adds nothing
    got = sorted(tuple(r) for r in fact_table(spark, table).collect())
    want = sorted(tuple(r) for r in build_facts(log, films).select(*FACT_COLUMNS).collect())
    assert got == want


def test_refresh_rerun_after_failed_mark_adds_no_duplicates(spark):
    rows = _log_rows()
    films = spark.createDataFrame([(100, "A (1999)", "X")], "film_id bigint, title string, genres string")
    log = spark.createDataFrame(rows, FILM_RATINGS)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    from starlog.storage import write_attempt
    # A run that committed its rows but died before recording its mark.
    from starlog.streaming.refresh import rated_bucket
    from pyspark.sql import functions as F
    write_attempt(build_facts(log, films).select(*FACT_COLUMNS)
                  .withColumn("rated_bucket", rated_bucket(F.col("rated_at"))),
                  f"{table}/runs", partition_by=["rated_bucket"])
    assert refresh_facts(spark, log, films, table) == 0
    assert fact_table(spark, table).count() == build_facts(log, films).count()


def test_refresh_run_writes_about_one_file_per_task(spark):
    # A made-up log spread over 40 thirty-day buckets, read from several partitions.
    day = 86400
    rows = [(u, 100 + u % 3, 4.0, 1_000_000_000 + (i * 30 * day) + u, T0, "web")
            for i in range(40) for u in range(25)]
    log = spark.createDataFrame(rows, FILM_RATINGS).repartition(6)
    films = spark.createDataFrame([(100, "A (1999)", "X")],
                                  "film_id bigint, title string, genres string")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    # Keep every shuffle at its full task count, as it would be on large input.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        assert refresh_facts(spark, log, films, table) == len(rows)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    files = [f for _, _, names in os.walk(os.path.join(table, "runs"))
             for f in names if f.endswith(".parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = {r[3] // (30 * day) for r in rows}
    # Range partitioning gives each task a contiguous run of buckets: at most one
    # file per task plus one per bucket boundary, never one per task and bucket.
    assert len(files) <= tasks + len(buckets)


@pytest.mark.parametrize("days", [60, -60])
def test_nothing_is_lost_or_counted_twice_however_late(spark, days):
    """A copy and a first delivery arrive far out of loaded_at order, after a restart."""
    day = dt.datetime(2015, 3, 2, tzinfo=dt.timezone.utc)
    first = (1, 10, 4.0, 1425000000, day, "web")
    late = (2, 10, 3.0, 1425000000, day + dt.timedelta(days=days), "web")
    copy = (1, 10, 4.0, 1425000000, day + dt.timedelta(days=days), "web")
    for job, expected in ((streams.dedup_log_to, 3), (streams.weekly_activity_to, 2)):
        folder, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for n, rows in enumerate([[first], [late, copy], [first, late]]):
            later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            _write_parts(later, rows, 1)
            os.replace(os.path.join(later, "part-000.parquet"),
                       os.path.join(folder, f"delivery-{n}.parquet"))
            out = job(spark, _stream(spark, folder), work)
        got = out.count() if job is streams.dedup_log_to else out.agg(F.sum("n")).first()[0]
        assert got == expected
