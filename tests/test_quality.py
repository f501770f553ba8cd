"""Approximate sizing, log checks and the zip-dump job against brute-force versions."""

import io
import re
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlog.plans import exploration, ingestion, quality
from starlog.plans.store import RatingStore
from starlog.sources.facts import distinct_ratings, enrich
from tests.helpers import data_dir

VALID = {0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_profile_is_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = exploration.dataset_profile(spark, folder).first()
    approx = quality.approx_dataset_profile(spark, folder).first()
    assert approx["n_rows"] == exact["n_rows"]
    for col in ("n_users", "n_films"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quantiles_have_small_rank_error(spark, scale):
    folder = data_dir(scale)
    stars = pd.Series([r[0] for r in RatingStore.from_tables(spark, folder).facts()
                       .select("stars").collect()])
    n = len(stars)
    got = {r["q"]: r["value"] for r in quality.approx_rating_quantiles(spark, folder).collect()}
    assert got[0.0] == stars.min() and got[1.0] == stars.max()
    for q, v in got.items():
        below, upto = (stars < v).sum(), (stars <= v).sum()
        assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_log_checks_match_pandas(spark):
    folder = data_dir("odd")
    log = pd.read_parquet(f"{folder}/film_ratings.parquet")
    films = set(pd.read_parquet(f"{folder}/films.parquet").film_id)
    valid = log[log.film_id.notna() & log.stars.isin(VALID)]
    want = {
        "null_film": int(log.film_id.isna().sum()),
        "null_stars": int(log.stars.isna().sum()),
        "off_scale": int((log.stars.notna() & ~log.stars.isin(VALID)).sum()),
        "unknown_film": int((log.film_id.notna() & ~log.film_id.isin(films)).sum()),
        "redelivery": int(len(log) - len(log.drop_duplicates())),
        "repeat_fact": int(len(valid) - len(valid.drop_duplicates(
            ["user_id", "film_id", "stars", "rated_at"]))),
        "null_feed": int(log.feed.isna().sum()),
    }
    got = {r["check"]: r["n"] for r in quality.rating_log_checks(spark, folder).collect()}
    assert got == want


def test_copies_are_counted_after_one_move_of_the_log(spark):
    # Made up: two whole rows alike, the same fact in another delivery, and an invalid rating twice.
    rows = [(1, 1, 4.0, 10, "a"), (1, 1, 4.0, 10, "a"), (1, 1, 4.0, 10, None), (1, 2, 4.0, 10, "a"),
            (2, 1, 9.0, 10, "a"), (2, 1, 9.0, 10, "a"), (3, None, 4.0, 10, "a")]
    log = spark.createDataFrame(rows, "user_id int, film_id int, stars double, rated_at int, feed string")
    counts = quality.copy_counts(log)
    assert tuple(counts.first()) == (2, 2)
    assert tuple(quality.copy_counts(log.limit(0)).first()) == (None, None)
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("keys=[user_id")


INT = re.compile(r"-?[0-9]+")
STARS = re.compile(r"[0-9]+(\.[0-9]+)?")


def _python_rating(line):
    text = line[:-1] if line.endswith("\r") else line
    parts = text.strip().split("::")
    if len(parts) != 4 or not all(INT.fullmatch(parts[i]) for i in (0, 1, 3)):
        return None
    if not STARS.fullmatch(parts[2]) or float(parts[2]) not in VALID:
        return None
    u, f, t = int(parts[0]), int(parts[1]), int(parts[3])
    if not all(-2 ** 63 <= v < 2 ** 63 for v in (u, f, t)):
        return None
    return u, f, float(parts[2]), t


def _python_dump_facts(folder):
    """Ratings and first catalogue line per film, read from the zips in plain Python."""
    listing = pd.read_parquet(f"{folder}/dataset_archives.parquet")
    ratings, items = [], {}
    for path, content in sorted(zip(listing.path, listing.content)):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        names = z.namelist()
        if "dump/ratings.dat" in names:
            for line in z.read("dump/ratings.dat").decode("utf-8", "replace").split("\n"):
                parsed = _python_rating(line)
                if parsed:
                    ratings.append(parsed)
        if "dump/movies.dat" in names:
            for line in z.read("dump/movies.dat").decode("utf-8", "replace").split("\n"):
                text = line[:-1] if line.endswith("\r") else line
                parts = text.split("::")
                if len(parts) == 3 and INT.fullmatch(parts[0]):
                    items.setdefault(int(parts[0]), (parts[1], parts[2] or None))
    return sorted(set(ratings)), items


def test_dump_job_matches_python_reading(spark):
    folder = data_dir("sf0.01")
    ratings, items = _python_dump_facts(folder)
    rdf = spark.createDataFrame(ratings, "user_id bigint, film_id bigint, stars double, "
                                         "rated_at bigint")
    cat = spark.createDataFrame([(k, t, g) for k, (t, g) in items.items()],
                                "film_id bigint, title string, genres string")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = RatingStore(spark, work, lambda: enrich(distinct_ratings(rdf), cat))
    want = {r["step"]: (r["rmse"], r["difference"]) for r in store.report().collect()}
    got = {r["step"]: (r["rmse"], r["difference"])
           for r in ingestion.archive_to_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], rel=1e-12)
    n_facts = ingestion.archive_store(spark, folder).facts().count()
    assert n_facts == len(ratings)
