"""Zip dump staging against a plain Python reading of the same archives."""

import datetime as dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from starlog.plans import ingestion
from starlog.sources import archives
from starlog.sources.archives import extract_members
from starlog.storage import committed_attempts

# Dump contents made up for the test, with a deliberately bad line and a truncated zip.
RATINGS = "1::10::4::946771200\n2::10::3.5::946771300\r\nbad line\n\n3::20::NA::946771400\n"
MOVIES = "10::Ten (1999)::A|B\n20:: Twenty, The (2001) ::\n30::short\n"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _listing(spark, archives):
    when = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(p, when, len(c), bytearray(c)) for p, c in archives],
        "path string, modified_at timestamp, length bigint, content binary")


GOOD = _zip({"dump/README.txt": "x", "dump/ratings.dat": RATINGS, "dump/movies.dat": MOVIES})
NO_RATINGS = _zip({"dump/README.txt": "x", "dump/movies.dat": "40::Forty (1980)::C\n"})
TRUNCATED = GOOD[: len(GOOD) // 2]


def brute_force(archives):
    """Per archive: status per member and all lines, read with zipfile directly."""
    out = {}
    for path, content in archives:
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            out[path] = {"ratings": ("unreadable", []), "items": ("unreadable", [])}
            continue
        res = {}
        for short, member in (("ratings", "dump/ratings.dat"), ("items", "dump/movies.dat")):
            if member not in z.namelist():
                res[short] = ("missing", [])
                continue
            text = z.read(member).decode("utf-8")
            lines = text.split("\n")
            if lines[-1] == "":
                lines.pop()
            res[short] = ("ok", lines)
        out[path] = res
    return out


def test_extract_matches_zipfile(spark):
    archives = [("a.zip", GOOD), ("b.zip", NO_RATINGS), ("c.zip", TRUNCATED)]
    rows = extract_members(_listing(spark, archives)).collect()
    want = brute_force(archives)
    for path, members in want.items():
        for short, (status, lines) in members.items():
            got_status = [r["status"] for r in rows if r["path"] == path and
                          r["member"] == short and r["line_no"] is None]
            assert got_status == [status]
            got = sorted((r["line_no"], r["line"]) for r in rows if r["path"] == path and
                         r["member"] == short and r["line_no"] is not None)
            assert got == list(enumerate(lines, start=1))


def test_staging_is_once_per_archive(spark):
    stage_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    first = [("a.zip", GOOD), ("c.zip", TRUNCATED)]
    ingestion.stage_archives(spark, _listing(spark, first), stage_dir)
    assert len(committed_attempts(spark, stage_dir)) == 1
    ingestion.stage_archives(spark, _listing(spark, first), stage_dir)
    assert len(committed_attempts(spark, stage_dir)) == 1
    ingestion.stage_archives(spark, _listing(spark, first + [("b.zip", NO_RATINGS)]), stage_dir)
    assert len(committed_attempts(spark, stage_dir)) == 2
    staged = ingestion.read_staged_batches(spark, stage_dir)
    assert staged.where("line_no IS NULL").count() == 6
    ok = staged.where((F.col("member") == "ratings") & (F.col("outcome") == "accepted"))
    assert sorted((r["user_id"], r["film_id"], r["stars"]) for r in ok.collect()) == \
        [(1, 10, 4.0), (2, 10, 3.5)]
    items = staged.where((F.col("member") == "items") & (F.col("outcome") == "accepted"))
    got = {r["film_id"]: (r["title"], r["genres"]) for r in items.collect()}
    assert got == {10: ("Ten (1999)", "A|B"), 20: (" Twenty, The (2001) ", None),
                   40: ("Forty (1980)", "C")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_dumps_match_zipfile(spark, scale):
    from tests.helpers import data_dir
    import pandas as pd
    folder = data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/dataset_archives.parquet")
    want = brute_force(list(zip(pdf["path"], pdf["content"])))
    got = ingestion.archive_items(spark, folder).collect()
    n_item_lines = sum(len(m["items"][1]) for m in want.values())
    assert 0 < len(got) <= n_item_lines
    ratings = ingestion.archive_ratings(spark, folder)
    rejects = ingestion.archive_rejects(spark, folder).where(F.col("member") == "ratings")
    n_rating_lines = sum(len(m["ratings"][1]) for m in want.values())
    assert ratings.count() + rejects.count() == n_rating_lines


def test_archives_no_longer_listed_take_no_part(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{folder}/dataset_archives.parquet"
    _listing(spark, [("a.zip", GOOD), ("b.zip", GOOD)]).write.parquet(table)
    paths = {r["path"] for r in ingestion.archive_ratings(spark, folder).collect()}
    assert paths == {"a.zip", "b.zip"}
    _listing(spark, [("a.zip", GOOD)]).write.mode("overwrite").parquet(table)
    for job in (ingestion.archive_ratings, ingestion.archive_items, ingestion.archive_status,
                ingestion.archive_rejects):
        assert {r["path"] for r in job(spark, folder).collect()} == {"a.zip"}


def test_a_member_damaged_near_its_end_adds_no_lines(spark, monkeypatch):
    # Made up for this test: the last bytes of a stored member are overwritten.
    monkeypatch.setattr(archives, "BLOCK", 100)
    text = "".join(f"{i}::10::4::978300760\n" for i in range(500)) + "é without a line break"
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_STORED) as z:
        z.writestr("dump/ratings.dat", text)
    damaged = whole.getvalue().replace(b"499::10", b"999::10")
    assert archives.member_status(whole.getvalue(), "dump/ratings.dat") == "ok"
    assert archives.member_status(damaged, "dump/ratings.dat") == "unreadable"
    lines = list(archives.member_lines(whole.getvalue(), "dump/ratings.dat"))
    assert sum(lines, []) == text.split("\n") and len(lines) > 50
    rows = extract_members(_listing(spark, [("d.zip", damaged)])).collect()
    assert sorted((r["member"], r["status"]) for r in rows) == [("items", "missing"), ("ratings", "unreadable")]


def test_archives_are_unzipped_once_for_both_members(spark):
    parsed = ingestion.parse_member_lines(extract_members(_listing(spark, [("a.zip", GOOD)])))
    assert parsed._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
