"""Hand-checkable cases: titles, weeks, line parsing, a five-row model, ties, bins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlog.functions.titles import with_title_parts
from starlog.functions.weeks import nearest_week
from starlog.operators.effects import fit_effects, predict
from starlog.operators.evaluation import regression_metrics, strict_rmse
from starlog.operators.histogram import histogram
from starlog.operators.ranking import rank_by_count, top_by_count, with_positions
from starlog.operators.splits import (QUANTILES, covered_flag, interpolated_quantiles,
                                      strata_breaks)
from starlog.sources.text_lines import parse_catalogue_lines, parse_item_lines, parse_rating_lines

TITLES = [
    ("Alpha (1995)", "Alpha", 1995),
    ("\t  Beta (Le Beta) (2001) \t", "Beta (Le Beta)", 2001),
    ("Gamma (1990-1994)", "Gamma", 1990),
    ("Delta (2007-)", "Delta", 2007),
    ("Epsilon", "Epsilon", None),
    ("Zeta ()", "Zeta", None),
    ("Eta(1999)", "Eta(1999)", None),
    ("Theta (1990 1991)", "Theta", None),
    (" Iota (1980) ", "Iota", 1980),
    (None, None, None),
]


def test_title_parts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TITLES)],
                               "id int, title string")
    got = {r["id"]: (r["title"], r["title_clean"], r["year"])
           for r in with_title_parts(df).collect()}
    for i, (title, clean, year) in enumerate(TITLES):
        assert got[i] == (title, clean, year)


def test_title_parts_are_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    once = with_title_parts(df)
    twice = with_title_parts(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


WEEKS = [
    (946771200, dt.date(2000, 1, 2)),
    (947073599, dt.date(2000, 1, 2)),
    (947073600, dt.date(2000, 1, 9)),
    (947375999, dt.date(2000, 1, 9)),
    (0, dt.date(1970, 1, 4)),
    (-43201, dt.date(1969, 12, 28)),
    (2147483648, dt.date(2038, 1, 17)),
]


def test_nearest_week(spark):
    df = spark.createDataFrame([(t,) for t, _ in WEEKS], "ts bigint")
    got = dict(df.select("ts", nearest_week(F.col("ts")).alias("w")).collect())
    assert got == dict(WEEKS)


def test_nearest_week_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in WEEKS], "ts bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = dict(df.select("ts", nearest_week(F.col("ts")).alias("w")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dict(WEEKS)


# Export lines made up for the test, including deliberately malformed ones.
RATING_LINES = [
    ("1::2::4::946771200", (1, 2, 4.0, 946771200)),
    ("1::2::4.0::946771200\r", (1, 2, 4.0, 946771200)),
    ("  1::2::3.5::946771200  ", (1, 2, 3.5, 946771200)),
    ("", "empty line"),
    ("1::2::4", "not four fields"),
    ("1::2::4::5::x", "not four fields"),
    ("1:2:4:946771200", "not four fields"),
    ("1::2::4,0::946771200", "bad stars"),
    ("1::2::NA::946771200", "bad stars"),
    ("1::2::3.7::946771200", "bad stars"),
    ("1::2::6::946771200", "bad stars"),
    ("1::2.5::4::946771200", "bad film_id"),
    ("99999999999999999999::2::4::946771200", "bad user_id"),
    ("1::2::4::94677120094677120094677", "bad rated_at"),
]


def test_rating_line_parsing(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(RATING_LINES)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    for i, (_, want) in enumerate(RATING_LINES):
        r = got[i + 1]
        if isinstance(want, tuple):
            assert r["reason"] is None
            assert (r["user_id"], r["film_id"], r["stars"], r["rated_at"]) == want
        else:
            assert r["reason"] == want


def test_catalogue_dump_lines_keep_title_as_written(spark):
    # Catalogue lines made up for the test; some are deliberately malformed.
    lines = ['1::"Quoted" Start: Part 2 (1999)::A|B', "2::Café, Le (2001)::C", "3::short",
             "4::\tPadded (1990) ::", "x5::Bad id (2000)::D", "6::Ok (2000)::E\r"]
    df = spark.createDataFrame([("d", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_item_lines(df).collect()}
    assert (got[1]["film_id"], got[1]["title"], got[1]["genres"]) == \
        (1, '"Quoted" Start: Part 2 (1999)', "A|B")
    assert got[2]["title"] == "Café, Le (2001)" and got[2]["reason"] is None
    assert got[3]["reason"] is not None
    assert got[4]["title"] == "\tPadded (1990) " and got[4]["genres"] is None
    assert got[5]["reason"] == "bad film_id"
    assert got[6]["genres"] == "E"


def test_catalogue_correction_lines(spark):
    # Correction lines made up for the test; some are deliberately malformed.
    lines = ["﻿7::Seven (1999)", "# comment", "", "8::Eight (2000)::", "9::Nine::A::x",
             "10x::Ten::B", "11::Eleven (2001)::C|D\r"]
    df = spark.createDataFrame([("c", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_catalogue_lines(df).collect()}
    assert (got[1]["film_id"], got[1]["title"], got[1]["genres"], got[1]["reason"]) == \
        (7, "Seven (1999)", None, None)
    assert got[2]["reason"] == "skipped" and got[3]["reason"] == "skipped"
    assert got[4]["genres"] is None and got[4]["reason"] is None
    assert got[5]["reason"] is not None and got[6]["reason"] == "bad film_id"
    assert got[7]["genres"] == "C|D"


TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 1.0)]
TEST = [(1, 30, 3.0), (3, 10, 4.0)]
KEYS = (("item", "film_id"), ("user", "user_id"))


def _rows(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", u, f, s) for i, (u, f, s) in enumerate(rows)],
        "rating_id string, user_id bigint, film_id bigint, stars double")


@pytest.mark.parametrize("lam,items,users,preds,rmse", [
    (0.0, {10: 3 / 2, 20: -1, 30: -1}, {1: 3 / 4, 2: -1 / 4, 3: -1}, [11 / 4, 7 / 2], 0.395285),
    (2.0, {10: 3 / 4, 20: -1 / 2, 30: -1 / 3}, {1: 7 / 16, 2: -5 / 48, 3: -1 / 2},
     [149 / 48, 13 / 4], 0.535421),
    (-2.0, {10: 3 / 4, 20: -1 / 2, 30: -1 / 3}, {1: 7 / 16, 2: -5 / 48, 3: -1 / 2},
     [149 / 48, 13 / 4], 0.535421),
])
def test_five_row_model(spark, lam, items, users, preds, rmse):
    model = fit_effects(_rows(spark, TRAIN), 3.0, [lam], keys=KEYS)
    got_items = {r["film_id"]: r["b"][0] for r in model.tables[0].collect()}
    got_users = {r["user_id"]: r["b"][0] for r in model.tables[1].collect()}
    assert got_items == pytest.approx(items) and got_users == pytest.approx(users)
    scored = predict(_rows(spark, TEST), model)
    got = [r["pred"] for r in scored.orderBy("rating_id").collect()]
    assert got == pytest.approx(preds)
    strict = scored.agg(strict_rmse(F.col("pred"), F.col("stars"))).first()[0]
    assert strict == pytest.approx(rmse, abs=1e-6)


def test_unseen_user_makes_prediction_missing(spark):
    model = fit_effects(_rows(spark, TRAIN), 3.0, [0.0], keys=KEYS)
    scored = predict(_rows(spark, TEST + [(4, 10, 5.0)]), model)
    assert scored.where(F.col("user_id") == 4).first()["pred"] is None
    assert scored.agg(strict_rmse(F.col("pred"), F.col("stars"))).first()[0] is None
    m = regression_metrics(scored).first()
    assert m["rmse"] == pytest.approx(0.395285, abs=1e-6)
    assert (m["n_scored"], m["n_unscored"]) == (2, 1)


def test_null_keys_form_their_own_group(spark):
    rows = spark.createDataFrame([("a", 1.0), (None, 3.0), (None, 5.0), ("a", 2.0)],
                                 "genres string, stars double")
    model = fit_effects(rows, 2.0, [0.0], keys=(("genres", "genres"),))
    got = {r["genres"]: (r["n"], r["b"][0]) for r in model.tables[0].collect()}
    assert got == {"a": (2, -0.5), None: (2, 2.0)}
    scored = predict(spark.createDataFrame([(None, 0.0)], "genres string, stars double"), model)
    assert scored.first()["pred"] == pytest.approx(4.0)


def test_coverage_repair_is_one_pass(spark):
    rows = [(u, f, s, False) for u, f, s in TRAIN] + \
        [(1, 30, 3.0, True), (4, 10, 5.0, True), (4, 20, 2.0, True), (2, 40, 1.0, True)]
    df = spark.createDataFrame([(f"r{i}", *r, None) for i, r in enumerate(rows)],
                               "rating_id string, user_id bigint, film_id bigint, stars double, "
                               "sampled boolean, year int")
    out = covered_flag(df)
    test_side = [(r["user_id"], r["film_id"]) for r in out.where("covered").collect()]
    assert test_side == [(1, 30)]
    assert out.where(~F.col("covered")).count() == 8


def test_coverage_looks_for_the_few_keys_without_unsampled_rows(spark):
    df = spark.createDataFrame([(1, 10, False), (1, 20, True), (2, 10, True), (None, 10, True), (3, 10, False)],
                               "user_id bigint, film_id bigint, sampled boolean")
    written = {}

    def keep(name, part):
        written[name] = [r[0] for r in part.collect()]
        return part

    out = covered_flag(df.unionByName(df.where("user_id = 3").withColumn("sampled", F.lit(True))),
                       materialize=keep)
    assert written == {"unseen-user_id": [2], "unseen-film_id": [20]}
    assert [(r["user_id"], r["film_id"]) for r in out.where("covered").collect()] == [(3, 10)]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("A", 3), ("B", 2), ("C", 2), ("D", 1)], "g string, n bigint")
    got = {r["g"]: r["rank"] for r in top_by_count(df, 2).collect()}
    assert got == {"A": 1, "B": 2, "C": 2}
    ranks = {r["g"]: r["rank"] for r in rank_by_count(df).collect()}
    assert ranks == {"A": 1, "B": 2, "C": 2, "D": 4}


def test_rank_by_count_matches_window_rank(spark):
    rows = [(i, (i * 7919) % 97 + (1000 if i % 50 == 0 else 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, n bigint")
    got = {r["id"]: r["rank"] for r in rank_by_count(df).collect()}
    values = [n for _, n in rows]
    for i, n in rows:
        assert got[i] == 1 + sum(1 for v in values if v > n)


def test_positions_are_unique_and_ordered(spark):
    rows = [(f"g{i % 13}" if i % 17 else None, float(i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, m double").distinct()
    got = with_positions(df, [F.asc("m"), F.asc_nulls_last("g")], partitions=4).collect()
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(got) + 1))
    keys = [(r["m"], r["g"] is None, r["g"] or "") for r in ordered]
    assert keys == sorted(keys)


def test_best_lambda_tie_goes_to_smaller(spark):
    curve = spark.createDataFrame([(2.0, 0.9), (2.1, 0.8), (2.2, 0.8)], "lam double, rmse double")
    best = curve.where(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1).first()
    assert best["lam"] == 2.1


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (None,)], "x double")
    got = [(r["bin"], r["left"], r["right"], r["n"]) for r in
           histogram(df, "x", bins=3).orderBy("bin").collect()]
    assert got == [(0, -1.0, 1.0, 2), (1, 1.0, 3.0, 0), (2, 3.0, 5.0, 1)]


def test_histogram_of_one_value(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    got = histogram(df, "x", bins=30).collect()
    assert sum(r["n"] for r in got) == 2


def test_strata_breaks_for_many_values_match_linear_quantiles(spark):
    import numpy as np
    # Made-up outcomes: many distinct values, one value on a third of the rows, NULLs.
    values = [round((i * 7919) % 1000 / 7.0, 3) for i in range(600)] + [42.0] * 300
    rows = [(f"r{i:04d}", v) for i, v in enumerate(values)] + [("n1", None), ("n2", None)]
    df = spark.createDataFrame(rows, "rating_id string, stars double").repartition(3)
    got = strata_breaks(df, "stars", "rating_id")
    want = sorted(set(float(q) for q in np.quantile(np.array(values), QUANTILES)))
    assert got == pytest.approx(want, abs=1e-9)
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    assert got == pytest.approx(sorted(set(interpolated_quantiles(list(counts.items())))),
                                abs=1e-9)
    assert strata_breaks(df.where(F.lit(False)), "stars", "rating_id") == []


def test_line_breaks_inside_fields(spark):
    """Text made up for the test: a carriage return in an id, a title over two lines."""
    from starlog.functions.ratings import parse_rating_line
    from starlog.functions.titles import with_title_parts
    line = spark.createDataFrame([("1\r::2::4::5",)], "line string")
    assert line.select(parse_rating_line(F.col("line"))["reason"]).first()[0] == "bad user_id"
    title = with_title_parts(spark.createDataFrame([("Two\nLines (1999)",)], "title string"))
    assert title.select("title_clean", "year").first() == ("Two\nLines", 1999)
