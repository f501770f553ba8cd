"""Many training sets in one fit against a separate fit in plain loops for each of them."""

import hashlib
import math
from collections import defaultdict

import pytest
from starlog.operators.effects import EFFECT_KEYS, fit_training_sets
from starlog.plans import modelling
from starlog.plans.store import RatingStore
from starlog.sources.facts import build_facts
from tests.helpers import data_dir

KEYS = ("film_id", "user_id", "genres", "year", "review_week")


def plain_effects(rows, mu, lam):
    """The five effects, one dictionary for each key, fitted one after the other."""
    rest, tables = [r["stars"] - mu for r in rows], []
    for key in KEYS:
        sums = defaultdict(lambda: [0.0, 0])
        for r, x in zip(rows, rest):
            sums[r[key]][0] += x
            sums[r[key]][1] += 1
        tables.append({k: total / (n + lam) for k, (total, n) in sums.items()})
        rest = [x - tables[-1][r[key]] for r, x in zip(rows, rest)]
    return tables


def rmse(errors):
    return math.sqrt(sum(e * e for e in errors) / len(errors)) if errors else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_rows_are_joined_to_the_user_effects_once(spark, folder):
    facts = RatingStore.from_tables(spark, folder).facts()
    plans = {}

    def keep(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return df.sparkSession.createDataFrame(df.collect(), df.schema)

    fit_training_sets(facts, [("true", 3.5)], [0.0], materialize=keep)
    reads_facts = [name for name, plan in plans.items() if "Relation" in plan]
    assert reads_facts == ["item", "user", "cells"]


def test_one_effect_is_fitted_alone(spark):
    store = RatingStore.from_tables(spark, data_dir("sf0.001"))
    store.dir += "-one-effect"
    model, _ = store.unregularised(upto=1)
    assert [name for name, _ in model.keys] == ["item"]


def test_effects_asked_for_one_after_the_other_share_their_tables(spark):
    store = RatingStore.from_tables(spark, data_dir("sf0.001"))
    store.dir += "-one-by-one"
    for upto in (3, 4, 5):
        model, slot = store.unregularised(upto=upto)
        assert len(model.tables) == upto
    whole = fit_training_sets(store.split_rows("train"), [("true", store.train_mean)], [0.0])
    for (_, key), found, expected in zip(EFFECT_KEYS, model.tables, whole):
        expected = {r[key]: r["b"][0] for r in expected.collect()}
        assert {r[key]: r["b"][slot] for r in found.collect()} == pytest.approx(expected, abs=1e-9)


def test_many_penalties_do_not_widen_moved_rows(spark):
    """Rows are moved to their users with a count and a sum, however many penalties there are."""
    facts = RatingStore.from_tables(spark, data_dir("sf0.001")).facts()
    moved = []

    def keep(name, df):
        if name in ("user", "cells"):
            plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
            moved.extend(line for line in plan if "RepartitionByExpression" in line)
        return df.sparkSession.createDataFrame(df.collect(), df.schema)

    fit_training_sets(facts, [("true", 3.5)], [float(i) for i in range(30)], materialize=keep)
    assert len(moved) >= 2


def test_final_model_keeps_its_metadata(spark):
    folder = data_dir("sf0.001")
    modelling.final_model(spark, folder).count()
    store = RatingStore.from_tables(spark, folder)
    [row] = store.stage(f"final-model-{modelling.param_tag(modelling.DEFAULT_GRID)}", lambda: None).collect()
    assert (row["mu"], row["lam"]) == (store.train_mean, store.chosen_lambda())
    assert tuple(row["keys"]) == KEYS


def test_pairs_of_keys_are_counted_without_moving_rows(spark):
    rows = spark.range(500).selectExpr(
        "id % 7 AS film_id", "id % 11 AS user_id", "'Drama' AS genres", "2000 AS year",
        "DATE'2001-01-07' AS review_week", "1D + id % 5 AS stars")
    plans = {}

    def keep(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return df.sparkSession.createDataFrame(df.collect(), df.schema)

    fit_training_sets(rows, [("true", 3.0)], [1.0], materialize=keep)
    pairs = plans["cells"][plans["cells"].rindex("Aggregate"):]
    assert "Join" in plans["cells"] and "Join" not in pairs


def test_ratings_are_moved_once_to_their_films(spark):
    log = spark.range(100).selectExpr("id % 9 AS user_id", "id % 7 AS film_id", "4D AS stars", "id % 3 AS rated_at")
    films = spark.range(7).selectExpr("id AS film_id", "'Film (2000)' AS title", "'Drama' AS genres")
    facts = build_facts(log, films.hint("merge"))
    assert facts.count() == log.distinct().count()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2
