"""Properties of splits, fits and histograms over the stored tables."""

import pytest
from pyspark.sql import functions as F

from starlog.operators.effects import fit_effects, predict
from starlog.operators.histogram import histogram
from starlog.operators.splits import sampled_flag
from starlog.plans import modelling
from starlog.plans.store import RatingStore
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return RatingStore.from_tables(spark, data_dir("odd"))


def test_split_is_disjoint_and_complete(spark, store):
    facts = store.facts()
    labelled = store.labelled()
    assert labelled.count() == facts.count()
    assert labelled.select("rating_id").distinct().count() == facts.count()
    assert set(r[0] for r in labelled.select("split").distinct().collect()) == \
        {"train", "validation", "holdout"}


def test_split_does_not_depend_on_partitioning(spark, store):
    facts = store.facts()
    a = facts.repartition(3).withColumn("s", sampled_flag(facts.repartition(3), 0.1, 1))
    b = facts.repartition(11, "user_id").withColumn(
        "s", sampled_flag(facts.repartition(11, "user_id"), 0.1, 1))
    sa = set(r[0] for r in a.where("s").select("rating_id").collect())
    sb = set(r[0] for r in b.where("s").select("rating_id").collect())
    assert sa == sb and sa


def test_sample_sizes_are_ceil_of_stratum_share(spark, store):
    facts = store.facts()
    flagged = facts.withColumn("s", sampled_flag(facts, 0.1, 1))
    total = flagged.count()
    sampled = flagged.where("s").count()
    # At most one extra row per stratum (four strata) from rounding up.
    assert total * 0.1 <= sampled <= total * 0.1 + 4


def test_test_users_and_films_occur_in_training(spark, store):
    labelled = store.labelled()
    for held, train in (("holdout", ["train", "validation"]), ("validation", ["train"])):
        rows = labelled.where(F.col("split") == held)
        fit = labelled.where(F.col("split").isin(*train))
        for key in ("user_id", "film_id"):
            assert rows.join(fit.select(key).distinct(), key, "left_anti").count() == 0


def test_penalty_zero_equals_unregularised_and_sign_is_ignored(spark):
    folder = data_dir("sf0.001")
    zero = {(r["effect"], r["key"]): r["value"]
            for r in modelling.regularized_effects(spark, folder, 0.0).collect()}
    plain = {("item", str(r["film_id"])): r["effect"]
             for r in modelling.item_effect(spark, folder).collect()}
    for k, v in plain.items():
        assert zero[k] == pytest.approx(v, rel=1e-12)
    pos = {(r["effect"], r["key"]): r["value"]
           for r in modelling.regularized_effects(spark, folder, 3.0).collect()}
    neg = {(r["effect"], r["key"]): r["value"]
           for r in modelling.regularized_effects(spark, folder, -3.0).collect()}
    assert pos.keys() == neg.keys()
    for k in pos:
        assert pos[k] == pytest.approx(neg[k], rel=1e-12, abs=1e-15)


def test_each_sweep_slot_equals_a_single_fit(spark, store):
    train = store.split_rows("train")
    mu = store.train_mean
    many = fit_effects(train, mu, [0.0, 2.5, 4.0])
    one = fit_effects(train, mu, [2.5])
    for t_many, t_one, (_, key) in zip(many.tables, one.tables, many.keys):
        a = {r[key]: r["b"][1] for r in t_many.collect()}
        b = {r[key]: r["b"][0] for r in t_one.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert a[k] == pytest.approx(b[k], rel=1e-12, abs=1e-15)


def test_training_error_never_rises_as_effects_are_added(spark, store):
    train = store.split_rows("train")
    model = fit_effects(train, store.train_mean, [0.0])
    from starlog.operators.effects import attach_effects, prediction
    scored = attach_effects(train, model)
    errs = scored.agg(*[F.avg(F.pow(prediction(model, 0, k) - F.col("stars"), 2)).alias(f"e{k}")
                        for k in range(6)]).first()
    vals = [errs[f"e{k}"] for k in range(6)]
    for a, b in zip(vals, vals[1:]):
        assert b <= a + 1e-12


def test_histogram_counts_sum_to_values(spark, store):
    facts = store.facts()
    for bins, width in ((None, 0.1), (25, None)):
        h = histogram(facts, "stars", bins=bins, width=width)
        assert h.agg(F.sum("n")).first()[0] == facts.count()


def test_predictions_are_not_clipped(spark):
    rows = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 5.0), ("c", 2, 0.5)],
                                 "rating_id string, film_id bigint, stars double")
    model = fit_effects(rows, 0.0, [0.0], keys=(("item", "film_id"),))
    pred = predict(rows, model).agg(F.max("pred")).first()[0]
    assert pred == 5.0
    model = fit_effects(rows, 4.0, [0.0], keys=(("item", "film_id"),))
    shifted = predict(rows.withColumn("film_id", F.lit(1)), model)
    assert shifted.agg(F.max("pred")).first()[0] == 5.0


def test_plans_have_no_python_and_no_single_partition_exchange(spark):
    folder = data_dir("sf0.001")
    for job in (modelling.three_way_split, modelling.predict_ratings, modelling.item_effect):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan
