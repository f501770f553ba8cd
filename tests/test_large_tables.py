"""Plans that keep rows narrow and out of sorts when tables are too large to send to all tasks."""

import pytest

from starlog.operators.effects import EFFECT_KEYS, attach_effects, fit_effects
from starlog.plans import exploration
from starlog.plans.store import RatingStore
from tests.helpers import data_dir


@pytest.fixture
def nothing_is_small(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_effects_of_films_and_users_are_looked_up_without_a_sort(spark, nothing_is_small):
    rows = spark.range(100).selectExpr(
        "id % 7 AS film_id", "id % 11 AS user_id", "id % 5 / 2 + 1 AS stars")
    model = fit_effects(rows, 2.0, [0.0], keys=EFFECT_KEYS[:2])
    plan = attach_effects(rows, model)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_text_key_is_made_after_the_joins(spark, nothing_is_small):
    found = RatingStore.from_tables(spark, data_dir("sf0.001")).nested_predictions()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS rating_id") == 1 and plan.index("AS rating_id") < plan.index("Join")


def test_genre_profiles_read_the_facts_once(spark):
    found = exploration.user_genre_profile(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Join" not in plan
