"""Saved models restore exactly, and a partly written model is refused."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starlog.operators.effects import fit_effects, predict
from starlog.plans import ingestion, modelling
from starlog.sources.model_files import IncompleteModelError, load_model, save_model
from starlog.storage import write_attempt
from tests.helpers import data_dir


def test_roundtrip_equals_live_predictions(spark):
    folder = data_dir("sf0.001")
    live = {r["rating_id"]: r["pred"] for r in modelling.holdout_predictions(spark, folder).collect()}
    once = {r["rating_id"]: r["pred"] for r in modelling.model_roundtrip(spark, folder).collect()}
    twice = {r["rating_id"]: r["pred"] for r in modelling.model_roundtrip(spark, folder).collect()}
    assert once == live == twice


def test_partial_model_is_refused(spark):
    rows = spark.createDataFrame([("a", 1, 4.0), ("b", 2, 3.0)],
                                 "rating_id string, film_id bigint, stars double")
    model = fit_effects(rows, 3.5, [0.0], keys=(("item", "film_id"),))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    write_attempt(model.tables[0], f"{folder}/effects/item")   # effects, but no metadata
    with pytest.raises(IncompleteModelError):
        load_model(spark, folder)
    save_model(model, folder)
    restored, _ = load_model(spark.newSession(), folder)
    got = {r["rating_id"]: r["pred"] for r in predict(rows, restored).collect()}
    assert got == {"a": 4.0, "b": 3.0}


def test_catalogue_merge_is_idempotent(spark, work_dir):
    films = spark.createDataFrame([(1, "One (1990)", "A"), (2, "Two (1991)", None)],
                                  "film_id bigint, title string, genres string")
    lines = spark.createDataFrame(
        [("f1", 1, "2::Two fixed (1991)::B"), ("f1", 2, "3::Three (2001)::"),
         ("f2", 1, "2::Two again (1991)::C|D"), ("f2", 2, "bad::x")],
        "file_name string, line_no bigint, line string")

    def merged(name, catalogue):
        table = ingestion.catalogue_table(spark, f"{work_dir}/merge-{name}")
        for _ in range(2):
            ingestion.apply_corrections(table, catalogue, lines)
        return table.read().select("film_id", "title", "genres")

    once = merged("once", films)
    twice = merged("twice", once)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, "One (1990)", "A"), (2, "Two again (1991)", "C|D"),
                    (3, "Three (2001)", None)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_export_lines_split_into_accepted_and_rejected(spark):
    folder = data_dir("odd")
    total = spark.read.parquet(f"{folder}/rating_lines.parquet").count()
    ok = ingestion.load_rating_lines(spark, folder).count()
    bad = ingestion.rating_line_rejects(spark, folder)
    assert ok + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
