"""Keyed tables, the maintained catalogue and the consolidated facts: any order, repeats, stops."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from starlog import keyed_table, storage
from starlog.keyed_table import KeyedTable
from starlog.plans import ingestion
from starlog.plans.facts import rating_facts
from starlog.sources.tables import SCHEMAS, read_table
from tests.helpers import data_dir


def test_a_keyed_table_keeps_the_newest_row_of_each_key(spark, work_dir):
    table = KeyedTable(spark, f"{work_dir}/keyed-{uuid.uuid4().hex}", "k int, v int, n int", ["k"], ["n"])
    assert table.read().count() == 0
    r, expected = random.Random(1), {}
    for n in range(7):
        changed = {r.randint(0, 30): r.choice([None, 1, 2]) for _ in range(2 if n % 3 else 25)}
        expected |= changed
        rows = [(k, v, n) for k, v in changed.items()]
        for repeat in (rows, [(99, 9, n)]):  # a change set written again has no effect
            table.change(spark.createDataFrame(repeat, table.schema).coalesce(1), n)
        if n != 4:
            table.compact()
        assert {row["k"]: row["v"] for row in table.read().collect()} == expected
    last, base, changes = table._parts()
    assert base and last >= 3 and len(changes) <= 3  # older change sets are no longer read


CORRECTIONS = [  # made up for this test, with lines that cannot be applied
    ("b.txt", 1, "1::One b::Drama"), ("b.txt", 2, "2::Two b"), ("b.txt", 3, "1::One b again::"),
    ("a.txt", 9, "1::One a::Comedy"), ("a.txt", 10, "7::Seven a::Crime"), ("c.txt", 1, "x::bad"),
    ("d.txt", 1, "# nothing"), ("c.txt", 2, "2::Two c::War")]


@pytest.mark.parametrize("runs", [["abcd"], ["b", "a", "dc"], ["c", "c", "abcd", "a"], ["d", "cb", "a"]])
@pytest.mark.parametrize("stop", [False, True])
def test_corrections_arrive_in_any_order(spark, work_dir, monkeypatch, runs, stop):
    films = spark.createDataFrame([(1, "One", None), (2, "Two", "War"), (3, "Three", None)],
                                  "film_id bigint, title string, genres string")
    table = ingestion.catalogue_table(spark, f"{work_dir}/catalogue-{uuid.uuid4().hex}")
    for names in runs:
        lines = spark.createDataFrame([c for c in CORRECTIONS if c[0][0] in names], SCHEMAS["film_lines"])
        if stop:  # the run dies before it notes its files as applied
            with monkeypatch.context() as m, pytest.raises(InterruptedError):
                def broken(df, folder, partition_by=()):
                    if folder.endswith("/applied"):
                        raise InterruptedError
                    return keyed_table.write_attempt(df, folder, partition_by)
                m.setattr(ingestion, "write_attempt", broken)
                ingestion.apply_corrections(table, films, lines)
                raise InterruptedError  # nothing was new in this run
        ingestion.apply_corrections(table, films, lines)
    assert sorted(map(tuple, table.read().collect())) == [
        (1, "One b again", None, "b.txt", 3), (2, "Two c", "War", "c.txt", 2), (3, "Three", None, None, None),
        (7, "Seven a", "Crime", "a.txt", 10)]


def test_rejected_corrections(spark, work_dir):
    folder = f"{work_dir}/rejected-{uuid.uuid4().hex}"
    spark.createDataFrame(CORRECTIONS, SCHEMAS["film_lines"]).write.parquet(f"{folder}/film_lines.parquet")
    assert [tuple(r) for r in ingestion.catalogue_fix_rejects(spark, folder).collect()] == [
        ("c.txt", 1, "x::bad", "bad film_id")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consolidated_facts(spark, work_dir, scale):
    folder, key = data_dir(scale), ["user_id", "film_id", "stars", "rated_at"]

    def held(df):
        return {tuple(r) for r in df.select(*key).collect()}

    log, export, archive = (held(df) for df in (
        rating_facts(spark, folder), ingestion.load_rating_lines(spark, folder),
        ingestion.archive_ratings(spark, folder)))
    films = {r["film_id"]: (r["title"], r["genres"])
             for r in ingestion.merge_catalogue_fixes(spark, folder).collect()}
    rows = ingestion.consolidated_facts(spark, folder).collect()
    assert {tuple(r[c] for c in key) for r in rows} == log | export | archive
    assert len({r["rating_id"] for r in rows}) == len(rows)
    for r in rows:
        fact = tuple(r[c] for c in key)
        assert (r["in_log"], r["in_export"], r["in_archive"]) == (fact in log, fact in export, fact in archive)
        assert (r["title"], r["genres"]) == films.get(r["film_id"], (None, None))
    # The same deliveries in another order, some of them twice.
    again = f"{work_dir}/again-{uuid.uuid4().hex}"
    for name in SCHEMAS:
        table = read_table(spark, folder, name)
        if name in ("film_ratings", "rating_lines"):
            table = table.union(table.where("rand(3) < 0.3"))
        table.orderBy(F.rand(5)).write.parquet(f"{again}/{name}.parquet")
    assert {tuple(r) for r in ingestion.consolidated_facts(spark, again).collect()} == {tuple(r) for r in rows}


def test_inputs_are_identified_by_their_files(spark, work_dir, monkeypatch):
    folder = f"{work_dir}/files-{uuid.uuid4().hex}"
    for limit in (100, 2):
        monkeypatch.setattr(storage, "DRIVER_FILES", limit)
        spark.range(40).repartition(5).write.mode("overwrite").parquet(folder)
        first = storage.fingerprint(spark, [folder, f"{folder}/none"])
        assert first == storage.fingerprint(spark, [folder, f"{folder}/none"])
        spark.range(1).write.mode("append").parquet(folder)
        assert first != storage.fingerprint(spark, [folder, f"{folder}/none"])
