"""Ranking, gap search and similarity against plain loops."""

import math
import random

import pytest
from starlog.operators.ranking import first_free_ranks, with_tied_positions
from starlog.storage import stage


@pytest.mark.parametrize("block", [2, 5, 1000])
def test_near_ties_go_by_key(spark, block):
    r = random.Random(block)
    rows = [(i, r.choice([1.0, 2.0, 3.5]) + r.choice([0, 4e-10, 8e-10, 1e-3])) for i in range(60)]
    ordered, groups = sorted(rows, key=lambda x: (-x[1], x[0])), []
    for row in ordered:
        if groups and groups[-1][-1][1] - row[1] < 1e-9:
            groups[-1].append(row)
        else:
            groups.append([row])
    expected = [i for group in groups for i, _ in sorted(group)]
    found = with_tied_positions(spark.createDataFrame(rows, "id int, value double"), "value", "id",
                                1e-9, block=block).collect()
    assert [r["id"] for r in sorted(found, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in found) == list(range(1, 61))


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_free_ranks_equal_a_plain_search(spark, block):
    r = random.Random(block)
    taken = {1: {1}, 2: set(range(1, 200)), 3: {2, 3, 5, 8, 100}, 4: {50},
             **{u: set(r.sample(range(1, 60), r.randint(1, 50))) for u in range(5, 30)}}
    rows = [(u, x) for u, ranks in taken.items() for x in ranks] + [(1, 1), (3, 5)]
    found = first_free_ranks(spark.createDataFrame(rows, "user int, rank bigint"), "user", "rank", 4,
                             block=block)
    free = {r["user"]: [j + shift for j, shift in enumerate(r["shifts"], 1)] for r in found.collect()}
    for user, ranks in taken.items():
        assert free.get(user, [1, 2, 3, 4]) == [x for x in range(1, 300) if x not in ranks][:4]
