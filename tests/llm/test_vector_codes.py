"""Vector codes against a full search and plain loops."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlog.llm import vector_codes


def full_search(part, book):
    return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))


@pytest.mark.parametrize("width,spread", [(1, 3), (4, 2), (16, 500), (16, 0)])
def test_nearest_entry_equals_a_full_search(monkeypatch, width, spread):
    monkeypatch.setattr(vector_codes, "TILE", 50)
    r = np.random.default_rng(width)
    parts = r.integers(-spread, spread + 1, (300, width)) + r.integers(-9, 9, (300, 1)) * spread
    for count in (1, 5, 100):
        book = parts[r.integers(0, 300, count)] + r.integers(0, 2, (count, width))
        index, distance = vector_codes.nearest_entries(parts, book)
        assert list(zip(distance.tolist(), index.tolist())) == \
            [full_search(p, book.tolist()) for p in parts.tolist()]


def plain_codes(rows):
    """(vec_id, code, error, label_error, digest) of each sound row, by plain loops."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    each = len(kept[0][1]) // 4
    parts = [[v[p * each:(p + 1) * each] for _, v, _ in kept] for p in range(4)]
    books = [own[:256] for own in parts]
    for _ in range(4):
        for p in range(4):
            members = {}
            for part in parts[p]:
                members.setdefault(full_search(part, books[p])[1], []).append(part)
            books[p] = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else entry
                        for i, entry in enumerate(books[p])]
    found = [[full_search(part, books[p]) for part in parts[p]] for p in range(4)]
    errors = [sum(found[p][n][0] for p in range(4)) for n in range(len(kept))]
    totals = {}
    for (_, _, label), error in zip(kept, errors):
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{found[p][n][1]:02x}" for p in range(4)), errors[n], totals[label],
                   digest) for n, (i, _, label) in enumerate(kept))


def test_codes_equal_plain_loops(spark, work_dir):
    r = random.Random(4)
    rows = [(i, [r.gauss(0, 0.2) for _ in range(8)], r.choice([0, 1, None])) for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(30)]  # repeated vectors
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [math.nan] + [0.0] * 7, 0),
             (903, [math.inf] * 8, None), (904, [0.0] * 8, None)]
    folder = f"{work_dir}/codes"
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int") \
        .withColumn("code", F.lit("x")).write.mode("overwrite").parquet(f"{folder}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, folder).collect())) == plain_codes(rows)


def test_no_vectors_have_no_codes(spark, work_dir):
    folder = f"{work_dir}/no-codes"
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int") \
        .write.mode("overwrite").parquet(f"{folder}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, folder).count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    df = spark.createDataFrame([(1, [1 << 40, 0, 0, 0])], "id long, vector array<long>")
    with pytest.raises(ValueError):
        vector_codes.learn_codebooks(df)
