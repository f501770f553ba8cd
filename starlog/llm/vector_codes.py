"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by equal-average search.  Two parts whose component sums differ by
s are at least s² / width apart, squared.  With the entries sorted by their sums, the search
starts at a part's own sum and moves outward on both sides until that bound strictly exceeds
the best distance so far; the result is that of a full search.

Codebooks are learned from all vectors.  Each task adds up the parts that it assigns to an
entry, so only one row for each task and entry is shuffled.  All values are whole numbers,
so results do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, written

# Parts that are compared together, and entries that they are compared with at a time.
TILE, STEP = 1024, 16
# Squared distances of parts stay exact in doubles while components are below this.
LARGEST = 1 << 21


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, its nearest entry (the first of equals) and their squared distance."""
    width, count = max(parts.shape[1], 1), len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    book = entries[order].astype(np.float64)
    sums, norms = book.sum(axis=1), (book ** 2).sum(axis=1)
    part_sums = parts.sum(axis=1)
    by_sum = np.argsort(part_sums, kind="stable")
    index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), TILE):
        rows = by_sum[first:first + TILE]
        tile, own = parts[rows].astype(np.float64), part_sums[rows]
        tile_norms = (tile ** 2).sum(axis=1)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        best_index = np.full(len(rows), count)

        def compare(at: np.ndarray, low: int, high: int) -> None:
            """Compare the parts at these places with the entries from ``low`` to ``high``."""
            found = (tile_norms[at, None] + norms[low:high] - 2 * tile[at] @ book[low:high].T)
            found = found.astype(np.int64)
            least = found.min(axis=1)
            place = np.where(found == least[:, None], order[low:high], count).min(axis=1)
            closer = (least < best[at]) | (least == best[at]) & (place < best_index[at])
            best[at[closer]], best_index[at[closer]] = least[closer], place[closer]

        low = high = int(np.searchsorted(sums, own[len(own) // 2]))
        down = up = np.arange(len(rows))
        while len(up) or len(down):
            if high < count:
                # Parts that lie above the next entry's sum have yet to pass it.
                gap = np.maximum(sums[high] - own[up], 0)
                up = up[gap ** 2 <= best[up].astype(np.float64) * width]
                if len(up):
                    compare(up, high, min(high + STEP, count))
                    high = min(high + STEP, count)
            if high == count:
                up = up[:0]
            if low > 0:
                gap = np.maximum(own[down] - sums[low - 1], 0)
                down = down[gap ** 2 <= best[down].astype(np.float64) * width]
                if len(down):
                    compare(down, max(low - STEP, 0), low)
                    low = max(low - STEP, 0)
            if low == 0:
                down = down[:0]
        index[rows], distance[rows] = best_index, best
    return index, distance


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
                    ) -> list[np.ndarray]:
    """A codebook for each part position, from the columns ``id`` and ``vector``.

    Each starts as the parts of the ``entries`` vectors of the smallest ids (null ids last, ties
    by vector).  A round assigns all parts, then moves each entry to the floor of its parts'
    mean; unused entries stay.  Vectors hold whole numbers below LARGEST in size, else a
    ValueError is raised; shorter ones count as ending in zeros.
    """
    context = vectors.sparkSession.sparkContext
    found = vectors.agg(F.max(F.size("vector")), F.max(F.greatest(
        F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()
    if (found[1] or 0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST} in size; the largest is {found[1]}")
    each = -(-(found[0] or 0) // parts)
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector")
    start = _matrix(first.toArrow()["vector"].combine_chunks(), each * parts)
    books = [start[:, p * each:(p + 1) * each] for p in range(parts)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number and the sum of the parts that this task assigns to each entry."""
        books = shared.value
        counts = np.zeros((parts, len(books[0])), np.int64)
        sums = np.zeros((parts, len(books[0]), each), np.int64)
        for batch in batches:
            matrix = _matrix(batch.column("vector"), each * parts)
            for p, book in enumerate(books):
                own = matrix[:, p * each:(p + 1) * each]
                index, _ = nearest_entries(own, book)
                counts[p] += np.bincount(index, minlength=len(book))
                np.add.at(sums[p], index, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "count", "sums"])

    for _ in range(rounds if len(start) else 0):
        shared = context.broadcast(books)
        totals = vectors.select("vector").mapInArrow(
            summed, "part bigint, entry bigint, count bigint, sums array<bigint>")
        totals = totals.groupBy("part", "entry").agg(
            F.sum("count").alias("count"),
            F.array(*[F.sum(F.col("sums")[i]) for i in range(each)]).alias("sums"))
        books = [book.copy() for book in books]
        for row in totals.collect():  # one row for each entry at most
            books[row["part"]][row["entry"]] = np.array(row["sums"], np.int64) // row["count"]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Replace ``vector`` by ``code``, an entry for each part, and ``error``, the squared
    distance to them; other columns stay, but for any named ``code`` or ``error``."""
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    fields = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in kept)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        each = books[0].shape[1]
        for batch in batches:
            matrix = _matrix(batch.column("vector"), each * len(books))
            found = [nearest_entries(matrix[:, p * each:(p + 1) * each], book)
                     for p, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(list(codes), pa.list_(pa.int64())),
                 pa.array(sum(distance for _, distance in found))], [*kept, "code", "error"])

    return vectors.select(*kept, "vector").mapInArrow(
        encoded, f"{fields}code array<bigint>, error bigint")


def whole_vectors(df: DataFrame, vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds a null or
    non-finite component."""
    def sound(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.when(F.forall(df[vector], sound), F.transform(
        df[vector], lambda x: F.floor(x.cast("double") * scale)))


def embedding_codes(spark: SparkSession, data_dir: str, scale: int = 1024) -> DataFrame:
    """The code of every sound embedding, its error, the error of all that share its label
    (those without a label count as one group), and a digest of the codebooks."""
    table = corpus_table(spark, data_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), "label",
                           whole_vectors(table, "embedding", scale).alias("vector"))
    vectors = written(vectors.where("vector is not null"), "vectors")
    books = learn_codebooks(vectors)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = written(encode_vectors(vectors, books), "codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.concat(*[F.lpad(F.lower(F.hex(F.col("code")[p])), 2, "0") for p in range(4)])
        .alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
