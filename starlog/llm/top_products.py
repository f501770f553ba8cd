"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length and packed into blocks.  A first look at the longest vectors
gives each query a score that it must beat.  Divided by the lengths of the query and of a
block's longest vector, that score is a local threshold on the cosine: above 1, the whole
block is passed over; if it is high, the query's largest coordinates already rule out most
vectors; else only vectors that are too short are.  What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, written

BLOCK = 2048
QUERY_BLOCK = 256
# From this local threshold on, coordinates prune better than length alone.
STEEP = 0.6
FOCUS = 8
# The grid of query groups and vector groups that are matched in parallel.
LINES, COLUMNS = 4, 64
PACKED = "count int, ids binary, rows binary, matrix binary, longest double"


def _pack(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of about the same length, longest first."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                matrix = np.zeros((len(part), width))
                for i, v in enumerate(part.column("vector")):
                    matrix[i, :len(v)] = v.values.to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "count": len(part), "ids": part.column("id").to_numpy().tobytes(),
                    "rows": part.column("row").to_numpy().tobytes(),
                    "matrix": matrix.tobytes(),
                    "longest": float(np.sqrt((matrix ** 2).sum(axis=1)).max())}], schema=schema)

    schema = pa.schema([("count", pa.int32()), ("ids", pa.binary()), ("rows", pa.binary()),
                        ("matrix", pa.binary()), ("longest", pa.float64())])
    order = [F.desc("length"), F.col("row")]
    return (vectors.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("id", "row", "vector").mapInArrow(packed, PACKED))


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = row[f"{prefix}count"]
    return (np.frombuffer(row[f"{prefix}ids"], np.int64),
            np.frombuffer(row[f"{prefix}rows"], np.int64),
            np.frombuffer(row[f"{prefix}matrix"]).reshape(n, -1))


def block_top(queries: tuple, block: tuple, least: np.ndarray, k: int
              ) -> Iterator[tuple[int, int, int, int]]:
    """(query id, query row, vector id, score): each query's best k of a block from ``least`` on."""
    query_ids, query_rows, q = queries
    ids, rows, v = block
    lengths = np.sqrt((v ** 2).sum(axis=1))
    for i, query in enumerate(q):
        length = np.sqrt(query @ query)
        # The least local cosine of interest; no threshold yet if the score need not be positive.
        local = least[i] / max(length * lengths.max(), 1e-12) if least[i] > 0 else -1.0
        if local > 1 + 1e-9:
            continue
        near = np.ones(len(v), dtype=bool)
        if local > 0:
            near = length * lengths >= least[i] * (1 - 1e-9)
        if local >= STEEP:
            focus = np.argsort(-np.abs(query))[:FOCUS]
            part = v[:, focus]
            rest = np.sqrt(np.maximum(lengths ** 2 - (part ** 2).sum(axis=1), 0)) \
                * np.sqrt(max(length ** 2 - query[focus] @ query[focus], 0))
            near &= part @ query[focus] + rest >= least[i] * (1 - 1e-9)
        near &= rows != query_rows[i]
        at = np.flatnonzero(near)
        # Whole numbers below 2 ** 53: the products are exact.
        scores = v[at] @ query
        at, scores = at[scores >= least[i]], scores[scores >= least[i]]
        for j in np.lexsort((ids[at], -scores))[:k]:
            yield int(query_ids[i]), int(query_rows[i]), int(ids[at[j]]), int(scores[j])


def top_products(df: DataFrame, vector_id: Column, vector: Column, is_query: Column,
                 k: int = 5) -> DataFrame:
    """The k highest inner products of each query row with every other row.

    ``vector`` is an array of whole numbers; shorter ones count as ending in zeros.  Rows
    with a null id or vector take no part.  Ties go to the smaller id.  Returns
    (query_id, rank, vec_id, score); a repeated query row has its own results.
    """
    spark = df.sparkSession
    rows = df.select(vector_id.cast("long").alias("id"), vector.cast("array<double>")
                     .alias("vector"), is_query.alias("is_query")) \
        .where("id is not null and vector is not null") \
        .withColumns({"length": F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
                      "row": F.monotonically_increasing_id()})
    rows = written(rows, "vectors")  # keeps the row numbers
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    seeds = rows.orderBy(F.desc("length"), "row").limit(BLOCK).toArrow()
    matrix = np.zeros((len(seeds), width))
    for i, v in enumerate(seeds["vector"].to_pylist()):
        matrix[i, :len(v)] = v
    longest = spark.sparkContext.broadcast((seeds["row"].to_numpy(), matrix))
    queries = _pack(rows.where("is_query"), width, QUERY_BLOCK)
    blocks = _pack(rows, width, BLOCK)

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each query the k-th best score among the longest vectors, if there are k."""
        seed_rows, seed = longest.value
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                _, own, q = _unpack(row)
                scores = q @ seed.T
                scores[own[:, None] == seed_rows[None, :]] = -np.inf
                least = np.full(len(q), -np.inf) if scores.shape[1] < k else \
                    np.partition(scores, -k, axis=1)[:, -k]
                out.append(least.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, pa.binary())],
                ["q_count", "q_ids", "q_rows", "q_matrix", "q_longest", "q_least"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                found = list(block_top(_unpack(pair, "q_"), _unpack(pair),
                                       np.frombuffer(pair["q_least"]), k))
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["query_id", "query_row", "vec_id", "score"])

    asked = queries.mapInArrow(floors, ", ".join(
        f"q_{c}" for c in PACKED.split(", ")) + ", q_least binary")
    # Every block of queries meets every block of vectors in one cell of a fixed grid, so
    # each side is copied a fixed number of times and the cells are worked on in parallel.
    asked = asked.withColumns({"_line": F.pmod(F.xxhash64("q_rows"), F.lit(LINES)),
                               "_column": F.explode(F.sequence(F.lit(0), F.lit(COLUMNS - 1)))})
    blocks = blocks.withColumns({"_column": F.pmod(F.xxhash64("rows"), F.lit(COLUMNS)),
                                 "_line": F.explode(F.sequence(F.lit(0), F.lit(LINES - 1)))})
    pairs = asked.join(blocks, ["_line", "_column"]).drop("_line", "_column")
    found = pairs.mapInArrow(searched, "query_id long, query_row long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50,
                         k: int = 5) -> DataFrame:
    """The k highest products for each embedding whose id is divisible by ``every``.

    Components become whole numbers, floor(256 x), so that scores are exact.  Embeddings that
    are null or hold a null or non-finite component take no part.
    """
    table = corpus_table(spark, data_dir, "embeddings")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return top_products(
        table.where(F.col("embedding").isNotNull() & sound), F.col("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)),
        F.col("vec_id") % every == 0, k)
