"""Interleave sources so that any prefix holds them at their target weights.

Each source's rows are laid out in a fixed random order and cut into pieces of half a block.
One slot of the mixed stream takes one piece.  Sources are joined two by two into streams,
always the two of the least weight, until one stream is left.  In each, the two sides
alternate so that neither is more than half a piece off its share.  These errors shrink on
the way up, as weights grow at least like Fibonacci numbers: in total, no source is ever as
much as 1.7 pieces, and so never a whole block, ahead or behind its weight.

The slot of every piece follows by arithmetic from the weights on its source's way up,
whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table

# Weights are whole fractions of this.  A step's products just fit into 64 bits, and the
# rounding adds up to a piece only after about a thousand million slots.
RESOLUTION = 1 << 31
BLOCK_BYTES = 64 * 1024
# Up to so many sources, their ways are sent to all tasks instead of being shuffled.
FEW_SOURCES = 10_000


def whole_shares(weights: dict[str | None, float], total: int) -> dict[str | None, int]:
    """Round weights to whole shares of at least 1 that add up to ``total``."""
    spare, scale = total - len(weights), sum(weights.values())
    exact = {s: w / scale * spare for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], s is None, s or ""))
    for s in order[:spare - sum(shares.values())]:
        shares[s] += 1
    return {s: n + 1 for s, n in shares.items()}


def ways_up(shares: dict[str | None, int]) -> dict[str | None, list[dict[str, int]]]:
    """For each source, the streams it is joined into, from the first to the whole.

    A step holds the weight ``part`` of the side that it comes from, the weight ``whole`` of
    the joined stream, and ``first``, 1 for the side that goes first in a tie and 0 for the other.
    """
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    waiting = [(shares[s], i) for i, s in enumerate(names)]
    heapq.heapify(waiting)
    up: dict[int, tuple[int, dict[str, int]]] = {}
    joined = len(names)
    while len(waiting) > 1:
        (a, i), (b, j) = heapq.heappop(waiting), heapq.heappop(waiting)
        up[i] = joined, {"part": a, "whole": a + b, "first": 1}
        up[j] = joined, {"part": b, "whole": a + b, "first": 0}
        heapq.heappush(waiting, (a + b, joined))
        joined += 1
    ways = {}
    for i, s in enumerate(names):
        ways[s] = []
        while i in up:
            i, step = up[i]
            ways[s].append(step)
    return ways


def slot_of(piece: Column, way: Column) -> Column:
    """The slot of a source's piece, both counted from 0."""
    def joined(at: Column, step: Column) -> Column:
        # Piece i of a side of share p is the first at which (slots so far) * p reaches i + 1/2.
        # This repeats after ``part`` pieces, so only the rest is multiplied out.
        part, whole = step["part"], step["whole"]
        turn = F.call_function("div", at, part)
        rest = (at % part * 2 + 1) * whole - step["first"]
        return turn * whole + F.call_function("div", rest, part * 2)

    return F.aggregate(way, piece.cast("long"), joined)


def tempered_weights(sizes: dict[str | None, int], power: float = 0.5) -> dict[str | None, float]:
    """Weights between equal (power 0) and in proportion to size (power 1)."""
    return {s: max(n, 1) ** power for s, n in sizes.items()}


def mix_sources(df: DataFrame, source: Column, size: Column, order: Column,
                weights: dict[str | None, float] | None = None,
                block_size: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block`` (of its source, from 0), ``slot`` and ``place`` (within the slot).

    Sorting by (slot, place) gives the mixed stream.  Every row is kept: once a source
    runs out its slots stay empty and the others go on in turn.  A null source is a source
    of its own.  ``order`` should spread rows evenly over the 64-bit integers, as a hash
    does; rows equal in it may swap places.  A source that ``weights`` does not name raises
    an error.  Without ``weights``, they are tempered by the sources' sizes.
    """
    spark = df.sparkSession
    # Running sizes without one task per source: each source is cut into ranges of the hash
    # order, the ranges' totals are summed up in order, and each range goes on from there.
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumns({"_source": source.cast("string"), "_order": order,
                           "_size": F.greatest(size.cast("long"), F.lit(1))})
    step = (1 << 64) // ranges
    rows = rows.withColumn("_range", F.floor(F.col("_order") / F.lit(float(step))))
    totals = rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy("_source").orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_range", F.coalesce(
        F.sum("_total").over(before), F.lit(0)).alias("_start"))
    per_source = totals.groupBy("_source").agg(F.sum("_total").alias("n")).toArrow()
    sizes = dict(zip(per_source["_source"].to_pylist(), per_source["n"].to_pylist()))
    weights = weights or tempered_weights(sizes)
    if unknown := sorted(str(s) for s in sizes if s not in weights):
        raise ValueError(f"no target weight for {unknown[:5]}")
    ways = ways_up(whole_shares({s: weights[s] for s in sizes}, RESOLUTION)) if sizes else {}
    step = pa.struct([("part", pa.int64()), ("whole", pa.int64()), ("first", pa.int64())])
    ways = spark.createDataFrame(pa.table({
        "_to": pa.array(ways.keys(), pa.string()), "_way": pa.array(ways.values(), pa.list_(step))}))
    if len(sizes) <= FEW_SOURCES:
        ways = F.broadcast(ways)

    within = Window.partitionBy("_source", "_range").orderBy("_order", "_size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    starts = starts.withColumnsRenamed({"_source": "_s", "_range": "_r"})
    placed = placed.join(starts, F.col("_source").eqNullSafe(F.col("_s"))
                         & (F.col("_range") == F.col("_r"))).drop("_s", "_r")
    at = F.col("_start") + F.col("_before")
    # Half blocks, in bytes doubled so that a block may have an odd size.
    placed = placed.withColumns({
        "block": F.floor(at / block_size), "_piece": F.floor(at * 2 / block_size)})
    placed = placed.withColumn("place", at - F.ceil(F.col("_piece") * block_size / 2))
    return (placed.join(ways, F.col("_source").eqNullSafe(F.col("_to")))
            .withColumn("slot", slot_of(F.col("_piece"), F.col("_way")))
            .drop("_to", "_way", "_piece", "_start", "_before", "_range", "_order", "_size",
                  "_source"))


def mix_documents(docs: DataFrame, size: Column) -> DataFrame:
    """``mix_sources`` for documents whose texts have ``size`` bytes.

    The same documents get the same slots and places each time, in whatever order they come.
    """
    return mix_sources(docs, F.col("source"), F.coalesce(size, F.lit(0)) + 1,
                       F.xxhash64("doc_id", "n_chars", F.lit("mix")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot, block and place of every document in the mixed stream of sources."""
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "n_chars", F.octet_length("text").alias("bytes"))
    return mix_documents(docs, F.col("bytes")).select("doc_id", "source", "block", "slot", "place")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The same rows and columns, written out in the order of the mixed stream."""
    marked = docs.select(*docs.columns, F.struct(*docs.columns).alias("_row"))
    mixed = mix_documents(marked, F.octet_length("text"))
    return (mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
            .select("_row.*"))
