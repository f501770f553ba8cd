"""Rankings that stay distributed.

A window ordered over a whole table runs in a single task.  These helpers avoid
that: ranks by count are computed from the table of distinct counts (at most
sqrt(2N) values for N rows) split into log2 blocks, and unique positions use a
range-partitioned sort whose partitions are numbered once it is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(df: DataFrame, count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Add a competition rank by a non-negative count, largest first.

    rank = 1 + the number of rows with a larger count, so ties share the lowest
    rank and the next rank skips.
    """
    counts = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    block = F.when(F.col(count_col) >= 1, F.floor(F.log2(F.col(count_col)))).otherwise(-1)
    counts = counts.withColumn("_block", block)
    # Block totals: at most 65 rows (one per power of two), so one small window is fine.
    totals = counts.groupBy("_block").agg(F.sum("_rows").alias("_block_rows"))
    totals = totals.withColumn(
        "_above", F.coalesce(F.sum("_block_rows").over(
            Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    within = Window.partitionBy("_block").orderBy(F.desc(count_col)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.join(F.broadcast(totals.select("_block", "_above")), "_block")
             .select(count_col,
                     (F.lit(1) + F.col("_above") +
                      F.coalesce(F.sum("_rows").over(within), F.lit(0)))
                     .cast("int").alias(rank_col)))
    return df.join(ranks, count_col)


def top_by_count(df: DataFrame, k: int, count_col: str = "n",
                 rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by count is at most ``k`` (ties kept).

    The k largest counts are found with a distributed top-k (each task keeps k),
    so only k numbers reach the driver; every row with a count at least the k-th
    largest is kept, and its rank follows from those k numbers.
    """
    top = [r[0] for r in df.select(count_col).orderBy(F.desc(count_col)).limit(k).collect()]
    if not top:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    threshold = top[-1]
    rank_of = {}
    for v in sorted(set(top), reverse=True):
        rank_of[v] = 1 + sum(1 for t in top if t > v)
    mapping = df.sparkSession.createDataFrame(
        [(v, r) for v, r in rank_of.items()], f"{count_col} bigint, {rank_col} int")
    return df.where(F.col(count_col) >= F.lit(threshold)) \
        .join(F.broadcast(mapping), count_col)


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add unique positions 1, 2, ... (bigint) in the given total order, without a global window.

    The rows are range-partitioned and sorted, checkpointed so the partition
    layout is fixed, and numbered as the partition's offset plus the row's place
    inside the partition.  Requires ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    if partitions:
        df = df.repartitionByRange(partitions, *order)
    # A reliable checkpoint writes each partition once and keeps the partition
    # layout and the row order inside each partition.
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_ids = ordered.withColumns({"_part": F.spark_partition_id(),
                                    "_id": F.monotonically_increasing_id()})
    sizes = sorted((r[0], r[1]) for r in
                   with_ids.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's index within the partition in the lower 33 bits.
    local_index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    result = (with_ids.join(F.broadcast(offset_df), "_part")
              .withColumn(position_col, F.col("_offset") + local_index + 1)
              .drop("_part", "_id", "_offset"))
    return result


def with_tied_positions(df: DataFrame, value: str, key: str, tolerance: float,
                        position_col: str = "position", block: int = 100_000) -> DataFrame:
    """Add unique positions 1, 2, ... by ``value``, largest first, where neighbours less than
    ``tolerance`` apart are ties and go by ``key``.

    Ties are found along the sorted order in blocks of ``block`` rows, each in a task of its
    own; what a block needs to know of those before it is one row for each of them.
    """
    placed = with_positions(df, [F.desc(value), F.asc(key)], "_place") \
        .withColumn("_block", F.floor(F.col("_place") / block))
    above = placed.select((F.col("_place") + 1).alias("_place"), F.col(value).alias("_above"))
    opens = F.col("_above").isNull() | (F.col("_above") - F.col(value) >= tolerance)
    placed = placed.join(above, "_place", "left").withColumn("_opens", F.when(opens, F.col("_place")))
    # The place at which each row's group of ties begins, maybe in an earlier block.
    sofar = Window.partitionBy("_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_block").agg(F.max("_opens").alias("_last")) \
        .select("_block", F.max("_last").over(before).alias("_carried"))
    grouped = placed.withColumn("_own", F.max("_opens").over(sofar)).join(carried, "_block") \
        .withColumn("_group", F.coalesce("_own", "_carried"))
    grouped = grouped.select(*df.columns, "_group")
    return with_positions(grouped, [F.asc("_group"), F.asc(key)], position_col).drop("_group")


def first_free_ranks(taken: DataFrame, user: str, rank: str, k: int, block: int = 1024
                     ) -> DataFrame:
    """For each user, how far the first k ranks not taken lie behind: rows (user, ``shifts``).

    The j-th free rank is j plus the j-th shift, the number of taken ranks before it.  Repeated
    rows count once.  Taken ranks (from 1) are first gathered in blocks, so a user who took
    most of a long list is spread over many tasks, and whole blocks behind the k-th free rank
    are passed over.
    """
    blocks = taken.groupBy(user, F.floor((F.col(rank) - 1) / block).alias("_block")) \
        .agg(F.sort_array(F.collect_set(rank)).alias("_ranks"))
    earlier = Window.partitionBy(user).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum(F.size("_ranks")).over(earlier), F.lit(0)))
    blocks = blocks.where(F.col("_block") * block - F.col("_before") < k)
    # The number of free ranks before each taken one.
    free = F.transform("_ranks", lambda r, i: r - i - 1 - F.col("_before"))
    shifts = [F.expr(f"sum(size(filter(_free, x -> x < {j})))") for j in range(1, k + 1)]
    return blocks.select(user, free.alias("_free")).groupBy(user).agg(F.array(*shifts).alias("shifts"))
