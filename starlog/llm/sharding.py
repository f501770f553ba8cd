"""Reproducible shuffle of a table into shards of equal row counts.

Rows get global numbers 0 .. n-1 in a fixed order.  A keyed Feistel network, walked
until it lands below n, permutes those numbers; the permuted number alone says which
shard a row is in and at which slot, so either can be computed without a lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table
from starlog.llm.words import mix
from starlog.operators.ranking import with_positions

ROUNDS = 6


def feistel(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Permute numbers of [0, n): a balanced network over the next power of four."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1000003))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def shard_rows(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (long, gapless from 0) to every row.

    ``order`` numbers the rows.  Rows equal in it may swap numbers, and so may land in one
    another's places; a count of rows among equals keeps a repeated row from filling one
    task.  Shard sizes differ by one at most.  Columns of the added names are replaced.
    """
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    numbered = with_positions(spread, [*order, F.col("_spread")], "_position").drop("_spread")
    n = numbered.count()

    @F.pandas_udf("bigint")
    def permuted(position: pd.Series) -> pd.Series:
        return pd.Series(feistel(position.to_numpy() - 1, n, seed))

    return (numbered.withColumn("_place", permuted("_position"))
            .withColumns({"row_number": F.col("_position") - 1,
                          "shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.expr(f"_place div {shards}")})
            .drop("_position", "_place"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8,
                    seed: int = 0) -> DataFrame:
    """Shard and slot of every document; only ids, sizes and checksums are moved.

    A null text has size 1 and a null checksum.
    """
    text = F.col("text").cast("binary")
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = shard_rows(docs, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
