"""Near-duplicate documents by weighted MinHash.

A document is a set of five-word shingles, each weighted by how often it occurs in the
text and, slightly less, the more documents share it.  Improved consistent weighted sampling
draws shingles such that two documents draw the same one with a probability equal to their
weighted Jaccard similarity.  Bands of draws select candidates, whose true similarity is
then computed from the whole texts; links of 0.8 and more join documents into classes.

In a crowded bucket of a band, members are first compared with a few hubs.  If that leaves it
in several classes, as a template shared by unlike documents does, its members are compared
again wherever they share one of their rarest shingles, which all similar texts do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.components import connected_components
from starlog.llm.tables import bucketed, corpus_table, written
from starlog.llm.words import PLAIN, byte_values, mix, slices, windows, word_hashes

SIMILARITY = 0.8
WIDTH = 5
# Ten bands of four draws: two documents of similarity 0.8 meet in one with probability
# 0.995, and of 0.9 with 0.99997.
BANDS, DRAWS = 10, 4
# In each band each document is first compared with this many members of its bucket.
HUBS = 3
# Document frequencies are counted in so many cells, whatever the size of the corpus.
CELLS = 1 << 18
# What a shingle found in every document loses of its weight.  A large family of near copies
# makes its own shingles frequent; more would push its members apart.
DISCOUNT = 0.2
# Sums of weights may differ by this share with the order of their parts.
ROUNDING = 1e-9
TABLE = 1 << 14

VALUES = byte_values(PLAIN)


class Frequencies(NamedTuple):
    """Weight of the shingles of each cell."""

    weights: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[(shingles >> np.uint64(46)).astype(np.int64)]


def document_shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, distinct shingles in order, how often each occurs) of each text of a column."""
    lowered = pa.compute.utf8_lower(column)
    for part in slices(lowered):
        hashes, bounds = word_hashes(part, VALUES)
        for i in range(len(part)):
            yield part.first + i, *np.unique(windows(hashes[bounds[i]:bounds[i + 1]], WIDTH),
                                             return_counts=True)


def shingle_frequencies(df: DataFrame, text: str) -> Frequencies:
    """Count documents per cell over the whole corpus, less what chance puts into a cell."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, shingles, _ in document_shingles(batch.column(0)):
                np.add.at(cells, (shingles >> np.uint64(46)).astype(np.int64), 1)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(cells[used], rows))], ["cell", "n"])

    sums = (df.select(text).mapInArrow(counted, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    cell, n = sums["cell"].to_numpy(), sums["n"].to_numpy()
    documents = max(int(n[cell < 0].sum()), 2)
    found = np.zeros(CELLS)
    found[cell[cell >= 0]] = n[cell >= 0]
    found = np.clip(found - np.median(found), 1, documents)
    return Frequencies(1 - DISCOUNT * np.log(found) / math.log(documents))


def _draw_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1), log of Gamma(2, 1) and uniform variates that shingles are dealt by hash."""
    random = np.random.default_rng(5)
    return (random.gamma(2, 1, TABLE).astype(np.float32),
            np.log(random.gamma(2, 1, TABLE)).astype(np.float32),
            random.random(TABLE).astype(np.float32))


def weighted_draws(shingles: np.ndarray, weights: np.ndarray, draws: int = BANDS * DRAWS,
                   tables: tuple | None = None) -> np.ndarray:
    """One consistent weighted sample per draw: a hash of the shingle and its weight's step."""
    r_table, c_table, beta_table = tables or _draw_tables()
    log_weight = np.log(weights).astype(np.float32)
    out = np.zeros(draws, dtype=np.uint64)
    shift = np.uint64(64 - TABLE.bit_length() + 1)
    mask = np.uint64(TABLE - 1)
    # As many draws at a time as keep the arrays small, for any length of text.
    several = max(1, (1 << 15) // len(shingles))
    for first in range(0, draws, several):
        k = np.arange(first, min(first + several, draws), dtype=np.uint64)[:, None]
        h = shingles * (np.uint64(2 * 0x9E3779B1) * (k + np.uint64(1)) + np.uint64(1))
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        r = r_table[h >> shift]
        beta = beta_table[(h >> np.uint64(20)) & mask]
        step = np.floor(log_weight / r + beta)
        value = c_table[(h >> np.uint64(35)) & mask] - r * (step - beta + 1)
        # Shingles dealt the same variates tie; the smallest one wins in every document.
        at = value.argmin(axis=1)
        chosen = step[np.arange(len(k)), at].astype(np.int64).astype(np.uint64)
        out[first:first + several] = shingles[at] ^ chosen
    return mix(out)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
               frequencies: Frequencies) -> float:
    """Weighted Jaccard similarity of two texts given as (shingles, times)."""
    weight_a, weight_b = (frequencies.of(x[0]) * x[1] for x in (a, b))
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(weight_a[at_a], weight_b[at_b]).sum()
    return float(both / max(weight_a.sum() + weight_b.sum() - both, 1e-12))


def _bands(texts: DataFrame, frequencies: Frequencies) -> DataFrame:
    """(_content, weight, band, key): the bucket of each content in each band, and its weight."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _draw_tables()
        factors = np.arange(3, 3 + 2 * DRAWS, 2, dtype=np.uint64)
        for batch in batches:
            rows, keys, whole = [], [], []
            for row, shingles, times in document_shingles(batch.column("_text")):
                if len(shingles):
                    weights = shared.value.of(shingles) * times
                    drawn = weighted_draws(shingles, weights, tables=tables)
                    rows.append(row)
                    whole.append(float(weights.sum()))
                    keys.append(mix((drawn.reshape(BANDS, DRAWS) * factors).sum(axis=1))
                                .astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_content").take(pa.array(rows, pa.int64())),
                 pa.array(whole, pa.float64()), pa.array(keys, pa.list_(pa.int64()))],
                ["_content", "weight", "keys"])

    return written(
        texts.mapInArrow(banded, "_content string, weight double, keys array<bigint>")
        .select("_content", "weight", F.posexplode("keys").alias("band", "key")), "bands")


def _hub_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of each content with the hubs of its buckets.

    Two texts have no more in common than the lighter one weighs, so pairs of too unequal
    weights are left out before any text is read.
    """
    # Each band has other hubs, so that the members of a family meet many of one another.
    hubs = members.groupBy("band", "key").agg(
        F.count("_content").alias("n"),
        F.array(*[F.min(F.struct(F.xxhash64("_content", "band", F.lit(h)).alias("h"),
                                 F.struct("_content", "weight").alias("c")))["c"]
                  for h in range(HUBS)])
        .alias("hubs")).where("n > 1")
    return (members.join(hubs, ["band", "key"])
            .select("_content", "weight", F.explode(F.array_distinct("hubs")).alias("hub"))
            .select("_content", "weight", F.col("hub._content").alias("hub"),
                    F.col("hub.weight").alias("hub_weight"))
            .where((F.col("_content") != F.col("hub"))
                   & (F.least("weight", "hub_weight")
                      >= least * (1 - ROUNDING) * F.greatest("weight", "hub_weight")))
            .select(F.least("_content", "hub").alias("a"), F.greatest("_content", "hub").alias("b"))
            .distinct())


def rarest_shingles(shingles: np.ndarray, times: np.ndarray, frequencies: Frequencies,
                    least: float) -> tuple[np.ndarray, np.ndarray, float]:
    """(shingles, weight from each one on, whole weight) of the rarest part of a text.

    Put the shingles of all texts in one order, rare ones first.  Two texts of similarity
    ``least`` have so much in common that the first shingle they share is in this part of both.
    """
    weights = frequencies.of(shingles)
    order = np.lexsort((shingles, -weights))
    rest = np.cumsum((weights * times)[order][::-1])[::-1]
    part = rest >= least * rest[0] * (1 - ROUNDING)
    return shingles[order][part], rest[part], float(rest[0])


def _pairs_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame,
                           frequencies: Frequencies, least: float) -> DataFrame:
    """Pairs (a, b), of classes (class_a, class_b), that the hubs of crowded buckets left out.

    Of the pairs that share a bucket, only those of one class and those that cannot reach
    ``least`` are missing.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)
    members = members.join(classes, F.col("_content") == F.col("node"), "left").select(
        "_content", "band", "key", F.coalesce("component", "_content").alias("class"))
    # With one member besides the hubs, all pairs have been compared.
    split = members.groupBy("band", "key").agg(
        F.count("class").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")) \
        .where((F.col("n") > HUBS + 1) & (F.col("low") < F.col("high")))
    unsettled = written(members.join(split, ["band", "key"], "left_semi")
                        .select("_content", "class").distinct(), "unsettled")

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, found = [], []
                for row, shingles, times in document_shingles(part.column("_text")):
                    chosen, rest, whole = rarest_shingles(shingles, times, shared.value, least)
                    rows.append(np.full(len(chosen), row))
                    found.append((chosen.astype(np.int64), rest, np.full(len(chosen), whole)))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_content").take(at), part.column("class").take(at),
                     *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    ["_content", "class", "shingle", "rest", "whole"])

    rows = written(
        texts.join(unsettled.hint("shuffle_hash"), "_content")
        .select("_content", "class", "_text").mapInArrow(
            rarest, "_content string, class string, shingle bigint, rest double, whole double"),
        "rarest-shingles")
    # Members of a shingle's largest class only meet those of others: a large family of near
    # copies does not yield all its pairs.
    largest = rows.groupBy("shingle", "class").count().groupBy("shingle").agg(
        F.max_by("class", F.struct("count", "class")).alias("largest"),
        F.count("class").alias("classes")).where("classes > 1").drop("classes")
    rows = written(rows.join(largest, "shingle")
                   .withColumn("other", F.col("class") != F.col("largest")).drop("largest"),
                   "shared-shingles")
    # What both texts need to have in common, as a part of their weights' sum.  The lighter text
    # has to have as much left even if the other is no heavier.
    common = least / (1 + least) * (1 - ROUNDING)
    light = rows.where(F.col("rest") >= 2 * common * F.col("whole")).select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in rows.columns if c != "shingle"])
    heavy = rows.select(
        "shingle", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "shingle"])
    possible = ((F.col("class_a") != F.col("class_b")) & (F.col("whole_a") <= F.col("whole_b"))
                & (F.least("rest_a", "rest_b") >= common * (F.col("whole_a") + F.col("whole_b"))))
    pairs = light.where("other_a").join(heavy, "shingle").where(possible).unionByName(
        light.where("not other_a").join(heavy.where("other_b"), "shingle").where(possible))
    return pairs.select(F.col("_content_a").alias("a"), F.col("_content_b").alias("b"),
                        "class_a", "class_b").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, frequencies: Frequencies,
              least: float) -> DataFrame:
    """The pairs whose similarity, computed from the whole texts, is at least ``least``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)
    pairs = written(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("_content")).unionAll(
        pairs.select(F.col("b").alias("_content"))).distinct()
    texts = written(texts.join(wanted.hint("shuffle_hash"), "_content", "left_semi"),
                    "candidate-texts")
    both = (pairs.join(texts.withColumnsRenamed({"_content": "a", "_text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"_content": "b", "_text": "text_b"}), "b"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([(s, t) for _, s, t in document_shingles(batch.column(c))]
                     for c in ("text_a", "text_b"))
            near = [similarity(a, b, shared.value) >= least for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a string, b string")


def _linked(texts: DataFrame, frequencies: Frequencies, least: float) -> DataFrame:
    """(node, component) of every content of different ``texts`` that is linked to another."""
    members = _bands(texts, frequencies)
    links = _verified(_hub_pairs(members, least), texts, frequencies, least)
    classes = written(connected_components(links), "classes")
    pairs = written(_pairs_between_classes(members, classes, texts, frequencies, least), "pairs")
    links = written(_verified(pairs.select("a", "b"), texts, frequencies, least), "more-links")
    if links.isEmpty():
        return classes
    joined = written(connected_components(
        pairs.join(links, ["a", "b"]).select(F.col("class_a").alias("a"),
                                             F.col("class_b").alias("b"))), "joined-classes")
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("_new"))
    return written(classes.join(renamed, "component", "left")
                   .select("node", F.coalesce("_new", "component").alias("component"))
                   .unionByName(joined).distinct(), "classes")


def duplicate_classes(df: DataFrame, text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Add ``content`` (digest of the text) and ``class`` to every row.

    Rows of equal text share a class, and so do rows linked by a similarity of ``least`` or
    more, directly or through others.  Empty texts equal one another.  A null text is in no
    class: both columns are null.  Texts without a word are only compared as a whole.
    """
    df = df.drop("content", "class").withColumn("content", F.md5(F.col(text).cast("binary")))
    texts = df.where(F.col(text).isNotNull()).select(
        F.col("content").alias("_content"), F.col(text).alias("_text"))
    frequencies = shingle_frequencies(df, text)
    # Whole texts are shuffled once, here; later steps bring short rows to them.
    with bucketed(texts.dropDuplicates(["_content"]), "_content", "texts") as different:
        classes = _linked(different, frequencies, least).select(
            F.col("node").alias("_node"), F.col("component").alias("_component"))
    return (df.join(classes, F.col("content") == F.col("_node"), "left")
            .withColumn("class", F.coalesce("_component", "content")).drop("_node", "_component"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document: its smallest doc_id, its size, and whether this one stays.

    A document with a null text is in a class of its own.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = written(duplicate_classes(docs).select("doc_id", "content", "class"), "members")
    sizes = rows.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("class").alias("class_size"))
    return rows.join(sizes, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("class_id").isNull() | (F.col("class_id") == F.col("doc_id"))).alias("kept"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class: that of the smallest doc_id, and one row of it if repeated.

    Documents with a null text stay.
    """
    rows = duplicate_classes(docs)
    first = written(rows.where("class is not null").groupBy("class").agg(
        F.min(F.struct("doc_id", "content")).alias("_first"))
        .select(F.col("_first.doc_id").alias("_id"), F.col("_first.content").alias("_content")),
        "kept")
    marked = docs.withColumn("_hash", F.md5(F.col("text").cast("binary")))
    same = (F.col("_hash") == F.col("_content")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    kept = marked.join(first, same, "left_semi")
    # Only repeated rows are grouped: their texts are few.
    repeated = written(marked.groupBy("doc_id", "_hash").count().where("count > 1")
                       .select(F.col("doc_id").alias("_id"), F.col("_hash").alias("_content")),
                       "repeated")
    once = kept.join(repeated, same, "left_anti")
    more = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_hash"])
    return once.unionByName(more).drop("_hash").unionByName(docs.where("text is null"))
