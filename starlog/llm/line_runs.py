"""Delete runs of lines that a corpus has seen before.

The corpus is one long sequence of line ids.  Prefix doubling ranks its suffixes: the rank
by the first 2k lines follows from two ranks by k lines.  Suffixes of equal rank share their
first lines, so they form a longest-common-prefix interval; where an interval is deep enough
to hold the least number of words, all but its first suffix begin a repeated run.  Runs are
tested from every line on and up to every line, which together covers each maximal run whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, written
from starlog.operators.ranking import with_positions

MIN_WORDS = 50


def shortest_runs(at: np.ndarray, words: np.ndarray, least: int) -> set[tuple[int, int]]:
    """(first line, lines) of the shortest runs of ``least`` words from and up to each line.

    ``at`` are line numbers in order; a gap between them ends a run.
    """
    found = set()
    total = np.concatenate([[0], np.cumsum(words)])
    edges = np.flatnonzero(np.diff(at) != 1) + 1
    for first, last in zip([0, *edges], [*edges, len(at)]):
        inside = total[first:last + 1]
        n = last - first
        ends = np.searchsorted(inside, inside[:-1] + least)
        found |= {(int(at[first + i]), int(ends[i] - i)) for i in np.flatnonzero(ends <= n)}
        starts = np.searchsorted(inside, inside[1:] - least, side="right") - 1
        found |= {(int(at[first + s]), int(e + 1 - s)) for e, s in enumerate(starts) if s >= 0}
    return found


def _possible_runs(lines: DataFrame, least: int) -> DataFrame:
    """Per document its lines that occur elsewhere too, and the runs they could be part of."""
    repeated = lines.groupBy("line").count().where("count > 1").select("line")
    # A document's own lines: no more than one row of the input held.
    documents = lines.join(repeated, "line").groupBy("doc").agg(
        F.min("order").alias("order"), F.collect_set(F.struct("at", "line", "words"))
        .alias("lines"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc": [], "order": [], "lines": [], "runs": []}
            for doc, order, lines in zip(*(batch.column(c) for c in ("doc", "order", "lines"))):
                at, line, words = (np.asarray(x) for x in lines.values.flatten())
                by = np.argsort(at)
                if runs := shortest_runs(at[by], words[by], least):
                    rows["doc"].append(doc.as_py())
                    rows["order"].append(order.as_py())
                    rows["lines"].append([{"at": int(a), "line": int(x)}
                                          for a, x in zip(at[by], line[by])])
                    rows["runs"].append([{"at": a, "size": n} for a, n in sorted(runs)])
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema([
        ("doc", pa.string()), ("order", pa.int64()),
        ("lines", pa.list_(pa.struct([("at", pa.int32()), ("line", pa.int64())]))),
        ("runs", pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32())])))])
    return written(documents.where(F.aggregate(
        "lines", F.lit(0), lambda n, x: n + x["words"]) >= least).mapInArrow(
        listed, "doc string, order bigint, lines array<struct<at:int,line:bigint>>, "
                "runs array<struct<at:int,size:int>>"), "runs")


def _doubled(suffixes: DataFrame, length: int) -> DataFrame:
    """Rank suffixes by twice as many lines; those that no other equals drop out."""
    document = Window.partitionBy("doc").orderBy("at")
    pairs = suffixes.withColumns({"next": F.lead("rank", length).over(document),
                                  "end": F.lead("at", length).over(document)}) \
        .where(F.col("end") == F.col("at") + length).drop("end")
    pairs = written(pairs, "pairs")
    ranks = with_positions(pairs.groupBy("rank", "next").count().where("count > 1")
                           .select("rank", "next"), [F.col("rank"), F.col("next")], "new")
    return written(pairs.join(ranks, ["rank", "next"]).select(
        "doc", "at", F.col("new").alias("rank")), "ranks")


def repeated_runs(lines: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """(doc, at): lines that belong to a later copy of a run of ``least`` words or more.

    ``lines`` has doc, order (of the documents), at (from 0), line (id) and words.
    """
    documents = _possible_runs(lines, least)
    runs = documents.select("doc", "order", F.inline("runs"))
    # Line ids serve as the ranks by one line: any order of lines will do.
    suffixes = written(documents.select("doc", F.inline("lines"))
                       .withColumnRenamed("line", "rank"), "ranks")
    # A gap can only lie between documents' runs, so positions need not be renumbered.
    longest = runs.agg(F.max("size")).first()[0] or 0
    intervals, length = None, 1
    while length <= longest:
        # A run is known by the ranks of its first and of its last ``length`` lines.
        sized = runs.where(F.col("size").between(length, 2 * length - 1))
        last = suffixes.select("doc", F.col("at").alias("tail"), F.col("rank").alias("last"))
        level = (sized.join(suffixes.withColumnRenamed("rank", "first"), ["doc", "at"])
                 .withColumn("tail", F.col("at") + F.col("size") - length)
                 .join(last, ["doc", "tail"]).drop("tail"))
        intervals = level if intervals is None else intervals.unionByName(level)
        length *= 2
        if length <= longest:
            suffixes = _doubled(suffixes, length // 2)
    if intervals is None:
        return lines.select("doc", "at").limit(0)
    intervals = written(intervals, "intervals")
    first = intervals.groupBy("size", "first", "last").agg(
        F.min(F.struct("order", "doc", "at")).alias("kept"), F.count("at").alias("n")) \
        .where("n > 1")
    later = intervals.join(first, ["size", "first", "last"]).where(
        F.struct("order", "doc", "at") != F.col("kept"))
    return later.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1))
                        .alias("at")).distinct()


def delete_repeated_runs(df: DataFrame, order: str = "doc_id", text: str = "text",
                         least: int = MIN_WORDS) -> DataFrame:
    """Cut from every text the lines of later copies, and add ``deleted_lines`` (int).

    Documents count in the order of the whole number ``order``, nulls first.  Rows equal in
    order and text are one document delivered again: all get the same result.  A document
    that is a copy as a whole keeps its row with an empty text; a null text stays null.
    """
    key = F.md5(F.concat(F.coalesce(F.col(order).cast("string"), F.lit("")), F.lit("\n"),
                         F.col(text)).cast("binary"))
    df = df.drop("deleted_lines").withColumn("_doc", key)
    lines = df.where(F.col(text).isNotNull()).select(
        F.col("_doc").alias("doc"),
        F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))).alias("order"),
        F.posexplode(F.split(text, "\n", -1)).alias("at", "_line")).select(
        "doc", "order", "at", F.xxhash64("_line").alias("line"),
        F.regexp_count("_line", F.lit(r"\S+")).alias("words"))
    deleted = written(repeated_runs(lines, least).groupBy(F.col("doc").alias("_of")).agg(
        F.collect_list("at").alias("_deleted")), "deleted")
    left = F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_deleted"),
        lambda i: F.element_at("_lines", i + 1)), "\n")
    return (df.join(deleted, F.col("_doc") == F.col("_of"), "left")
            .withColumn("_lines", F.when(F.col("_deleted").isNotNull(), F.split(text, "\n", -1)))
            .withColumns({text: F.when(F.col("_deleted").isNull(), F.col(text)).otherwise(left),
                          "deleted_lines": F.coalesce(F.size("_deleted"), F.lit(0))})
            .drop("_doc", "_of", "_deleted", "_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that is left, and how many of its lines were deleted."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_runs(docs)
