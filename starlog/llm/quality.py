"""Text quality rules learned from labelled documents as a readable decision list.

Statistics of each text (repetition, symbols, capitals, ...) are measured once.  From
labelled documents, sequential covering grows one conjunction of thresholds after another,
prunes each on documents it was not grown on, and removes what it covers.  The list becomes
one ordered conditional expression, so scoring a corpus is ordinary Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, learning_rows
from starlog.llm.words import SPACED, byte_values, slices, windows, word_hashes

SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct",
          "n_lines", "n_capitals", "n_digits", "n_marks"]
# What rules compare: a count, alone or as a share of another.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}
# Labelled rows that rules are learned from, drawn by the hash of their id.
MAX_LABELLED = 12_000
MIN_PRECISION = 0.9
MIN_SUPPORT = 10
MAX_RULES = 12


def _byte_classes() -> np.ndarray:
    """Per byte: is it a character of a word, a symbol, a capital, a digit, another mark?"""
    out = np.zeros((256, 5), dtype=np.int64)
    out[:, 0] = SPACED & ((np.arange(256) & 0xC0) != 0x80)  # not a byte inside a character
    out[[ord(c) for c in "#*$%&|<>"], 1] = 1
    for b in range(33, 127):
        out[b, 2:] = chr(b).isupper(), chr(b).isdigit(), not chr(b).isalnum()
    return out


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    if len(words) <= width:
        return 0
    runs = windows(words, width)
    distinct, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(distinct) == len(runs):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    again = np.flatnonzero(times[which] > 1)
    edges[again] += 1
    edges[again + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all if not given) and the counts of each whole text.

    A null text counts as empty.  Columns named like a count are replaced.
    """
    kept = [c for c in (keep or df.columns) if c not in COUNTS]
    fields = {f.name: f.dataType.simpleString() for f in df.schema}
    values, classes = byte_values(SPACED), _byte_classes()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("_text")
            for part in slices(column):
                hashes, bounds = word_hashes(part, values)
                rows = np.zeros((len(part), len(COUNTS)), dtype=np.int64)
                rows[:, 0] = np.diff(bounds)
                sums = np.zeros((len(part.data) + 1, 5), dtype=np.int64)
                np.cumsum(classes[part.data], axis=0, out=sums[1:])
                rows[:, [1, 2, 7, 8, 9]] = np.diff(sums[part.bounds], axis=0)
                for i in range(len(part)):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    rows[i, 4] = repeated_words(words)
                    rows[i, 5] = len(np.unique(words))
                    rows[i, 6], rows[i, 3] = repeated_lines(
                        column[part.first + i].as_py() or "")
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(part.first, len(part)) for c in kept],
                     *[pa.array(rows[:, k]) for k in range(len(COUNTS))]], [*kept, *COUNTS])

    schema = ", ".join([*[f"`{c}` {fields[c]}" for c in kept], *[f"{c} bigint" for c in COUNTS]])
    return df.select(*kept, F.col(text).alias("_text")).mapInArrow(measured, schema)


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        v = x[self.measure]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self) -> Column:
        top, bottom = MEASURES[self.measure]
        value = F.col(top) / F.greatest(F.col(bottom), F.lit(1)) if bottom else F.col(top)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, [c.holds(x) for c in rule], np.ones(n, dtype=bool))


def grow(x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition that gains most information until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while (~bad[inside]).any() and len(rule) < 4:
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for name, v in x.items():
            for cut in np.unique(np.quantile(v[inside], np.linspace(0, 1, 65))):
                for above in (True, False):
                    now = inside & (v > cut if above else v <= cut)
                    p1, n1 = bad[now].sum(), now.sum()
                    if p1 and (g := p1 * (np.log2(p1 / n1) - np.log2(p / n))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        now = inside & best.holds(x)
        # Halfway to the nearest bad row, so that good rows near the cut stay outside.
        nearest = x[best.measure][now & bad]
        edge = nearest.min() if best.above else nearest.max()
        best = best._replace(threshold=float(best.threshold + edge) / 2)
        rule, inside = (*rule, best), inside & best.holds(x)
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules that reject bad rows, in order; each was right on rows it was not grown on."""
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    test = np.arange(len(bad)) % 3 == 0
    while len(rules) < MAX_RULES and bad[left & ~test].sum() >= MIN_SUPPORT:
        part = {k: v[left & ~test] for k, v in x.items()}
        rule = grow(part, bad[left & ~test])
        held = {k: v[left & test] for k, v in x.items()}

        def worth(candidate: Rule) -> float:
            inside = covers(candidate, held, int((left & test).sum()))
            p = bad[left & test][inside].sum()
            return (2 * p - inside.sum()) / max(inside.sum(), 1)

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        inside = covers(rule, x, len(bad)) & left
        if (1 + worth(rule)) / 2 < MIN_PRECISION or inside.sum() < MIN_SUPPORT:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false where a rule rejects."""
    out = None
    for rule in rules:
        test = reduce(lambda a, b: a & b, [c.column() for c in rule])
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def rules_from_labels(docs: DataFrame, labels: DataFrame,
                      max_rows: int = MAX_LABELLED) -> list[Rule]:
    """Learn from at most ``max_rows`` labelled documents: labels are (doc_id, quality 0 or 1)."""
    drawn = (labels.where(F.col("quality").isNotNull() & learning_rows(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (text_statistics(docs.join(F.broadcast(drawn), "doc_id"), keep=["doc_id", "_quality"])
            .toPandas().sort_values(["doc_id", *COUNTS]))
    rows = rows.sample(frac=1, random_state=0)
    x = {name: rows[a].to_numpy(float) / (rows[b].clip(lower=1).to_numpy(float) if b else 1)
         for name, (a, b) in MEASURES.items()}
    return learn_rules(x, rows["_quality"].to_numpy() == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document: fixed minimum standards, then learned rules."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, corpus_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(docs, keep=["doc_id"]).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"))
