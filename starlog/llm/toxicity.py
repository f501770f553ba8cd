"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters of other scripts and digits that stand for
letters become plain letters.  Lexicon entries are whole words or beginnings of words; an
Aho-Corasick automaton finds them all in one pass.  Phrases in which an entry is harmless
are excepted.  The sum of the weights is divided by the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, learning_rows

# Letters of other scripts that look like Latin ones, and characters used in place of letters.
LOOKALIKES = dict(zip("аеорсухіѕјԁһкмтвнαεορτυνικ", "aeopcyxisjdhkmtbhaeoptuvik")) \
    | dict(zip("0134578@$", "oieastbas"))
SHORTEST, LONGEST = 4, 12
# Labelled documents that the lexicon is learned from, drawn by the hash of their id.
MAX_TOXIC, MAX_CLEAN = 3000, 6000
MIN_DOCUMENTS, MIN_RATIO = 5, 8.0
# Added to the number of words, so that one word in a very short text isn't everything.
PADDING = 20
REJECTED = 0.7


class _Folding(dict):
    """Table for str.translate that is filled in as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        char = LOOKALIKES.get(char, char)
        self[code] = char if char.isalpha() else " "
        return self[code]


_folding = _Folding()


def fold(text: str | None) -> str:
    """Plain lower-case letters, with a space for all else and at both ends."""
    return f" {(text or '').translate(_folding)} "


def entries(words: set[str]) -> set[str]:
    """What can stand in the lexicon: " word " for a word, " beg" for a beginning."""
    return {f" {w} " for w in words} | {
        f" {w[:k]}" for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)}


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: frozenset[str]
    # The weight per word at which a text counts as toxic.
    limit: float


class Matcher:
    """The automaton of a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        if lexicon.weights:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Where words that match begin, each with its heaviest entry."""
        found: dict[int, float] = {}
        if self.lexicon.weights:
            for end, (length, weight) in self.automaton.iter(folded):
                begin = end - length + 2
                found[begin] = max(weight, found.get(begin, 0.0))
        return found

    def phrases(self, folded: str, begin: int) -> tuple[str, str]:
        """The word at ``begin`` with the word before it, and with the one after it."""
        end = folded.index(" ", begin)
        before = folded[max(0, begin - 40):begin].split()[-1:]
        after = folded[end:end + 40].split()[:1]
        word = folded[begin:end]
        return " ".join([*before, word]), " ".join([word, *after])

    def density(self, text: str | None) -> float:
        folded = fold(text)
        found = self.hits(folded)
        if self.lexicon.exceptions:
            found = {b: w for b, w in found.items()
                     if not self.lexicon.exceptions.intersection(self.phrases(folded, b))}
        return sum(found.values()) / (len(folded.split()) + PADDING) if found else 0.0

    def score(self, text: str | None) -> float:
        """0 to 1; REJECTED exactly at the limit."""
        density = self.density(text)
        return density / (density + self.lexicon.limit * (1 - REJECTED) / REJECTED)


def _weighted(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    ratio = (counts["toxic"] / (toxic + 1)) / ((counts["clean"] + 0.5) / (clean + 1))
    return {e: math.log(r) for e, r in zip(counts["entry"], ratio) if r >= MIN_RATIO}


def _count(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.sum("toxic").alias("toxic"),
                                  F.sum(1 - F.col("toxic")).alias("clean"))


def best_limit(density: list[float], toxic: list[int]) -> float:
    """The density that divides toxic from clean with the best balance (F1)."""
    rows = sorted(zip(density, toxic), reverse=True)
    total, hit, best, limit = sum(toxic), 0, 0.0, None
    for k, (d, t) in enumerate(rows, 1):
        hit += t
        if d > 0 and (k == len(rows) or rows[k][0] < d) and 2 * hit / (total + k) > best:
            following = rows[k][0] if k < len(rows) else 0.0
            best, limit = 2 * hit / (total + k), (d + following) / 2
    return limit or 1.0


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from labelled documents: labels are (doc_id, toxic 0 or 1).

    Two thirds of the drawn documents give the entries and exceptions, the rest the limit.
    Without toxic documents the lexicon is empty and every score is 0.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & learning_rows(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    draw = [F.xxhash64("doc_id", F.lit("toxicity")), F.col("doc_id")]
    drawn = known.where("toxic = 1").orderBy(*draw).limit(MAX_TOXIC).unionAll(
        known.where("toxic = 0").orderBy(*draw).limit(MAX_CLEAN))
    # At most MAX_TOXIC + MAX_CLEAN ids are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))).cache()

    @F.pandas_udf("array<string>")
    def listed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: list(entries(set(fold(t).split()))))

    source = texts.where("part > 0")
    totals = source.groupBy().agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = totals[0] or 0, totals[1] or 0
    counts = _count(source.select("toxic", F.explode(listed("text")).alias("entry")), "entry")
    frequent = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (
        F.col("toxic") / (toxic + 1) >= MIN_RATIO * (F.col("clean") + 0.5) / (clean + 1)))
    lexicon = Lexicon(_weighted(frequent.toPandas(), toxic, clean), frozenset(), 1.0)

    @F.pandas_udf("array<string>")
    def around(text: pd.Series) -> pd.Series:
        matcher = Matcher(lexicon)

        def phrases(t: str) -> list[str]:
            folded = fold(t)
            return list({p for b in matcher.hits(folded) for p in matcher.phrases(folded, b)
                         if " " in p})
        return text.map(phrases)

    near = _count(source.select("toxic", F.explode(around("text")).alias("phrase")), "phrase")
    harmless = near.where((F.col("clean") >= MIN_DOCUMENTS)
                          & (F.col("toxic") / (toxic + 1) <= F.col("clean") / (clean + 1)))
    lexicon = lexicon._replace(exceptions=frozenset(r[0] for r in
                                                    harmless.select("phrase").collect()))

    @F.pandas_udf("double")
    def density(text: pd.Series) -> pd.Series:
        return text.map(Matcher(lexicon).density)

    rest = texts.where("part = 0").select("toxic", density("text").alias("density")).collect()
    texts.unpersist()
    return lexicon._replace(limit=best_limit([r[1] for r in rest], [r[0] for r in rest]))


def toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) for every whole text.

    A null or empty text scores 0.  Columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(shared.value)
        for batch in batches:
            yield pd.Series([matcher.score(t) for t in batch], dtype=float)

    return df.withColumn("score", score(text)).withColumn(
        "predicted", (F.col("score") >= REJECTED).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, corpus_table(spark, data_dir, "labels"))
    return toxicity(docs, lexicon).select(
        "doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), "score", "predicted")
