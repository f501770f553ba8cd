"""Language identification in two steps: the family first, then the language within it.

Texts become normalised counts of hashed letter trigrams.  One linear support vector
machine per family finds the family; within it, one machine per pair of languages votes,
so each machine only has to tell two closely related languages apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, learning_rows
from starlog.llm.words import mix, slices

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "indic": "hi bn mr gu pa ur ne",
    "turkic": "tr az kk uz tk ky",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
DIMENSIONS = 2048
# Training documents per language, drawn by the hash of their id; the driver fits on them.
ROWS_PER_LANGUAGE = 1000


def trigram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix) for slices of a column: square roots of counts, of length 1.

    ASCII letters are lower-cased; digits and ASCII punctuation count as spaces.
    """
    letters = np.array([ord(chr(b).lower()) if chr(b).isalpha() else 32
                        for b in range(128)] + list(range(128, 256)), dtype=np.uint64)
    for part in slices(column):
        docs = len(part)
        v = np.concatenate([letters[part.data], np.full(2, 32, dtype=np.uint64)])
        gram = (v[:-2] << np.uint64(16)) | (v[1:-1] << np.uint64(8)) | v[2:]
        slot = (mix(gram) % np.uint64(DIMENSIONS)).astype(np.int64)
        row = np.repeat(np.arange(docs), np.diff(part.bounds))
        counts = np.zeros((docs, DIMENSIONS), dtype=np.float32)
        if len(row):
            counts = np.bincount(row * DIMENSIONS + slot, minlength=docs * DIMENSIONS) \
                .reshape(docs, DIMENSIONS).astype(np.float32)
        counts = np.sqrt(counts)
        length = np.sqrt((counts ** 2).sum(axis=1, keepdims=True))
        yield part.first, counts / np.maximum(length, 1)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 200,
                penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last one is the bias) of a linear machine with squared hinge loss.

    Both classes weigh the same.  Accelerated gradient descent; the loss is smooth.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * 2 + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead.astype(np.float32)))
        gradient = -2 * ((share * y * slack).astype(np.float32) @ x) + penalty * ahead
        new = ahead - rate * gradient
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


class LanguageModel(NamedTuple):
    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a confidence from 0 to 1."""
        x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
        margin = x @ self.family_weights
        best = margin.argmax(axis=1)
        names = np.empty(len(x), dtype=object)
        score = 1 / (1 + np.exp(-4 * margin[np.arange(len(x)), best]))
        for f, family in enumerate(self.families):
            rows = np.flatnonzero(best == f)
            languages = self.languages[family]
            votes = np.zeros((len(rows), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                sure = 1 / (1 + np.exp(-4 * (x[rows] @ self.pair_weights[
                    languages[a], languages[b]])))
                votes[:, a] += sure
                votes[:, b] += 1 - sure
            chosen = votes.argmax(axis=1)
            names[rows] = np.array(languages, dtype=object)[chosen]
            if len(languages) > 1:
                score[rows] *= votes[np.arange(len(rows)), chosen] / (len(languages) - 1)
        return names, score


def fit_languages(x: np.ndarray, lang: np.ndarray) -> LanguageModel:
    """Fit the family machines and one machine for each pair of related languages."""
    names = sorted(set(lang))
    family = np.array([FAMILY_OF.get(n, n) for n in lang])
    families = sorted(set(family))
    members = {f: [n for n in names if FAMILY_OF.get(n, n) == f] for f in families}
    weights = [fit_machine(x, family == f) for f in families]
    pairs = {}
    for group in members.values():
        for a, b in combinations(group, 2):
            rows = (lang == a) | (lang == b)
            pairs[a, b] = fit_machine(x[rows], lang[rows] == a)
    return LanguageModel(families, np.array(weights, dtype=np.float32).T, members, pairs)


def learn_languages(df: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most about ``per_language`` rows (doc_id, text, lang) of each language.

    Returns None if no row has a language.
    """
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(df.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items()
                           for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in trigram_counts(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, len(x)).cast(pa.string()),
                     pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary())],
                    ["lang", "x"])

    rows = (df.where(draw < share[F.col("lang")]).select("text", "lang")
            .mapInArrow(counted, "lang string, x binary").toArrow())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float16)
    return fit_languages(x.reshape(len(rows), DIMENSIONS).astype(np.float32),
                         np.array(rows["lang"].to_pylist()))


def identify_languages(df: DataFrame, model: LanguageModel | None, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` (all columns if not given).

    A text without letters is ``und`` with score 0, as is every text if there is no model.
    Columns of the added names are replaced.
    """
    kept = [c for c in (keep or df.columns) if c not in ("lang_pred", "score")]
    fields = {f.name: f for f in df.schema}
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in trigram_counts(batch.column("_text")):
                if shared.value is None:
                    names, score = np.full(len(x), "und", dtype=object), np.zeros(len(x))
                else:
                    names, score = shared.value.predict(x)
                worded = batch.column("_letters").slice(first, len(x)).to_numpy(
                    zero_copy_only=False).astype(bool)
                names = np.where(worded, names, "und")
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, len(x)) for c in kept],
                     pa.array(names, pa.string()), pa.array(np.where(worded, score, 0.0).astype(np.float64))],
                    [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in kept)
    return df.select(*kept, F.col(text).alias("_text"),
                     F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters")) \
        .mapInArrow(scored, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(learning_rows(F.col("doc_id"))))
    texts = docs.select("doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), "text")
    return identify_languages(texts, model, keep=["doc_id", "held_out"])
