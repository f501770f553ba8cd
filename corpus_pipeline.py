"""From raw documents to tokens: the stages that prepare a corpus for training.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
Its result is written as Parquet and read again, so a stage that fails is all that reruns.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.byte_bpe import token_digests
from starlog.llm.line_runs import delete_repeated_runs
from starlog.llm.mixing import in_mixed_order, mix_documents
from starlog.llm.near_duplicates import without_duplicates
from starlog.llm.tables import corpus_table, written
from starlog.llm.toxicity import learn_lexicon, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned lexicon finds toxic."""
    lexicon = learn_lexicon(docs, corpus_table(spark, data_dir, "labels"))
    return toxicity(docs, lexicon).where("predicted = 0").select(docs.columns)


def delete_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; every document stays.

    ``n_chars`` becomes the length of the text that is left.
    """
    left = delete_repeated_runs(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_duplicates(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the mixed stream of sources."""
    return in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and check that the tokens decode to the same text.

    Files are not read in the order in which they were written.  Sorting by ``slot`` and
    ``place`` gives the mixed stream again.
    """
    sized = docs.withColumn("bytes", F.octet_length("text"))
    tokens = written(token_digests(sized, keep=("source", "n_chars", "bytes")), "digests")
    return mix_documents(tokens, F.col("bytes")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "slot", "place")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", delete_repeats),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
