"""Reading the corpus tables, and table-backed cut points for long plans."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.session import work_root
from starlog.storage import write_attempt


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder, read through Spark so any store works."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it reread, with a short lineage.

    An executor lost later costs nothing: the rows are on shared storage.
    """
    spark = df.sparkSession
    folder = f"{work_root(spark)}/starlog/corpus-{uuid.uuid4().hex}/{name}"
    return spark.read.schema(df.schema).parquet(write_attempt(df, folder))


@contextmanager
def bucketed(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """Write ``df`` to the shared work folder, dealt out by ``key``, and offer it for joins.

    Joins on ``key`` then move only the rows of the other side, however often they are made.
    The catalogue knows the table until the block ends.
    """
    spark = df.sparkSession
    mark = uuid.uuid4().hex
    table = f"{name}_{mark}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", f"{work_root(spark)}/starlog/corpus-{mark}/{name}")
     .saveAsTable(table, format="parquet"))
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def learning_rows(doc_id):
    """True for the two thirds of documents that models may learn labels from.

    The rest is held out, so that accuracy can be measured on it.  A null id is held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))
