"""Write-once table staging on any Hadoop-compatible file system.

A staged table is a folder holding one or more *attempt* folders.  Each attempt is
written by a fresh Spark job into its own new folder; Spark's commit protocol
writes ``_SUCCESS`` only after every task has committed, so an attempt with that
marker is complete.  Readers take the first committed attempt.  Nothing is ever
overwritten or deleted: a job that dies half way leaves an attempt without the
marker, which readers ignore, and the rerun simply writes a new attempt.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The length of all files below a folder."""
    fs, hpath = _path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


# Up to so many files are listed on the driver, where each takes some calls into the JVM.
DRIVER_FILES = 200


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short id for the current version of some input paths.

    Made from the name, length and time of every file below them; folders have no
    reliable time on object stores.  Many files are added up in a Spark job, which reads
    their listing but not their content.
    """
    parts = []
    for p in paths:
        fs, hpath = _path(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        if fs.getContentSummary(hpath).getFileCount() > DRIVER_FILES:
            listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p)
            parts.append("{}:{}:{}".format(p, *listing.agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                         .cast("decimal(38,0)"))).first()))
            continue
        files, found = fs.listFiles(hpath, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def committed_attempts(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed attempt folders of a staged table, oldest commit first."""
    fs, hpath = _path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if not status.isDirectory():
            continue
        child = status.getPath()
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, SUCCESS)
        if fs.exists(marker):
            found.append((fs.getFileStatus(marker).getModificationTime(), child.toString()))
    return [p for _, p in sorted(found)]


def committed_path(spark: SparkSession, table_dir: str) -> str | None:
    attempts = committed_attempts(spark, table_dir)
    return attempts[0] if attempts else None


def write_attempt(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new attempt of a staged table and return its folder."""
    target = f"{table_dir}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def stage(spark: SparkSession, table_dir: str, build: Callable[[], DataFrame],
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Return the staged table at ``table_dir``, building and writing it only once."""
    path = committed_path(spark, table_dir)
    if path is None:
        write_attempt(build(), table_dir, partition_by)
        path = committed_path(spark, table_dir)
    return spark.read.parquet(path)


def read_attempts(spark: SparkSession, folder: str, paths: Sequence[str], schema: str) -> DataFrame:
    """Read committed attempts below ``folder`` together, in one scan, with the given columns.

    Their partition columns stay usable for pruning.  Attempts without rows are fine.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*names)


def read_committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a staged table, refusing one that was never completely written."""
    path = committed_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no completely written table at {table_dir}")
    return spark.read.parquet(path)


def child_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``, sorted by name."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(hpath)
             if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return sorted(names)
