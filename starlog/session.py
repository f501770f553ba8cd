"""Session settings and the shared work folder.

Every staged table (facts, split labels, effect tables, reports) lives under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage (HDFS, S3, ABFS, ...); the library only reads it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# conversion and skew-join splitting matter for the hot film), UTC session time,
# and streaming state in RocksDB on local disk with changelog checkpoints, so the
# per-(user, film) state of the streaming jobs need not fit in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starlog", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, taken from ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir`` (whose last
    path element is a per-context id, so its parent is used and staged tables
    survive a restart).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            root = ctx_dir.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "where staged tables can be written")
    return root.rstrip("/")
