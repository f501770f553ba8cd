"""Saving and restoring a fitted effect model as plain Parquet tables.

Layout of a model folder::

    effects/<name>/attempt=*/   one table per effect: key, n, b (array, one slot per lam)
    labels/attempt=*/           split labels (rating_id, split) the model was built from
    meta/attempt=*/             one row: mu, lams, effect names, key columns, data path

The metadata row is written last, so a folder without committed metadata is a
partly written model and is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.operators.effects import EffectTables
from starlog.storage import committed_path, read_committed, write_attempt

META_SCHEMA = ("mu double, lams array<double>, names array<string>, keys array<string>, "
               "data_path string")


class IncompleteModelError(FileNotFoundError):
    """The model folder has no completely written metadata or effect table."""


def save_model(model: EffectTables, folder: str, labels: DataFrame | None = None,
               data_path: str | None = None) -> None:
    """Write the effect tables, then the labels, then the metadata row."""
    spark = model.tables[0].sparkSession
    for (name, _), table in zip(model.keys, model.tables):
        write_attempt(table, f"{folder}/effects/{name}")
    if labels is not None:
        write_attempt(labels, f"{folder}/labels")
    meta = spark.createDataFrame(
        [(float(model.mu), [float(x) for x in model.lams], [n for n, _ in model.keys],
          [k for _, k in model.keys], data_path)], META_SCHEMA)
    write_attempt(meta.coalesce(1), f"{folder}/meta")


def model_is_saved(spark: SparkSession, folder: str) -> bool:
    return committed_path(spark, f"{folder}/meta") is not None


def load_model(spark: SparkSession, folder: str) -> tuple[EffectTables, str | None]:
    """Restore a saved model (and the data path it recorded); refuse a partial one."""
    if not model_is_saved(spark, folder):
        raise IncompleteModelError(f"{folder} holds no completely written model")
    meta = read_committed(spark, f"{folder}/meta").first()
    tables = []
    for name in meta["names"]:
        try:
            tables.append(read_committed(spark, f"{folder}/effects/{name}"))
        except FileNotFoundError as err:
            raise IncompleteModelError(str(err)) from err
    model = EffectTables(mu=meta["mu"], lams=list(meta["lams"]),
                         keys=tuple(zip(meta["names"], meta["keys"])), tables=tables)
    return model, meta["data_path"]


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_committed(spark, f"{folder}/labels")
