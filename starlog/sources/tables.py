"""Typed readers for the stored tables.

Schemas are fixed here rather than inferred, so a malformed file fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILMS = "film_id bigint, title string, genres string"
FILM_RATINGS = ("user_id bigint, film_id bigint, stars double, rated_at bigint, "
                "loaded_at timestamp, feed string")
TEXT_LINES = "file_name string, line_no bigint, line string"
ARCHIVES = "path string, modified_at timestamp, length bigint, content binary"

SCHEMAS = {
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "rating_lines": TEXT_LINES,
    "film_lines": TEXT_LINES,
    "dataset_archives": ARCHIVES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a file stream (new files are picked up as they land)."""
    path = table_path(data_dir, name)
    # A file source wants a folder or a glob; a glob also matches a single file.
    glob = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(SCHEMAS[name]).parquet(glob)
