"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the stored tables (``films.parquet``,
``film_ratings.parquet``, ...).  Intermediate tables are staged once under the
session's ``spark.checkpoint.dir`` and reused by every later job on the same
input version.
"""
