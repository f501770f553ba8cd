"""Histograms with fixed bin rules, empty bins kept.

Bins are centred on multiples of the width and closed on the right.  With ``lo``
and ``hi`` the smallest and largest value and width ``w`` (given, or
``(hi - lo) / (bins - 1)``, or 0.1 when all values are equal)::

    origin = w/2 + floor((lo - w/2) / w) * w
    bin    = max(0, ceil((x - origin) / w - 1e-8) - 1)

so a value on an edge falls into the lower bin.  Only ``lo`` and ``hi`` reach the
driver; counting is one partial aggregate, and the bin range is a distributed
``range`` joined to the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_EPS = 1e-8


def bin_rule(lo: float, hi: float, bins: int | None = None,
             width: float | None = None) -> tuple[float, float, int]:
    """(width, origin, last bin index) for a value range."""
    if width is None:
        width = (hi - lo) / (bins - 1) if hi != lo else 0.1
    origin = width / 2 + math.floor((lo - width / 2) / width) * width
    last = max(0, math.ceil((hi - origin) / width - EDGE_EPS) - 1)
    return width, origin, last


def bin_index(x: Column, width: float, origin: float) -> Column:
    return F.greatest(F.lit(0), F.ceil((x - F.lit(origin)) / F.lit(width) - F.lit(EDGE_EPS))
                      - 1).cast("int")


def histogram(values: DataFrame, value_col: str, bins: int | None = None,
              width: float | None = None, subject: str | None = None) -> DataFrame:
    """Rows (subject?, bin, left, right, n) over the non-NULL values of one column."""
    x = F.col(value_col)
    present = values.select(x.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = present.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    spark = values.sparkSession
    head = [F.lit(subject).alias("subject")] if subject is not None else []
    if stats is None or stats["lo"] is None:
        empty = spark.createDataFrame([], "bin int, left double, right double, n bigint")
        return empty.select(*head, "*")
    w, origin, last = bin_rule(stats["lo"], stats["hi"], bins, width)
    counts = present.groupBy(bin_index(F.col("_x"), w, origin).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(0, last + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    left = F.lit(origin) + F.col("bin") * F.lit(w)
    return out.select(*head, "bin", left.alias("left"), (left + F.lit(w)).alias("right"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def histogram_sql(values: str, value_expr: str, bins: int | None = None,
                  width: float | None = None, subject: str | None = None) -> str:
    """DuckDB SQL of the same rule over ``SELECT value_expr FROM values``."""
    w = (f"CAST({width!r} AS DOUBLE)" if width is not None else
         f"CASE WHEN hi = lo THEN CAST(0.1 AS DOUBLE) ELSE (hi - lo) / ({bins} - 1) END")
    head = f"'{subject}' AS subject, " if subject is not None else ""
    return f"""(WITH hv AS (SELECT CAST({value_expr} AS DOUBLE) AS x FROM {values}
                    WHERE {value_expr} IS NOT NULL),
     hs AS (SELECT min(x) AS lo, max(x) AS hi FROM hv),
     hw AS (SELECT lo, hi, {w} AS w FROM hs),
     ho AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin, hi FROM hw),
     hl AS (SELECT w, origin,
                   greatest(0, ceil((hi - origin) / w - 1e-8) - 1) AS last FROM ho),
     hb AS (SELECT greatest(0, ceil((x - origin) / w - 1e-8) - 1) AS bin FROM hv, ho),
     hc AS (SELECT bin, count(*) AS n FROM hb GROUP BY bin)
SELECT {head}CAST(g.i AS INTEGER) AS bin, origin + g.i * w AS left,
       origin + g.i * w + w AS right, CAST(coalesce(hc.n, 0) AS BIGINT) AS n
FROM hl CROSS JOIN LATERAL (SELECT i FROM range(0, CAST(hl.last AS BIGINT) + 1) t(i)) g
LEFT JOIN hc ON hc.bin = g.i)"""
