"""Repeatable stratified splits and coverage repair.

``stratified_split`` samples a fraction ``p`` of the rows.  Strata are the
intervals between the distinct 0, 25, 50, 75 and 100% quantiles of the outcome
(linear interpolation), closed on the right with the lowest value in the first.
Each stratum of n rows gives exactly ceil(n * p) rows: the first ones in the
order of md5(seed ':' row key), then the row key.  That order depends only on
values, never on partitioning or executor count.

Finding "the first k rows" per stratum does not sort the table.  md5 is uniform,
so the cut-off lies near the fraction k / n of the hash space: one aggregate counts
the rows below and inside a narrow window there, and only the rows inside are
ranked.  If a cut-off ever falls outside its window, row counts per hash prefix
(three hex digits, then four more) narrow it down instead.  Strata sizes and
quantile breaks come from the value counts of the outcome (a rating scale has few
values); an outcome with many distinct values falls back to numbering the sorted
values, which is exact and spreads over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.operators.ranking import with_positions

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def interpolated_quantiles(value_counts: Sequence[tuple[float, int]],
                           probs: Sequence[float] = QUANTILES) -> list[float]:
    """Exact quantiles (linear interpolation between order statistics) from value counts."""
    values = sorted(value_counts)
    n = sum(c for _, c in values)
    out = []
    for p in probs:
        pos = (n - 1) * p
        lower, higher = math.floor(pos), math.ceil(pos)
        lo_v = _order_stat(values, lower)
        hi_v = _order_stat(values, higher)
        out.append(lo_v if lower == higher else
                   (higher - pos) * lo_v + (pos - lower) * hi_v)
    return out


def _order_stat(values: Sequence[tuple[float, int]], index: int) -> float:
    seen = 0
    for v, c in values:
        seen += c
        if index < seen:
            return v
    return values[-1][0]


def strata_breaks(df: DataFrame, outcome: str, key: str) -> list[float]:
    """Distinct quantile breaks of the outcome (exact, linear interpolation).

    For outcomes with too many distinct values to count one by one: the values are
    range-partitioned and numbered in (value, key) order, so no task holds all of
    them and a value shared by many rows still spreads over many partitions.  Only
    the order statistics the quantiles interpolate between reach the driver.
    """
    values = df.where(F.col(outcome).isNotNull()).select(
        F.col(outcome).cast("double").alias("_v"), F.col(key).alias("_key"))
    n = values.count()
    if n == 0:
        return []
    wanted = sorted({i for p in QUANTILES
                     for i in (math.floor((n - 1) * p), math.ceil((n - 1) * p))})
    numbered = with_positions(values, [F.asc("_v"), F.asc("_key")], "_pos")
    stats = {int(r["_pos"]) - 1: float(r["_v"]) for r in
             numbered.where(F.col("_pos").isin([i + 1 for i in wanted])).collect()}
    out = []
    for p in QUANTILES:
        pos = (n - 1) * p
        lower, higher = math.floor(pos), math.ceil(pos)
        out.append(stats[lower] if lower == higher else
                   (higher - pos) * stats[lower] + (pos - lower) * stats[higher])
    return sorted(set(out))


MAX_VALUE_COUNTS = 10_000


def value_counts(df: DataFrame, outcome: str,
                 limit: int = MAX_VALUE_COUNTS) -> list[tuple[float, int]] | None:
    """Counts per distinct non-NULL outcome value, or None if there are more than ``limit``."""
    rows = (df.where(F.col(outcome).isNotNull()).groupBy(outcome).count()
            .limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    return [(float(r[0]), int(r[1])) for r in rows]


def stratum_of(outcome: Column, breaks: Sequence[float]) -> Column:
    """Stratum index: the number of inner breaks the value lies strictly above."""
    idx = F.lit(0)
    for b in breaks[1:-1]:
        idx = idx + F.when(outcome > F.lit(b), 1).otherwise(0)
    return idx


def sort_hash(seed: int, key: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def _cutoffs(df: DataFrame, quotas: dict[int, int]) -> dict[int, tuple[str, str]]:
    """For each stratum, the (hash, key) of its k-th smallest row.

    ``df`` has columns ``_stratum``, ``_h`` and ``_key``.
    """
    remaining = {s: k for s, k in quotas.items() if k > 0}
    if not remaining:
        return {}
    narrowed = df.where(F.col("_stratum").isin(list(remaining)))
    prefix_cond = {s: F.lit(True) for s in remaining}
    start = 1
    for width in (3, 4):
        piece = F.substring("_h", start, width)
        counts = (narrowed.withColumn("_p", piece)
                  .groupBy("_stratum", "_p").count().collect())
        by_stratum: dict[int, list[tuple[str, int]]] = {}
        for r in counts:
            by_stratum.setdefault(r["_stratum"], []).append((r["_p"], r["count"]))
        for s in remaining:
            running = 0
            for p, c in sorted(by_stratum.get(s, [])):
                if running + c >= remaining[s]:
                    remaining[s] -= running
                    prefix_cond[s] = prefix_cond[s] & (piece == F.lit(p))
                    break
                running += c
        cond = F.lit(False)
        for s in remaining:
            cond = cond | ((F.col("_stratum") == s) & prefix_cond[s])
        narrowed = narrowed.where(cond)
        start += width
    # The slice left is about n / 2^28 rows per stratum: rank it exactly.
    w = Window.partitionBy("_stratum").orderBy("_h", "_key")
    picks = (narrowed.withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") == F.element_at(
                 F.create_map(*[x for s, k in remaining.items()
                                for x in (F.lit(s), F.lit(k))]), F.col("_stratum")))
             .select("_stratum", "_h", "_key").collect())
    return {r["_stratum"]: (r["_h"], r["_key"]) for r in picks}


# Hash digits used to place the cut-off window; 8 hex digits = 32 bits.
_WINDOW_DIGITS = 8
_WINDOW_SPACE = 16 ** _WINDOW_DIGITS


def _window_cutoffs(df: DataFrame, quotas: dict[int, int],
                    sizes: dict[int, int]) -> dict[int, tuple[str, str]]:
    """k-th smallest (hash, key) per stratum, looked for near where it must lie.

    md5 is uniform, so the k-th smallest of n hashes sits close to the fraction
    k / n of the hash space.  One aggregate counts, per stratum, the rows below a
    window six standard deviations wide around that point and the rows inside
    it; a second ranks only the rows inside.  A stratum whose cut-off falls
    outside its window (practically never) is resolved by the prefix-count search.
    """
    wanted = {s: k for s, k in quotas.items() if k > 0}
    if not wanted:
        return {}
    bounds = {}
    for s, k in wanted.items():
        n = sizes[s]
        u = k / n
        delta = 6 * math.sqrt(u * (1 - u) / n) + 8 / n
        lo = max(0, math.floor((u - delta) * _WINDOW_SPACE))
        hi = min(_WINDOW_SPACE, math.ceil((u + delta) * _WINDOW_SPACE))
        bounds[s] = (f"{lo:0{_WINDOW_DIGITS}x}",
                     None if hi >= _WINDOW_SPACE else f"{hi:0{_WINDOW_DIGITS}x}")
    prefix = F.substring("_h", 1, _WINDOW_DIGITS)
    below = F.lit(False)
    inside = F.lit(False)
    for s, (lo, hi) in bounds.items():
        here = F.col("_stratum") == s
        below = below | (here & (prefix < F.lit(lo)))
        upper = F.lit(True) if hi is None else prefix < F.lit(hi)
        inside = inside | (here & (prefix >= F.lit(lo)) & upper)
    counts = {r["_stratum"]: (r["below"], r["inside"]) for r in
              df.groupBy("_stratum").agg(F.count(F.when(below, 1)).alias("below"),
                                         F.count(F.when(inside, 1)).alias("inside")).collect()}
    found, missed = {}, {}
    for s, k in wanted.items():
        b, w = counts.get(s, (0, 0))
        if b < k <= b + w:
            found[s] = k - b
        else:
            missed[s] = k
    cut: dict[int, tuple[str, str]] = {}
    if found:
        rank = Window.partitionBy("_stratum").orderBy("_h", "_key")
        pick = F.element_at(F.create_map(*[x for s, r in found.items()
                                           for x in (F.lit(s), F.lit(r))]), F.col("_stratum"))
        rows = (df.where(inside & F.col("_stratum").isin(list(found)))
                .withColumn("_rn", F.row_number().over(rank))
                .where(F.col("_rn") == pick).select("_stratum", "_h", "_key").collect())
        cut.update({r["_stratum"]: (r["_h"], r["_key"]) for r in rows})
    if missed:
        cut.update(_cutoffs(df, missed))
    return cut


def sampled_flag(df: DataFrame, p: float, seed: int, outcome: str = "stars",
                 key: str = "rating_id") -> Column:
    """Boolean column: is the row on the sampled (test) side of a stratified split.

    Runs two or three small aggregate jobs over ``df`` (value counts of the
    outcome, then the cut-off window) and returns an expression that needs no join.
    """
    counts = value_counts(df, outcome)
    if counts is not None:
        if not counts:
            return F.lit(False)
        breaks = sorted(set(interpolated_quantiles(counts)))
        sizes: dict[int, int] = {}
        for v, c in counts:
            s = sum(1 for b in breaks[1:-1] if v > b)
            sizes[s] = sizes.get(s, 0) + c
    else:
        breaks = strata_breaks(df, outcome, key)
        sizes = None
    stratum = stratum_of(F.col(outcome), breaks)
    keyed = df.where(F.col(outcome).isNotNull()).select(
        stratum.alias("_stratum"), sort_hash(seed, F.col(key)).alias("_h"),
        F.col(key).alias("_key"))
    if sizes is None:
        sizes = {r["_stratum"]: r["count"] for r in keyed.groupBy("_stratum").count().collect()}
    quotas = {s: int(math.ceil(n * p)) for s, n in sizes.items()}
    cut = _window_cutoffs(keyed, quotas, sizes)
    # Hashes are equally long, so hash and key compare as one text, and each row is hashed once.
    last = F.lit(None).cast("string")
    for s, (ch, ck) in cut.items():
        last = F.when(stratum == s, F.lit(ch + str(ck))).otherwise(last)
    return F.coalesce(F.concat(sort_hash(seed, F.col(key)), F.col(key)) <= last, F.lit(False))


def stratified_split(df: DataFrame, p: float = 0.1, seed: int = 1, outcome: str = "stars",
                     key: str = "rating_id") -> DataFrame:
    """Add ``sampled``: true for the test side of a seeded stratified sample."""
    return df.withColumn("sampled", sampled_flag(df, p, seed, outcome, key))


def covered_flag(df: DataFrame, sampled_col: str = "sampled",
                 keys: Sequence[str] = ("user_id", "film_id"),
                 materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``covered``: a sampled row whose every key value occurs on the unsampled side.

    One pass against the unsampled side as it was before any repair.  Only sampled rows are
    looked up; the others cannot be covered and pass through no join.  They are looked up among
    the keys that lack an unsampled row.  These are few as a rule: once ``materialize(name, df)``
    has written them, their size is known, and they can be sent to the rows.
    """
    write = materialize or (lambda _, df: df)
    sampled = F.coalesce(F.col(sampled_col), F.lit(False))
    looked_up, covered = df.where(sampled), F.lit(True)
    for k in keys:
        unseen = write(f"unseen-{k}", df.groupBy(k).agg(F.every(sampled).alias(f"_unseen_{k}"))
                       .where(F.col(f"_unseen_{k}") & F.col(k).isNotNull()))
        looked_up = looked_up.join(unseen, k, "left")
        covered = covered & F.col(k).isNotNull() & F.col(f"_unseen_{k}").isNull()
    return looked_up.withColumn("covered", covered).select(*df.columns, "covered") \
        .unionByName(df.where(~sampled).withColumn("covered", F.lit(False)))


def repair_coverage(df: DataFrame, sampled_col: str = "sampled",
                    keys: Sequence[str] = ("user_id", "film_id")) -> DataFrame:
    """Add ``side``: 'test' for covered sampled rows, 'train' for all others."""
    return covered_flag(df, sampled_col, keys).withColumn(
        "side", F.when(F.col("covered"), "test").otherwise("train"))
