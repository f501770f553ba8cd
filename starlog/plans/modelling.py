"""Model jobs: splits, effects, predictions, metrics, tuning, refit and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.effects import EFFECT_KEYS, effects_long, predict
from starlog.operators.evaluation import scored_metrics, strict_rmse
from starlog.operators.splits import covered_flag, stratified_split as add_sampled
from starlog.plans.facts import FACTS_CTE
from starlog.plans.store import (DEFAULT_GRID, HOLDOUT_FRACTION, HOLDOUT_SEED, MODEL_COLUMNS,
                                 TARGET_RMSE, RatingStore, param_tag)
from starlog.sources.facts import FACT_COLUMNS, with_derived
from starlog.sources.model_files import load_model, model_is_saved, save_model
from starlog.storage import committed_path

# Names of the compared models, in the order they are built up.
MODEL_NAMES = (
    "Project objective",
    "Simple average",
    "Movie effects (b_i)",
    "Movie + User effects (b_u)",
    "Genre, movie, and user effect (b_g)",
    "Movie, User, Genre and Year effects (b_y)",
    "Movie, User, Genre, Year and Review Date effects (b_r)",
    "Regularised Movie, User, Genre, Year and Review Date effect",
)


def _store(spark: SparkSession, data_dir: str) -> RatingStore:
    return RatingStore.from_tables(spark, data_dir)


# -- splits -------------------------------------------------------------------

def _first_split(spark: SparkSession, data_dir: str, p: float = HOLDOUT_FRACTION,
                 seed: int = HOLDOUT_SEED) -> DataFrame:
    """Facts with ``sampled`` and ``covered`` for one stratified split and its repair.

    The default split is the hold-out step of the store, written once and shared.
    """
    store = _store(spark, data_dir)
    if (p, seed) == (HOLDOUT_FRACTION, HOLDOUT_SEED):
        return store.holdout_step().withColumnRenamed("holdout", "covered")
    return covered_flag(add_sampled(store.facts(), p, seed))


def stratified_split(spark: SparkSession, data_dir: str, p: float = HOLDOUT_FRACTION,
                     seed: int = HOLDOUT_SEED) -> DataFrame:
    """Seeded stratified sample of the facts: ``sampled`` marks the test side."""
    return _first_split(spark, data_dir, p, seed).select("rating_id", "sampled")


def covered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled facts whose user and film both occur on the unsampled side."""
    return _first_split(spark, data_dir).where("covered") \
        .select("rating_id", "user_id", "film_id")


def uncovered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled facts that coverage repair moves back: an unseen user or film."""
    return _first_split(spark, data_dir).where(F.col("sampled") & ~F.col("covered")) \
        .select("rating_id", "user_id", "film_id")


def coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its side after one repair pass: 'test' or 'train'."""
    return _first_split(spark, data_dir).select(
        "rating_id", F.when(F.col("covered"), "test").otherwise("train").alias("side"))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact labelled train, validation or holdout (written once, then reused)."""
    return _store(spark, data_dir).labelled().select("rating_id", "split")


# -- unregularised effects ----------------------------------------------------

def _effect(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    idx = [n for n, _ in EFFECT_KEYS].index(name)
    model, slot = _store(spark, data_dir).unregularised(upto=idx + 1)
    key = model.keys[idx][1]
    return model.tables[idx].select(key, "n", F.col("b")[slot].alias("effect"))


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per film on the train split."""
    return _effect(spark, data_dir, "item")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per user on the train split, after the film effect."""
    return _effect(spark, data_dir, "user")


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per whole genre string, after film and user effects."""
    return _effect(spark, data_dir, "genres")


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per release year, after film, user and genre effects."""
    return _effect(spark, data_dir, "year")


def week_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per review week, after the other four effects."""
    return _effect(spark, data_dir, "week")


def regularized_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """All five effects on train, each shrunk by ``lam``, as (effect, key, n, value)."""
    model, slot = _store(spark, data_dir).slot_of(lam)
    return effects_long(model, slot)


# -- nested models on validation ---------------------------------------------

def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train mean as the prediction for every validation fact."""
    store = _store(spark, data_dir)
    return store.split_rows("validation").select(
        "rating_id", F.lit(store.train_mean).alias("pred"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the six nested models k = 0..5 (k effects added)."""
    nested = _store(spark, data_dir).nested_predictions()
    k_max = len(EFFECT_KEYS)
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"p{k}").alias("pred"))
                      for k in range(k_max + 1)])
    return nested.select("rating_id", F.inline(pairs)).select("k", "rating_id", "pred")


def _per_k(row_cols: dict[int, list], names: list[str], spark: SparkSession,
           nested: DataFrame) -> DataFrame:
    structs = [F.struct(F.lit(k).alias("k"), *cols) for k, cols in row_cols.items()]
    return nested.agg(F.array(*structs).alias("_a")).select(F.inline("_a")).select("k", *names)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict validation RMSE of each nested model (NULL if any prediction is missing)."""
    nested = _store(spark, data_dir).nested_predictions()
    cols = {k: [strict_rmse(F.col(f"p{k}"), F.col("stars")).alias("rmse")]
            for k in range(len(EFFECT_KEYS) + 1)}
    return _per_k(cols, ["rmse"], spark, nested)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, r2, MAE and scored/unscored counts of each nested model on validation."""
    nested = _store(spark, data_dir).nested_predictions()
    cols = {k: scored_metrics(F.col(f"p{k}"), F.col("stars"))
            for k in range(len(EFFECT_KEYS) + 1)}
    return _per_k(cols, ["rmse", "r2", "mae", "n_scored", "n_unscored"], spark, nested)


# -- tuning, refit, hold-out --------------------------------------------------

def lambda_sweep(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Validation RMSE of the regularised five-effect model for every penalty."""
    return _store(spark, data_dir).sweep(grid)


def best_lambda(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """The penalty with the lowest validation RMSE (smallest penalty on ties)."""
    return _store(spark, data_dir).best_lambda(grid)


def final_model(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Effects refitted on train + validation at the chosen penalty, train mean kept."""
    return effects_long(_store(spark, data_dir).final_model(grid))


def holdout_predictions(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Final-model predictions for every hold-out fact."""
    return _store(spark, data_dir).holdout_predictions(grid).select("rating_id", "pred")


def holdout_report(spark: SparkSession, data_dir: str, target: float = TARGET_RMSE,
                   grid=DEFAULT_GRID) -> DataFrame:
    """End to end: facts, split, sweep, refit and the hold-out RMSE against the target."""
    return _store(spark, data_dir).report(target, grid)


def _comparison_rows(store: RatingStore, target: float, grid) -> list[tuple]:
    nested = store.nested_predictions()
    aggs = [strict_rmse(F.col("p0"), F.col("stars")).alias("s1")]
    for k in range(1, len(EFFECT_KEYS) + 1):
        err = F.col(f"p{k}") - F.col("stars")
        aggs.append(F.sqrt(F.avg(err * err)).alias(f"s{k + 1}"))
    row = nested.agg(*aggs).first()
    best = store.best_lambda(grid).first()
    rmses = [float(target)] + [row[f"s{s}"] for s in range(1, 7)] + \
        [None if best is None else best["rmse"]]
    return [(step, MODEL_NAMES[step], r,
             None if step == 0 or r is None else r - float(target))
            for step, r in enumerate(rmses)]


def model_comparison(spark: SparkSession, data_dir: str, target: float = TARGET_RMSE,
                     grid=DEFAULT_GRID) -> DataFrame:
    """The target and each model's validation RMSE with its distance from the target.

    Six nested RMSEs come from one aggregate over the validation predictions and
    the regularised one from the sweep; the result is eight rows.
    """
    rows = _comparison_rows(_store(spark, data_dir), target, grid)
    return spark.createDataFrame(rows, "step int, method string, rmse double, difference double")


def _gains(rows: list[tuple]) -> dict[int, float | None]:
    """Each fitted model's RMSE gain over the simple average (step 1), by step."""
    base = rows[1][2]
    return {step: None if base in (None, 0) or r is None else (base - r) / base
            for step, _, r, _ in rows[2:]}


def relative_improvement(spark: SparkSession, data_dir: str, target: float = TARGET_RMSE,
                         grid=DEFAULT_GRID) -> DataFrame:
    """Each model's RMSE gain over the simple average, as a fraction."""
    rows = _comparison_rows(_store(spark, data_dir), target, grid)
    gains = _gains(rows)
    return spark.createDataFrame([(step, method, gains[step]) for step, method, _, _ in rows[2:]],
                                 "step int, method string, gain double")


def comparison_table(spark: SparkSession, data_dir: str, target: float = TARGET_RMSE,
                     grid=DEFAULT_GRID, digits: int = 6) -> DataFrame:
    """The model comparison as a printed results table.

    RMSE and difference are rounded half to even to ``digits`` places and written
    in fixed notation; the gain over the simple average is a percentage with two
    decimals.  Missing values stay NULL rather than becoming text.
    """
    rows = _comparison_rows(_store(spark, data_dir), target, grid)
    gains = _gains(rows)
    table = spark.createDataFrame(
        [(step, method, r, d, gains.get(step)) for step, method, r, d in rows],
        "step int, method string, rmse double, difference double, gain double")
    fixed = f"%.{digits}f"

    def text(value, fmt: str):
        return F.when(value.isNotNull(), F.format_string(fmt, value))

    return table.select(
        "step", "method",
        text(F.bround("rmse", digits), fixed).alias("rmse"),
        text(F.bround("difference", digits), fixed).alias("difference"),
        text(F.bround(F.col("gain") * 100, 2), "%.2f%%").alias("improvement"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the development data as text for readers, with a comma every three digits."""
    sizes = _store(spark, data_dir).split_rows("train", "validation").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(FACT_COLUMNS)).alias("n_columns"),
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("film_id").alias("n_films"))
    cells = (F.col("n_users") * F.col("n_films")).cast("decimal(20,0)")
    sizes = sizes.withColumn("million_cells", F.bround(cells / 1000000).cast("bigint"))
    return sizes.select(*[F.format_number(c, 0).alias(c) for c in sizes.columns])


def model_roundtrip(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Save the final model with its split, restore it in a fresh session, score hold-out.

    The saved folder is written once per input version; restoring reads only the
    saved tables and the hold-out partition of the labelled facts they point at.
    """
    store = _store(spark, data_dir)
    folder = f"{store.dir}/saved-model-{param_tag(grid)}"
    if not model_is_saved(spark, folder):
        labelled = store.labelled()
        save_model(store.final_model(grid), folder,
                   labels=labelled.select("rating_id", "split"),
                   data_path=committed_path(spark, f"{store.dir}/split-labelled"))
    return restore_and_score(spark.newSession(), folder)


def restore_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """In the given session, load a saved model and score the hold-out facts it names."""
    model, data_path = load_model(spark, folder)
    hold = with_derived(spark.read.parquet(data_path).where(F.col("split") == "holdout"))
    return predict(hold.select(*MODEL_COLUMNS), model).select("rating_id", "pred")


# -- DuckDB SQL stating each result, used to check the jobs --------------------

def _split_cte(source: str, out: str, p: float, seed: int) -> str:
    """CTE ``out``: rows of ``source`` with ``sampled`` from a stratified split."""
    return f"""
{out}_q AS (SELECT list_sort(list_distinct(
              quantile_cont(stars, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {source}),
{out}_s AS (
  SELECT s.*, len(list_filter(list_slice(q.b, 2, len(q.b) - 1), lambda x: s.stars > x)) AS stratum
  FROM {source} s CROSS JOIN {out}_q q),
{out} AS (
  SELECT * EXCLUDE (rn, n_stratum, stratum),
         rn <= ceil(CAST(n_stratum AS DOUBLE) * CAST({p} AS DOUBLE)) AS sampled
  FROM (SELECT *, row_number() OVER (PARTITION BY stratum
                                     ORDER BY md5('{seed}:' || rating_id), rating_id) AS rn,
               count(*) OVER (PARTITION BY stratum) AS n_stratum
        FROM {out}_s))"""


def _covered_cte(source: str, out: str) -> str:
    return f"""
{out} AS (
  SELECT *, sampled
            AND user_id IN (SELECT user_id FROM {source} WHERE NOT sampled)
            AND film_id IN (SELECT film_id FROM {source} WHERE NOT sampled) AS covered
  FROM {source})"""


_FEATURE_COLS = ("rating_id, user_id, film_id, stars, rated_at, title, genres, "
                 "title_clean, year, review_week")

SPLIT_CTE = f"""{FACTS_CTE},
{_split_cte('features', 'step1', HOLDOUT_FRACTION, HOLDOUT_SEED)},
{_covered_cte('step1', 'step1c')},
dev AS (SELECT {_FEATURE_COLS} FROM step1c WHERE NOT covered),
{_split_cte('dev', 'step2', 0.5, 2020)},
{_covered_cte('step2', 'step2c')},
labelled AS (
  SELECT {_FEATURE_COLS}, CASE WHEN covered THEN 'validation' ELSE 'train' END AS split
  FROM step2c
  UNION ALL
  SELECT {_FEATURE_COLS}, 'holdout' AS split FROM step1c WHERE covered),
mu AS (SELECT avg(stars) AS mu FROM labelled WHERE split = 'train')"""

_KEYS = (("e1", "film_id"), ("e2", "user_id"), ("e3", "genres"), ("e4", "year"),
         ("e5", "review_week"))
_EFFECT_NAMES = ("item", "user", "genres", "year", "week")


def _effects_cte(prefix: str, fit: str, lams: str) -> str:
    """CTEs ``{prefix}e1`` .. ``{prefix}e5`` (lam, k, n, b): sequential shrunken effects."""
    cols = "lam, film_id, user_id, genres, year, review_week, stars"
    parts = [f"""
{prefix}r0 AS (SELECT l.lam, f.film_id, f.user_id, f.genres, f.year, f.review_week, f.stars,
                    f.stars - mu.mu AS r
             FROM {fit} f CROSS JOIN mu CROSS JOIN {lams} l)"""]
    for j, (e, key) in enumerate(_KEYS):
        parts.append(f"""
{prefix}{e} AS (SELECT lam, {key} AS k, count(*) AS n, sum(r) / (count(*) + abs(lam)) AS b
             FROM {prefix}r{j} GROUP BY lam, {key})""")
        if j + 1 < len(_KEYS):
            parts.append(f"""
{prefix}r{j + 1} AS (SELECT {', '.join('x.' + c for c in cols.split(', '))}, x.r - e.b AS r
             FROM {prefix}r{j} x JOIN {prefix}{e} e
               ON e.lam = x.lam AND e.k IS NOT DISTINCT FROM x.{key})""")
    return ",".join(parts)


def _scored_cte(prefix: str, rows: str, lams: str, out: str) -> str:
    """CTE ``out`` (rating_id, stars, lam, p0..p5): mu plus the first k effects."""
    joins = "\n".join(
        f"  LEFT JOIN {prefix}{e} {e} ON {e}.lam = l.lam AND {e}.k IS NOT DISTINCT FROM v.{key}"
        for e, key in _KEYS)
    sums, preds = "mu.mu", ["mu.mu AS p0"]
    for j, (e, _) in enumerate(_KEYS):
        sums = f"{sums} + {e}.b"
        preds.append(f"{sums} AS p{j + 1}")
    return f"""
{out} AS (
  SELECT v.rating_id, v.stars, l.lam, {', '.join(preds)}
  FROM {rows} v CROSS JOIN mu CROSS JOIN {lams} l
{joins})"""


_TRAIN_FIT = f"""{SPLIT_CTE},
train AS (SELECT * FROM labelled WHERE split = 'train'),
validation AS (SELECT * FROM labelled WHERE split = 'validation'),
lam0 AS (SELECT CAST(0.0 AS DOUBLE) AS lam),
{_effects_cte('u', 'train', 'lam0')},
{_scored_cte('u', 'validation', 'lam0', 'nested')}"""

_SWEEP = f"""{SPLIT_CTE},
train AS (SELECT * FROM labelled WHERE split = 'train'),
validation AS (SELECT * FROM labelled WHERE split = 'validation'),
grid AS (SELECT CAST(i AS DOUBLE) / 10 AS lam FROM range(20, 51) t(i)),
{_effects_cte('g', 'train', 'grid')},
{_scored_cte('g', 'validation', 'grid', 'gscored')},
sweep AS (SELECT lam, sqrt(avg((p5 - stars) * (p5 - stars))) AS rmse,
                 count(p5) AS n_scored, count(*) - count(p5) AS n_unscored
          FROM gscored GROUP BY lam),
best AS (SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)"""

FINAL_MODEL_CTE = f"""{_SWEEP},
devrows AS (SELECT * FROM labelled WHERE split IN ('train', 'validation')),
holdout AS (SELECT * FROM labelled WHERE split = 'holdout'),
chosen AS (SELECT lam FROM best),
{_effects_cte('f', 'devrows', 'chosen')},
{_scored_cte('f', 'holdout', 'chosen', 'hscored')}"""


def _effects_long(prefix: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS effect, CAST(k AS VARCHAR) AS key, n, b AS value FROM {prefix}{e}"
        for name, (e, _) in zip(_EFFECT_NAMES, _KEYS))


STRATIFIED_SPLIT_SQL = f"""WITH {FACTS_CTE},
{_split_cte('features', 'step1', HOLDOUT_FRACTION, HOLDOUT_SEED)}
SELECT rating_id, sampled FROM step1"""

_FIRST_SPLIT = f"""WITH {FACTS_CTE},
{_split_cte('features', 'step1', HOLDOUT_FRACTION, HOLDOUT_SEED)},
{_covered_cte('step1', 'step1c')}"""

COVERED_ROWS_SQL = f"""{_FIRST_SPLIT}
SELECT rating_id, user_id, film_id FROM step1c WHERE covered"""

UNCOVERED_ROWS_SQL = f"""{_FIRST_SPLIT}
SELECT rating_id, user_id, film_id FROM step1c WHERE sampled AND NOT covered"""

COVERAGE_REPAIR_SQL = f"""{_FIRST_SPLIT}
SELECT rating_id, CASE WHEN covered THEN 'test' ELSE 'train' END AS side FROM step1c"""

THREE_WAY_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT rating_id, split FROM labelled"

MEAN_BASELINE_SQL = f"""WITH {SPLIT_CTE}
SELECT rating_id, mu AS pred FROM labelled CROSS JOIN mu WHERE split = 'validation'"""

ITEM_EFFECT_SQL = f"WITH {_TRAIN_FIT} SELECT k AS film_id, n, b AS effect FROM ue1"
USER_EFFECT_SQL = f"WITH {_TRAIN_FIT} SELECT k AS user_id, n, b AS effect FROM ue2"
GENRE_EFFECT_SQL = f"WITH {_TRAIN_FIT} SELECT k AS genres, n, b AS effect FROM ue3"
YEAR_EFFECT_SQL = f"WITH {_TRAIN_FIT} SELECT k AS year, n, b AS effect FROM ue4"
WEEK_EFFECT_SQL = f"WITH {_TRAIN_FIT} SELECT k AS review_week, n, b AS effect FROM ue5"

REGULARIZED_EFFECTS_SQL = f"WITH {_TRAIN_FIT} {_effects_long('u')}"

PREDICT_RATINGS_SQL = f"""WITH {_TRAIN_FIT}
""" + "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS k, rating_id, p{k} AS pred FROM nested" for k in range(6))


def _per_k_sql(select_one: str) -> str:
    return "\nUNION ALL\n".join(select_one.format(k=k) for k in range(6))


RMSE_SQL = f"""WITH {_TRAIN_FIT}
{_per_k_sql("SELECT CAST({k} AS INTEGER) AS k, CASE WHEN count(p{k}) = count(*) "
            "THEN sqrt(avg((p{k} - stars) * (p{k} - stars))) END AS rmse FROM nested")}"""

REGRESSION_METRICS_SQL = f"""WITH {_TRAIN_FIT}
{_per_k_sql(
    "SELECT CAST({k} AS INTEGER) AS k, sqrt(avg((p{k} - stars) * (p{k} - stars))) AS rmse, "
    "CASE WHEN var_pop(p{k}) = 0 OR var_pop(CASE WHEN p{k} IS NOT NULL THEN stars END) = 0 "
    "THEN NULL ELSE pow(covar_pop(p{k}, stars), 2) / (var_pop(p{k}) * "
    "var_pop(CASE WHEN p{k} IS NOT NULL THEN stars END)) END AS r2, "
    "avg(abs(p{k} - stars)) AS mae, count(p{k}) AS n_scored, "
    "count(*) - count(p{k}) AS n_unscored FROM nested")}"""

LAMBDA_SWEEP_SQL = f"WITH {_SWEEP} SELECT lam, rmse, n_scored, n_unscored FROM sweep"
BEST_LAMBDA_SQL = f"WITH {_SWEEP} SELECT lam, rmse FROM best"
FINAL_MODEL_SQL = f"WITH {FINAL_MODEL_CTE} {_effects_long('f')}"
HOLDOUT_PREDICTIONS_SQL = f"WITH {FINAL_MODEL_CTE} SELECT rating_id, p5 AS pred FROM hscored"

HOLDOUT_REPORT_SQL = f"""WITH {FINAL_MODEL_CTE}
SELECT CAST(0 AS INTEGER) AS step, 'Project objective' AS method,
       CAST({TARGET_RMSE} AS DOUBLE) AS rmse, CAST(NULL AS DOUBLE) AS difference
UNION ALL
SELECT 1, 'Final model holdout', sqrt(avg((p5 - stars) * (p5 - stars))),
       sqrt(avg((p5 - stars) * (p5 - stars))) - CAST({TARGET_RMSE} AS DOUBLE)
FROM hscored"""

_COMPARISON = f"""{_SWEEP},
lam0 AS (SELECT CAST(0.0 AS DOUBLE) AS lam),
{_effects_cte('u', 'train', 'lam0')},
{_scored_cte('u', 'validation', 'lam0', 'nested')},
comparison AS (
  SELECT CAST(0 AS INTEGER) AS step, CAST({TARGET_RMSE} AS DOUBLE) AS rmse
  UNION ALL
  SELECT 1, CASE WHEN count(p0) = count(*) THEN sqrt(avg((p0 - stars) * (p0 - stars))) END
  FROM nested
  UNION ALL
{_per_k_sql("  SELECT {k} + 1, sqrt(avg((p{k} - stars) * (p{k} - stars))) FROM nested")
  .split("UNION ALL", 1)[1]}
  UNION ALL
  SELECT 7, rmse FROM best),
names AS (SELECT * FROM (VALUES {', '.join(f"({i}, '{n}')" for i, n in enumerate(MODEL_NAMES))})
          t(step, method))"""

MODEL_COMPARISON_SQL = f"""WITH {_COMPARISON}
SELECT c.step, n.method, c.rmse,
       CASE WHEN c.step > 0 THEN c.rmse - CAST({TARGET_RMSE} AS DOUBLE) END AS difference
FROM comparison c JOIN names n ON n.step = c.step"""

RELATIVE_IMPROVEMENT_SQL = f"""WITH {_COMPARISON}
SELECT c.step, n.method,
       CASE WHEN b.rmse = 0 THEN NULL ELSE (b.rmse - c.rmse) / b.rmse END AS gain
FROM comparison c JOIN names n ON n.step = c.step
CROSS JOIN (SELECT rmse FROM comparison WHERE step = 1) b
WHERE c.step >= 2"""

COMPARISON_TABLE_SQL = f"""
SELECT m.step, m.method,
       CASE WHEN m.rmse IS NOT NULL THEN printf('%.6f', round_even(m.rmse, 6)) END AS rmse,
       CASE WHEN m.difference IS NOT NULL
            THEN printf('%.6f', round_even(m.difference, 6)) END AS difference,
       CASE WHEN g.gain IS NOT NULL
            THEN printf('%.2f%%', round_even(g.gain * 100, 2)) END AS improvement
FROM ({MODEL_COMPARISON_SQL}) m LEFT JOIN ({RELATIVE_IMPROVEMENT_SQL}) g ON g.step = m.step"""

# Restored predictions must equal the hold-out predictions of the live model.
MODEL_ROUNDTRIP_SQL = HOLDOUT_PREDICTIONS_SQL

DATASET_SUMMARY_SQL = f"""WITH {SPLIT_CTE},
s AS (SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT film_id) AS f
      FROM labelled WHERE split <> 'holdout')
SELECT format('{{:,}}', n) AS n_rows, '7' AS n_columns, format('{{:,}}', u) AS n_users,
       format('{{:,}}', f) AS n_films,
       format('{{:,}}', CAST(round_even(u * f / 1000000, 0) AS BIGINT)) AS million_cells
FROM s"""
