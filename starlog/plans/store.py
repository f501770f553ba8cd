"""Staged tables of one rating dataset, from facts to the hold-out report.

The store is keyed by a fingerprint of its inputs, so every job on the same
input version shares the fact table, the split labels and the fitted models, and
a job restarted after a failure picks up the tables that were already finished.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.effects import (EFFECT_KEYS, MAX_SLOTS, EffectTables, attach_effects,
                                       fit_effects, grid_errors, prediction)
from starlog.operators.splits import covered_flag, sampled_flag
from starlog.session import work_root
from starlog.sources.facts import (DERIVED_COLUMNS, FACT_COLUMNS, FEATURE_COLUMNS, build_facts,
                                   with_derived)
from starlog.sources.tables import read_table, table_path
from starlog.storage import fingerprint, stage

# Split parameters: a 10% hold-out drawn with seed 1, then half of the rest for
# validation drawn with seed 2020.
HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 1
VALIDATION_FRACTION = 0.5
VALIDATION_SEED = 2020
# Default penalty grid: 2.0 to 5.0 in steps of 0.1, built from integers so the
# values are exact tenths.
DEFAULT_GRID = tuple(i / 10 for i in range(20, 51))
# The hold-out RMSE the project set out to beat.
TARGET_RMSE = 0.86490

MODEL_COLUMNS = ["rating_id", "user_id", "film_id", "stars", "genres", "year", "review_week"]

# What split tables store of a fact; MODEL_COLUMNS follow from these.
STORED_COLUMNS = ["user_id", "film_id", "stars", "rated_at", "genres", "year"]


def param_tag(values: Sequence[float]) -> str:
    return hashlib.sha1(",".join(repr(float(v)) for v in values).encode()).hexdigest()[:10]


def grid_chunks(grid: Sequence[float], size: int = MAX_SLOTS) -> list[list[float]]:
    grid = [float(g) for g in grid]
    return [grid[i:i + size] for i in range(0, len(grid), size)]


class RatingStore:
    """Facts, split labels, fitted effects, sweep curve and report of one dataset."""

    def __init__(self, spark: SparkSession, stage_dir: str,
                 build_facts_fn: Callable[[], DataFrame]):
        self.spark = spark
        self.dir = stage_dir.rstrip("/")
        self._build_facts = build_facts_fn

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "RatingStore":
        """Store over the rating log and catalogue tables of ``data_dir``."""
        paths = [table_path(data_dir, "film_ratings"), table_path(data_dir, "films")]
        stage_dir = f"{work_root(spark)}/starlog/tables-{fingerprint(spark, paths)}"

        def build() -> DataFrame:
            return build_facts(read_table(spark, data_dir, "film_ratings"),
                               read_table(spark, data_dir, "films"))
        return cls(spark, stage_dir, build)

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] = ()) -> DataFrame:
        return stage(self.spark, f"{self.dir}/{name}", build, partition_by)

    # -- facts and splits ---------------------------------------------------

    def facts(self) -> DataFrame:
        """Facts with features: the seven fact columns plus title_clean, year, review_week."""
        columns = [*FACT_COLUMNS, *FEATURE_COLUMNS]
        return with_derived(self.stage("facts", lambda: self._build_facts().select(
            *columns).drop(*DERIVED_COLUMNS))).select(*columns)

    def holdout_step(self) -> DataFrame:
        """Facts without titles, with ``sampled`` (10%, seed 1) and ``holdout`` (sampled and covered)."""
        def build() -> DataFrame:
            facts = self.facts()
            return facts.select(*STORED_COLUMNS, sampled_flag(
                facts, HOLDOUT_FRACTION, HOLDOUT_SEED).alias("sampled"))
        return with_derived(covered_flag(self.stage("split-sampled", build),
                                         materialize=self.materializer("split-holdout-coverage"))
                            .withColumnRenamed("covered", "holdout"))

    def labelled(self) -> DataFrame:
        """Every fact with ``split`` in train / validation / holdout, partitioned by split.

        It has the columns that models use, without titles.
        """
        def build() -> DataFrame:
            step = self.holdout_step()
            dev = step.where(~F.col("holdout"))
            flagged = dev.withColumn(
                "sampled", sampled_flag(dev, VALIDATION_FRACTION, VALIDATION_SEED))
            repaired = covered_flag(
                flagged, materialize=self.materializer("split-validation-coverage"))
            dev_labelled = repaired.withColumn(
                "split", F.when(F.col("covered"), "validation").otherwise("train"))
            hold = step.where(F.col("holdout")).withColumn("split", F.lit("holdout"))
            cols = [*STORED_COLUMNS, "split"]
            return dev_labelled.select(*cols).unionByName(hold.select(*cols))
        return with_derived(self.stage("split-labelled", build, partition_by=["split"]))

    def split_rows(self, *splits: str) -> DataFrame:
        return self.labelled().where(F.col("split").isin(*splits))

    @cached_property
    def train_mean(self) -> float:
        return float(self.split_rows("train").agg(F.avg("stars")).first()[0])

    # -- models --------------------------------------------------------------

    def materializer(self, prefix: str) -> Callable[[str, DataFrame], DataFrame]:
        def materialize(name: str, df: DataFrame) -> DataFrame:
            return self.stage(f"{prefix}/{name}", lambda: df)
        return materialize

    def fit(self, splits: Sequence[str], lams: Sequence[float], mu: float,
            label: str, upto: int | None = None) -> EffectTables:
        rows = self.split_rows(*splits)
        return fit_effects(rows, mu, lams, upto=upto,
                           materialize=self.materializer(f"fitted-{label}-{param_tag(lams)}"))

    def train_fit(self, grid: Sequence[float] = DEFAULT_GRID, upto: int | None = None
                  ) -> list[EffectTables]:
        """Fits on train for penalty 0 and every grid penalty, one array slot each.

        Penalty 0 (the unregularised model) rides along as the first slot, so the
        plain effects, the nested models and the sweep share one set of aggregates.
        """
        lams = [0.0] + [float(g) for g in grid if float(g) != 0.0]
        return [self.fit(["train"], chunk, self.train_mean, "train", upto)
                for chunk in grid_chunks(lams)]

    def slot_of(self, lam: float, grid: Sequence[float] = DEFAULT_GRID
                ) -> tuple[EffectTables, int]:
        """The train fit and slot holding one penalty (sign ignored)."""
        lam = abs(float(lam))
        if lam == 0.0 or lam in [abs(float(g)) for g in grid]:
            for model in self.train_fit(grid):
                if lam in model.lams:
                    return model, model.lams.index(lam)
        return self.fit(["train"], [lam], self.train_mean, "train"), 0

    def unregularised(self, upto: int | None = None) -> tuple[EffectTables, int]:
        """The first ``upto`` effects (default: all) fitted on train with penalty 0, and
        their slot; effects beyond these are not fitted."""
        return self.train_fit(upto=upto)[0], 0

    def with_effects(self, split: str, model: EffectTables) -> DataFrame:
        """The facts of a split with the effects of their keys.

        Their long text key follows from numbers, so it is made after the joins have moved these.
        """
        rows = self.split_rows(split).select(*STORED_COLUMNS, "review_week")
        return with_derived(attach_effects(rows, model))

    def nested_predictions(self) -> DataFrame:
        """Validation facts with ``p0`` .. ``p5``: mu plus the first k unregularised effects."""
        model, slot = self.unregularised()
        model = model.at_slot(slot)
        joined = self.with_effects("validation", model)
        preds = {f"p{k}": prediction(model, 0, k) for k in range(len(model.keys) + 1)}
        return joined.select("rating_id", "stars", *[c.alias(n) for n, c in preds.items()])

    def sweep(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Validation RMSE of the five-effect model at every penalty of the grid."""
        def build() -> DataFrame:
            rows = []
            val = self.split_rows("validation").select(*MODEL_COLUMNS)
            wanted = [float(g) for g in grid]
            for model in self.train_fit(grid):
                slots = [(i, lam) for i, lam in enumerate(model.lams)
                         if lam in wanted]
                if not slots:
                    continue
                scored, errors = grid_errors(val, model)
                aggs = [F.count(F.lit(1)).alias("_n")]
                for i, _ in slots:
                    err = errors[i]
                    aggs += [F.expr(f"sqrt(avg(({err}) * ({err}))) AS r{i}"),
                             F.expr(f"count({err}) AS c{i}")]
                res = scored.agg(*aggs).first()
                for i, lam in slots:
                    rows.append((lam, res[f"r{i}"], res[f"c{i}"], res["_n"] - res[f"c{i}"]))
            rows.sort(key=lambda r: wanted.index(r[0]))
            return self.spark.createDataFrame(
                rows, "lam double, rmse double, n_scored bigint, n_unscored bigint")
        return self.stage(f"sweep-{param_tag(grid)}", build)

    def best_lambda(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """One row: the penalty with the smallest RMSE (first on ties), and that RMSE."""
        return (self.sweep(grid).where(F.col("rmse").isNotNull())
                .orderBy("rmse", "lam").limit(1).select("lam", "rmse"))

    def chosen_lambda(self, grid: Sequence[float] = DEFAULT_GRID) -> float:
        row = self.best_lambda(grid).first()
        if row is None:
            raise ValueError("no penalty in the grid produced an RMSE")
        return float(row["lam"])

    def final_model(self, grid: Sequence[float] = DEFAULT_GRID) -> EffectTables:
        """Refit on train + validation at the chosen penalty, keeping the train mean.

        One metadata row beside the effect tables holds the mean, the penalty and the order
        of the keys.
        """
        row = self.stage(f"final-model-{param_tag(grid)}", lambda: self.spark.createDataFrame(
            [(self.train_mean, self.chosen_lambda(grid), [k for _, k in EFFECT_KEYS])],
            "mu double, lam double, keys array<string>").coalesce(1)).first()
        return self.fit(["train", "validation"], [row["lam"]], row["mu"], "dev")

    def holdout_predictions(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        model = self.final_model(grid)
        return self.with_effects("holdout", model).select(
            "rating_id", "stars", prediction(model, 0).alias("pred"))

    def report(self, target: float = TARGET_RMSE,
               grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Hold-out RMSE of the final model next to the target (two rows)."""
        def build() -> DataFrame:
            err = F.col("pred") - F.col("stars")
            rmse = self.holdout_predictions(grid).agg(F.sqrt(F.avg(err * err))).first()[0]
            return self.spark.createDataFrame(
                [(0, "Project objective", float(target), None),
                 (1, "Final model holdout", rmse,
                  None if rmse is None else rmse - float(target))],
                "step int, method string, rmse double, difference double")
        return self.stage(f"report-{param_tag([*grid, target])}", build)
