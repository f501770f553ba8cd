"""Prediction error metrics, computed in one aggregate each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_rmse(pred: Column, obs: Column) -> Column:
    """RMSE that is NULL as soon as one prediction is missing."""
    err = pred - obs
    return F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err * err)))


def scored_metrics(pred: Column, obs: Column) -> list[Column]:
    """RMSE, squared correlation and MAE over rows with a prediction, plus counts.

    r2 is NULL when either side has zero variance (a constant prediction).
    """
    err = pred - obs
    obs_scored = F.when(pred.isNotNull(), obs)
    r2 = F.try_divide(F.pow(F.covar_pop(pred, obs_scored), 2),
                      F.var_pop(pred) * F.var_pop(obs_scored))
    return [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        r2.alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(pred).alias("n_scored"),
        (F.count(F.lit(1)) - F.count(pred)).alias("n_unscored"),
    ]


def regression_metrics(df: DataFrame, pred: str = "pred", obs: str = "stars",
                       by: list[str] | None = None) -> DataFrame:
    cols = scored_metrics(F.col(pred), F.col(obs))
    return df.groupBy(*(by or [])).agg(*cols)
