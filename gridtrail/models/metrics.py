"""Regression metrics as aggregates, computed where the predictions are.

RMSE is ``sqrt(mean(e^2))``; R-squared is ``1 - mean(e^2) / var_pop(label)``,
which equals Spark ML's ``RegressionEvaluator``.  Both are null without rows,
and R-squared is null when the labels are all equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def r2(error: Column, label: Column) -> Column:
    var = F.var_pop(label)
    return F.when(var > 0, F.lit(1.0) - F.avg(error * error) / var)


def regression_metrics(
    df: DataFrame,
    group_by: list[str],
    label: str = "label",
    prediction: str = "prediction",
    count_name: str = "n",
) -> DataFrame:
    """``group_by..., <count_name>, rmse, r2`` per group of predictions."""
    e = F.col(prediction) - F.col(label)
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias(count_name),
        rmse(e).alias("rmse"),
        r2(e, F.col(label)).alias("r2"),
    )


def metrics_for_groups(
    df: DataFrame,
    groups: list[dict[str, str]],
    label: str = "label",
    prediction: str = "prediction",
    count_name: str = "n",
) -> DataFrame:
    """Metrics for a fixed list of groups, one row per group even when it is empty.

    ``groups`` lists column-value assignments such as
    ``{"model": "forest", "axis": "lat"}``.  All groups are measured in one
    global aggregation with conditional aggregates, so an empty group still
    yields its row (count 0, null metrics).
    """
    e = F.col(prediction) - F.col(label)
    aggs = []
    for i, g in enumerate(groups):
        cond = F.lit(True)
        for k, v in g.items():
            cond = cond & (F.col(k) == F.lit(v))
        ge = F.when(cond, e)
        gl = F.when(cond, F.col(label))
        aggs += [
            F.count(ge).alias(f"n_{i}"),
            F.sqrt(F.avg(ge * ge)).alias(f"rmse_{i}"),
            F.when(F.var_pop(gl) > 0, F.lit(1.0) - F.avg(ge * ge) / F.var_pop(gl)).alias(f"r2_{i}"),
        ]
    row = df.agg(*aggs)
    keys = list(groups[0].keys())
    rows = F.array(
        *[
            F.struct(
                *[F.lit(g[k]).alias(k) for k in keys],
                F.col(f"n_{i}").cast("long").alias(count_name),
                F.col(f"rmse_{i}").alias("rmse"),
                F.col(f"r2_{i}").alias("r2"),
            )
            for i, g in enumerate(groups)
        ]
    )
    return row.select(F.inline(rows))
