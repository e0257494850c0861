"""Forecast error summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_summary(df: DataFrame, by: list[str | Column], predicted: str = "Qty_predicted",
                  actual: str = "Qty_actuals", bias: bool = True) -> DataFrame:
    """Rows with both values, per group: n_rows, mae, rmse and (optionally) bias."""
    rows = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(predicted) - F.col(actual)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse")]
    if bias:
        aggs.append(F.avg(err).alias("bias"))
    return rows.groupBy(*by).agg(*aggs)
