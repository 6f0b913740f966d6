"""Evaluate a model against its baseline on held-out values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_report(
    predictions: DataFrame, model_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the count of non-null ``actual`` values and model and baseline RMSE."""
    rmse_exprs = (
        F.sqrt(F.avg((F.col(column) - F.col("actual")) ** 2)).alias(name)
        for name, column in (("model_rmse", model_col), ("baseline_rmse", baseline_col))
    )
    return predictions.agg(F.count("actual").alias("scored_rows"), *rmse_exprs)
