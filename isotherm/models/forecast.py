"""Forecast a station's next-day mean temperature from its recent history.

A single linear model covers all stations, including unseen ones. It predicts the day-over-day
change from seasonal terms and the differences between trailing means and the previous day's mean.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm import files
from isotherm.models.trends import with_season
from isotherm.operators.readings import compute_daily_summary

# Window lengths of the trailing-mean features. Each window ends the day before the predicted day.
MEMORY_DAYS = (2, 7, 30)
FEATURES = ("constant", "cos", "sin", *(f"memory_{days}" for days in MEMORY_DAYS))

# L2 penalty. With few examples it shrinks the weights towards zero, i.e. a persistence forecast.
RIDGE = 10.0


def build_examples(readings: DataFrame) -> DataFrame:
    """Build an example for each station-day that follows a measured day, using only past data."""
    window = Window.partitionBy("station_id").orderBy("day_number")
    previous = F.lag("actual").over(window)
    rolling_features = {
        f"memory_{days}": F.avg("actual").over(window.rangeBetween(-days, -1))
        - previous
        for days in MEMORY_DAYS
    }
    is_consecutive = F.lag("day_number").over(window) == F.col("day_number") - 1
    return (
        compute_daily_summary(readings)
        .withColumns({"actual": F.col("mean"), "day_number": F.unix_date("day")})
        .withColumns(
            {
                "previous": previous,
                "follows": is_consecutive,
                "constant": F.lit(1.0),
                **rolling_features,
            }
        )
        .filter("follows")
        .transform(with_season)
        .select("station_id", "day", "actual", "previous", *FEATURES)
    )


@dataclass(frozen=True)
class NextDayModel:
    """Linear next-day forecast model with one weight per feature."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, before: date) -> "NextDayModel":
        """Fit a ridge regression on the examples before a cutoff date, in a single aggregation."""
        terms = [*map(F.col, FEATURES), F.col("actual") - F.col("previous")]
        sums = (
            examples.filter(F.col("day") < before)
            .agg(
                *(
                    F.sum(F.col(feature) * term)
                    for feature in FEATURES
                    for term in terms
                )
            )
            .first()
        )
        moments = np.array([value or 0.0 for value in sums]).reshape(
            len(FEATURES), len(terms)
        )
        weights = np.linalg.solve(
            moments[:, :-1] + RIDGE * np.eye(len(FEATURES)), moments[:, -1]
        )
        return cls(dict(zip(FEATURES, weights.tolist())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NextDayModel":
        """Read a model written by :meth:`save`."""
        weights = files.read_json(spark, path)
        if not weights:
            raise FileNotFoundError(path)
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a JSON file."""
        files.write_json_atomic(spark, path, self.weights)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted`` mean temperature and drop the feature columns."""
        change = sum(
            F.col(feature) * weight for feature, weight in self.weights.items()
        )
        return examples.withColumn("predicted", F.col("previous") + change).drop(
            *FEATURES
        )
