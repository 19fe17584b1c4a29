"""Linear models fitted with Spark ML and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.runtime import materialise


class LinearScore(NamedTuple):
    """The intercept and per-feature coefficients of a linear model; small enough to serialise as JSON."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ) -> LinearScore:
        """Fit on non-null features, using the estimator's weight column if set. Empty input gives a model that scores 0."""
        weight_cols = [estimator.getWeightCol()] if estimator.isSet("weightCol") else []
        # Truncate the lineage to keep the feature expressions out of every iteration's tasks.
        training_df = materialise(
            df.select(
                F.array(*features.values()).alias("features"),
                label.cast("double").alias("label"),
                *weight_cols,
            )
        )
        if training_df.isEmpty():
            return cls(0.0, {})
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(F.col("features")))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def of(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor as a column expression."""
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range so that a single outlier cannot distort a fit. Null is treated as 0."""
    return F.greatest(
        F.lit(lower), F.least(F.lit(upper), F.coalesce(value, F.lit(0.0)))
    )
