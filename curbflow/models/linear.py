"""Generalized linear models over column expressions, fitted by MLlib."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.workspace import materialize

# Floating-point sums across partitions vary slightly between runs, so round the coefficients for reproducibility.
_DECIMALS = 5
_L2_PENALTY = 1e-3


def fit(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    family: str,
    weight: Column | float = 1.0,
) -> Column | None:
    """Fit a GLM and return its linear predictor as an expression over ``features``, or None if the input is empty."""
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    train = materialize(
        examples.select(
            feature_vector, label.alias("label"), F.lit(weight).alias("weight")
        )
    )
    if train.isEmpty():
        return None
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_L2_PENALTY, tol=1e-2
    ).fit(train)
    coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (
        coefficient * feature for coefficient, feature in zip(coefficients, features)
    )
    return sum(terms, start=F.lit(round(model.intercept, _DECIMALS)))
