"""Logistic regression on features defined as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.workspace import reserve_output_path

Model = GeneralizedLinearRegressionModel


def fit(
    df: DataFrame, features: Sequence[str], label: str, tolerance: float = 1e-2
) -> Model:
    """Fit the non-null boolean ``label`` by iteratively reweighted least squares, which needs few iterations.

    One low-weight, all-zero example per class is added so a model can be fitted to any input. Training stops when no
    coefficient changes by more than ``tolerance``; iterations are Newton steps, so the remaining error is about its square.
    """
    values = F.array(*(F.expr(feature).cast("double") for feature in features)).alias(
        "values"
    )
    examples = df.select(
        values, F.expr(f"double({label}) AS label"), F.expr("1D AS weight")
    ).dropna(subset="label")
    prior = df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id", F.lit(0.1)
    )
    training = examples.union(prior).withColumn(
        "features", array_to_vector(F.col("values"))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=tolerance
    )
    return estimator.fit(training)


def probability(model: Model, features: Sequence[str]) -> Column:
    """Return the predicted probability as a SQL expression, rounded to six decimals to hide Spark's summation order."""
    weights = model.coefficients.toArray().tolist()
    terms = " + ".join(
        f"{weight!r}D * double({feature})" for weight, feature in zip(weights, features)
    )
    return F.expr(f"round(1 / (1 + exp(-({model.intercept!r}D + {terms}))), 6)")


def save(spark: SparkSession, model: Model, path: str) -> None:
    model.write().overwrite().save(reserve_output_path(spark, path))


def load(path: str) -> Model:
    return Model.load(path)
