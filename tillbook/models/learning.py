"""Feature engineering and training helpers shared by the models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

from tillbook.workspace import run_concurrently

CUT_OFF = date(2024, 7, 1)
SEED = 7


def build_feature_array(columns: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into a ``features`` array."""
    return array(*columns).cast("array<double>").alias("features")


def log_size(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` to compress long tails, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def fit_best_kmeans(points: DataFrame, num_runs: int, **kmeans_params) -> KMeansModel:
    """Return the lowest-cost of ``num_runs`` k-means fits, as one may hit a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(seed=seed, **kmeans_params).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(SEED, SEED + num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def get_single_class_rate(training: DataFrame, label_col: str) -> float | None:
    """Return the smoothed positive rate of a constant label, or None if both classes occur."""
    num_rows, num_positives = training.agg(count("*"), count_if(label_col)).first()
    return (
        (num_positives + 1) / (num_rows + 2) if num_positives in (0, num_rows) else None
    )


def predict_probability(
    training: DataFrame,
    holdout: DataFrame,
    label_col: str,
    output_col: str,
    *,
    reg_param: float = 0.001,
    max_iterations: int = 25,
) -> DataFrame:
    """Add ``output_col`` to ``holdout``: the probability of a true label given ``features``.

    The model is a logistic regression with L2 penalty ``reg_param``, applied as a column expression.
    """
    rate = get_single_class_rate(training, label_col)
    if rate is not None:
        return holdout.withColumn(output_col, lit(rate))
    examples = training.select(
        array_to_vector("features").alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=reg_param, maxIter=max_iterations, tol=1e-4
    ).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = sum(
        (col("features")[i] * weight for i, weight in weights), model.intercept
    )
    return holdout.withColumn(output_col, 1 / (1 + exp(-margin)))
