"""Helpers for training, scoring and evaluating binary classifiers on numeric features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a vector column named ``features``."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    return array_to_vector(values).alias("features")


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on the boolean ``label`` and return a probability expression.

    Using an expression keeps scoring within whole-stage codegen. If the training data is empty or
    has only one class, return the Laplace-smoothed base rate instead.
    """
    n_total, n_positive = df.agg(F.count("*"), F.count_if(label)).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    training_df = df.select(
        as_vector(features), F.col(label).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))


def area_under_roc(predictions: DataFrame, score: str, label: str) -> float:
    """Compute ROC AUC, the probability that a positive example scores above a negative one."""
    eval_df = predictions.select(score, F.col(label).cast("double"))
    return BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label
    ).evaluate(eval_df)
