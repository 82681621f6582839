"""Logistic models with pyspark.ml, and their results as tables.

The loss is mean log loss plus ``reg_param / 2`` times the squared norm of
the weights of standardised features, intercept unpenalised; pyspark.ml's
``LogisticRegression`` with ``standardization=True`` and ``elasticNetParam=0``
is exactly that, fitted by distributed gradient sums (L-BFGS).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 10,
    reg_param: float = 0.01,
    tol: float = 1e-6,
    family: str = "binomial",
) -> LogisticRegressionModel:
    """Fit an L2-penalised logistic regression.

    The label must be 0.0/1.0, or 0.0 to k - 1 with ``family='multinomial'``,
    which gives each of k classes its own intercept and weights.
    """
    lr = LogisticRegression(
        featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, standardization=True, fitIntercept=True, tol=tol, family=family,
    )
    return lr.fit(train)


def positive_probability(probability_col: str = "probability") -> Column:
    """P(label = 1) from the model's probability vector."""
    return vector_to_array(F.col(probability_col)).getItem(1)


def weights_table(spark: SparkSession, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """``term, weight``: the intercept, then one row per named feature (original scale)."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"model has {len(coefs)} weights but {len(names)} feature names")
    rows = [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, weight double")


def class_weights_table(spark: SparkSession, model: LogisticRegressionModel, classes: list, names: list[str]) -> DataFrame:
    """``class, term, weight`` of a multinomial model: every class's intercept and named feature weights."""
    weights = model.coefficientMatrix.toArray()
    rows = [
        (str(c), term, float(w))
        for i, c in enumerate(classes)
        for term, w in zip(["intercept", *names], [model.interceptVector[i], *weights[i]])
    ]
    return spark.createDataFrame(rows, "class string, term string, weight double")
