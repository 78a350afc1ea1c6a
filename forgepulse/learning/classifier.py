"""Binary classifier shared by the user models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability.

    `examples` is read twice. If it does not contain both classes, no model is fitted and every
    row gets the Laplace-smoothed base rate.
    """
    total_count, positive_count = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    training_data = examples.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4).fit(training_data)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
