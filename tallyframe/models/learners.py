"""Spark ML training and scoring for sections with a `signals` feature map.

Models train on rows with a non-null `label` and score every row. Callers hold out a row by setting
its label to null, so the target cannot leak through another column.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.models.features import with_features
from tallyframe.operators.skew import broadcast_if_small

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Huber loss is quadratic for residuals up to this threshold and linear beyond it.
_HUBER_THRESHOLD = 0.02
# Shrinkage prior: a state with this many full-weight sections keeps half of its mean residual.
_STATE_PRIOR_SECTIONS = 10


def warn_if_not_converged(method: str, iterations: int, max_iterations: int) -> None:
    """Log a warning if a fit reached its iteration limit."""
    if iterations >= max_iterations:
        logger.warning(
            "%s stopped at its limit of %d iterations", method, max_iterations
        )


def predict_fraction(sections: DataFrame, fallback: Column) -> DataFrame:
    """Add a `prediction` in [0, 1] using robust linear regression, or `fallback` without labels.

    The first fit weights sections by `trust`, and a second also downweights large residuals. Each
    state's mean residual is then added back, shrunk towards zero for states with few sections.
    """
    sections = with_features(sections)
    train_df = sections.filter("label IS NOT NULL")
    if train_df.isEmpty():
        return sections.withColumn("prediction", fallback)

    def apply_huber_weights(model: LinearRegressionModel) -> DataFrame:
        weight = F.expr(
            f"trust / greatest(abs(label - prediction) / {_HUBER_THRESHOLD}d, 1d)"
        )
        return model.transform(train_df).withColumn("weight", weight)

    # Features are already fractions. Without standardization, rare ones are regularized the most.
    regression = LinearRegression(
        regParam=1e-6, standardization=False, weightCol="weight"
    )
    initial_model = regression.fit(train_df.withColumn("weight", F.col("trust")))
    model = regression.fit(apply_huber_weights(initial_model).drop("prediction"))

    shrunk_residual = (
        f"sum(weight * (label - prediction)) / (sum(weight) + {_STATE_PRIOR_SECTIONS})"
    )
    state_effects = (
        apply_huber_weights(model)
        .groupBy("sg_uf")
        .agg(F.expr(shrunk_residual).alias("state_effect"))
    )
    adjusted_prediction = F.expr(
        "least(greatest(prediction + coalesce(state_effect, 0d), 0d), 1d)"
    )
    predictions = model.transform(sections).join(
        broadcast_if_small(state_effects), "sg_uf", "left"
    )
    return predictions.withColumn("prediction", adjusted_prediction)


def predict_probability(
    sections: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add the positive-class probability as `prediction`, using binary logistic regression.

    Predicts 0.5 if no section is labelled.
    """
    sections = with_features(sections)
    train_df = sections.filter("label IS NOT NULL")
    if train_df.isEmpty():
        return sections.withColumn("prediction", F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=max_iterations, tol=1e-3
    )
    model = estimator.fit(train_df)
    warn_if_not_converged(
        "logistic regression", model.summary.totalIterations, max_iterations
    )
    return model.transform(sections).withColumn(
        "prediction", vector_to_array("probability")[1]
    )
