"""Logistic regression trained on earlier seasons and evaluated on the latest season."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from playframe.operators.columns import alias_columns
from playframe.storage.folders import new_scratch_path
from playframe.storage.parquet import materialize_measured, write_table

# Probabilities are clipped to [epsilon, 1 - epsilon], even when the training data has only one class.
_PROBABILITY_EPSILON = 1e-6
# The L2 penalty is divided by the row count, so it stabilises fits on small samples and decays as the data grows.
_L2_PENALTY_ROWS = 1.0
_UNBOUNDED_LOWER_LIMIT = -1e9


class FitResult(NamedTuple):
    """All examples with their predictions and `held_out` flag, plus one row of holdout metrics per outcome."""

    scored: DataFrame
    report: DataFrame


def fit_and_score(
    examples: DataFrame,
    outcome: str,
    features: Mapping[str, Column],
    output: str | None = None,
    *,
    rising_in: Collection[str] = (),
) -> FitResult:
    """Fit a model for the boolean column `outcome` on all but the latest `season`, and score every example.

    The model is saved to `<output>/model` and scoring uses the saved copy. Holdout metrics are written to
    `<output>/report`, along with a baseline that predicts the training positive rate. The probability is
    constrained to be non-decreasing in the `rising_in` features. Without training rows, no model is fitted
    and the probability is 0.5.
    """
    output = output or new_scratch_path(examples.sparkSession, "model")
    examples, season_range = materialize_measured(
        examples, first=F.min("season"), last=F.max("season")
    )
    examples = examples.withColumn("held_out", col("season") == season_range["last"])
    probability = lit(0.5)
    if season_range["first"] != season_range["last"]:
        _fit_logistic_regression(
            examples.filter(~col("held_out")), outcome, features, rising_in
        ).save(f"{output}/model")
        probability = load_probability_expr(f"{output}/model", features)
    scored = examples.withColumn("probability", probability)
    return FitResult(
        scored,
        write_table(_compute_holdout_metrics(scored, outcome), f"{output}/report"),
    )


def load_probability_expr(model_path: str, features: Mapping[str, Column]) -> Column:
    """Load a saved model as a column expression that scores rows without building feature vectors."""
    model = LogisticRegressionModel.load(model_path)
    weighted_features = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features.values())
    )
    probability = 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _fit_logistic_regression(
    train_df: DataFrame,
    outcome: str,
    features: Mapping[str, Column],
    rising_in: Collection[str],
) -> LogisticRegressionModel:
    # Collapse duplicate examples into weighted rows, so the cost per iteration does not grow with the play count.
    example_counts = train_df.groupBy(
        *alias_columns(**features, label=col(outcome).cast("double"))
    ).count()
    weighted_examples, metrics = materialize_measured(
        example_counts, rows=F.sum("count")
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY_ROWS / metrics["rows"],
        standardization=False,
    )
    if rising_in:
        lower_bounds = [
            0.0 if name in rising_in else _UNBOUNDED_LOWER_LIMIT for name in features
        ]
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(lower_bounds), lower_bounds)
        )
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in features))
    )
    return regression.fit(weighted_examples.withColumn("features", feature_vector))


def _compute_holdout_metrics(scored: DataFrame, outcome: str) -> DataFrame:
    def log_loss(positive_rate: Column, predicted: Column) -> Column:
        return -positive_rate * log(predicted) - (1 - positive_rate) * log(
            1 - predicted
        )

    def squared_error(positive_rate: Column, predicted: Column) -> Column:
        return positive_rate * (1 - predicted) ** 2 + (1 - positive_rate) * predicted**2

    held_out = col("held_out")
    label = col(outcome).cast("double")
    probability = col("probability")
    holdout_positive_rate = avg(when(held_out, label))
    train_positive_rate = coalesce(avg(when(~held_out, label)), lit(0.5))
    return scored.agg(
        count_if(~held_out).alias("training_rows"),
        count_if(held_out).alias("held_out_rows"),
        avg(when(held_out, log_loss(label, probability))).alias("log_loss"),
        log_loss(holdout_positive_rate, train_positive_rate).alias("baseline_log_loss"),
        avg(when(held_out, squared_error(label, probability))).alias("squared_error"),
        squared_error(holdout_positive_rate, train_positive_rate).alias(
            "baseline_squared_error"
        ),
    )
