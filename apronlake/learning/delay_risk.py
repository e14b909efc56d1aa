"""Predict the probability that an upcoming flight is delayed, using only schedule features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, weekday

from apronlake.functions.delays import has_known_bucket, is_delayed
from apronlake.operators.frames import filter_not_null
from apronlake.schemas import FLIGHT_KEY
from apronlake.session import cached

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 2**16

# Inverse variance of the prior on each coefficient. Regularization weakens with more flights.
PRIOR_PRECISION = 3.0

# Convergence tolerance on the relative decrease in loss. Failing to converge raises an error.
TOLERANCE = 1e-8
MAX_ITERATIONS = 5000

# Digits beyond this are nondeterministic because they depend on task completion order.
PROBABILITY_DIGITS = 4


def _schedule_features() -> dict[str, Column]:
    """Return features known before departure: flight number, airline, origin and scheduled time."""
    hour = col("scheduled_arrival_hour")
    return {
        "_number": col("flight_number"),
        "_airline": col("airline_icao"),
        "_origin": col("origin_icao"),
        "_hour": hour.cast("string"),
        "_weekday": weekday("scheduled_arrival_date").cast("string"),
        "_origin_at_time_of_day": concat_ws(
            "@", "origin_icao", floor(hour / 6).cast("string")
        ),
    }


def predict_delay_risk(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``delay_probability`` to ``scoring_df``.

    Schedules repeat weekly, so flights with the same features and label are aggregated into one
    weighted example. Each optimizer pass then scales with the schedule size, not the history.
    The probability defaults to 0.5 if the training set is empty.
    """
    features = _schedule_features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    grouped = train_df.withColumns(features).groupBy(
        *features, is_delayed().cast("int").alias("label")
    )
    with cached(hasher.transform(grouped.count()).drop(*features)) as examples:
        (flight_count,) = examples.agg(F.sum("count")).first()
        if not flight_count:
            return scoring_df.withColumn("delay_probability", lit(0.5))
        model = _fit_logistic_regression(examples, flight_count)
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    predictions = model.transform(hasher.transform(scoring_df.withColumns(features)))
    return predictions.select(
        *scoring_df.columns, probability.alias("delay_probability")
    )


def _fit_logistic_regression(
    examples: DataFrame, flights: int
) -> LogisticRegressionModel:
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / flights,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the risk model did not settle in {MAX_ITERATIONS} iterations"
        )
    return model


def backtest_delay_risk(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights scheduled before ``cutoff``; return predictions and labels for the rest."""
    labeled_df = filter_not_null(flights, *FLIGHT_KEY).filter(has_known_bucket())
    is_train = col("scheduled_arrival_utc") < cutoff
    predictions = predict_delay_risk(
        labeled_df.filter(is_train), labeled_df.filter(~is_train)
    )
    return predictions.select(
        *FLIGHT_KEY, is_delayed().alias("is_delayed"), "delay_probability"
    )
