"""Predict the probability of a significant price drop for an itinerary within a few days."""

import math
from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.booking import LATE_BOOKING_WINDOW_DAYS
from faregauge.functions.statistics import clip
from faregauge.functions.utc import to_micros, micros_between, shift_timestamp, utc_day
from faregauge.operators.itineraries import group_by_itinerary, aggregate_observations
from faregauge.primitives.ordered import OrderedGroups
from faregauge.primitives.quantiles import with_cumulative_weights, build_histogram
from faregauge.schemas import ITINERARY
from faregauge.storage.scratch import materialize

DROP_THRESHOLD = Decimal("0.05")
HORIZON = timedelta(days=3)
HOLDOUT = timedelta(days=14)

_WEEK = to_micros(timedelta(weeks=1))
# Larger log price changes are clipped: they are pricing errors whose magnitude adds no signal.
_MAX_PRICE_CHANGE = 0.4
_FULL_SEATS = 50
_PROBABILITY_BINS = 100_000


def predict_drops(
    snapshots: DataFrame,
    now: Column,
    drop_threshold: Decimal = DROP_THRESHOLD,
    horizon: timedelta = HORIZON,
    holdout: timedelta = HOLDOUT,
) -> DataFrame:
    """Train a logistic regression on historical observations and score the recent holdout set.

    Training data ends one horizon before the holdout starts to prevent label leakage. Returns
    each holdout observation with a known outcome, along with ``did_drop`` and
    ``drop_probability``.
    """
    examples = materialize(
        build_labelled_observations(snapshots, drop_threshold, horizon), "drop-examples"
    )
    polled_at = F.col("polled_at")
    probability = _fit_logistic_regression(
        examples.filter(polled_at < shift_timestamp(now, -holdout - horizon))
    )
    return examples.filter(
        polled_at.between(
            shift_timestamp(now, -holdout), shift_timestamp(now, -horizon)
        )
    ).select(
        *ITINERARY,
        "polled_at",
        "price_usd",
        "did_drop",
        probability.alias("drop_probability"),
    )


def build_labelled_observations(
    snapshots: DataFrame, drop_threshold: Decimal, horizon: timedelta
) -> DataFrame:
    """Label observations with a later poll within the horizon. ``features`` use no future data."""
    return (
        group_by_itinerary(snapshots)
        .apart(snapshots, partial(_with_features_and_future_low, horizon=horizon))
        .filter(F.isnotnull("later_low"))
        .withColumn(
            "did_drop",
            F.col("later_low") <= F.lit(1 - drop_threshold) * F.col("price_usd"),
        )
        .drop("later_low")
    )


def evaluate_predictions(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the drop rate, Brier score and ROC AUC.

    Probabilities are grouped into bins of width 0.00001, and only the bins are ranked.
    """
    label = F.col("did_drop")
    histogram = build_histogram(
        predictions.withColumn(
            "step", F.floor(F.col("drop_probability") * _PROBABILITY_BINS)
        ),
        group_cols,
        "step",
        F.count_if(label).alias("drops"),
        F.count_if(~label).alias("holds"),
        F.sum((F.col("drop_probability") - label.cast("int")) ** 2).alias(
            "squared_error"
        ),
    )
    concordant_pairs = F.col("drops") * (F.col("holds_upto") - F.col("holds") / 2)
    cumulative_histogram = with_cumulative_weights(
        histogram, group_cols, "step", ["holds"]
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n")).alias("observation_count"),
        (F.sum("drops") / F.sum("n")).alias("drop_rate"),
        (F.sum("squared_error") / F.sum("n")).alias("brier_score"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum("drops").cast("double") * F.sum("holds")
        ).alias("auc"),
    )


def _with_features_and_future_low(
    itineraries: OrderedGroups, snapshots: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return observations with ``features`` and ``later_low``, the minimum price in the horizon."""
    observations = aggregate_observations(
        itineraries, snapshots, F.min("seats_remaining").alias("seats")
    )
    price = F.col("price_usd")
    features_df = itineraries.before(
        observations,
        ["polled_at"],
        past_count=(F.sum, F.lit(1).cast("bigint")),
        # Sum as decimals so the total does not depend on how an itinerary is partitioned.
        past_total=(F.sum, F.log1p(price).cast("decimal(8,6)")),
        previous=(F.max, F.struct("polled_at", price)),
    ).select(*ITINERARY, "polled_at", price, _build_features().alias("features"))
    return itineraries.lowest_ahead(
        features_df, "polled_at", horizon, "price_usd", "later_low"
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Return the fitted probability given ``features``, or a constant if a class is missing."""
    labelled_df = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("did_drop").cast("double").alias("label"),
    )
    (base_rate,) = labelled_df.agg(F.avg("label")).first()
    if base_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if base_rate is None else base_rate)
    model = LogisticRegression(maxIter=20, regParam=1e-3, tol=1e-4).fit(labelled_df)
    terms = (
        F.get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_features() -> Column:
    log_price = F.log1p("price_usd")
    diff_from_mean = log_price - F.col("past_total").cast("double") / F.col(
        "past_count"
    )
    diff_from_previous = log_price - F.log1p("previous.price_usd")
    lead_days = F.datediff("departure_date", utc_day("polled_at"))
    weekly_phase = F.pmod(F.unix_micros("polled_at"), F.lit(_WEEK)) * (
        2 * math.pi / _WEEK
    )
    features = [
        clip(diff_from_mean, -_MAX_PRICE_CHANGE, _MAX_PRICE_CHANGE),
        clip(diff_from_previous, -_MAX_PRICE_CHANGE, _MAX_PRICE_CHANGE),
        F.log1p("past_count"),
        clip(micros_between("previous.polled_at", "polled_at") / _WEEK, 0.0, 0.2),
        clip(1 - lead_days / LATE_BOOKING_WINDOW_DAYS, 0.0, 1.0),
        lead_days.between(0, LATE_BOOKING_WINDOW_DAYS),
        clip(F.col("seats") / _FULL_SEATS, 0.0, 1.0),
        F.sin(weekly_phase),
        F.cos(weekly_phase),
    ]
    return F.array(*[F.zeroifnull(feature.cast("double")) for feature in features])
