"""Plans for alternative price scoring methods and score validation."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.operators import scoring, segments, validation
from faregauge.operators.baseline_history import build_baseline_states
from faregauge.operators.baselines import route_baselines
from faregauge.plans.inputs import Inputs
from faregauge.storage.scratch import materialize


def carrier_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prices against carrier history, falling back to route history when data is sparse."""
    inputs = Inputs(spark, data_dir)
    return segments.score_by_carrier(inputs.snapshots, inputs.fares)


def segment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines by cabin, departure weekday and lead time; use the route's if sparse."""
    inputs = Inputs(spark, data_dir)
    return segments.compute_segment_baselines(
        inputs.snapshots, route_baselines(inputs.fares)
    )


def segment_deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prices against the baseline for the same cabin, weekday and lead time."""
    inputs = Inputs(spark, data_dir)
    return segments.score_by_segment(inputs.snapshots, inputs.baselines)


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of same-season historical fares that exceed each polled price."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_price_percentiles(inputs.snapshots, inputs.fares)


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical snapshot against the baseline as of its poll time."""
    inputs = Inputs(spark, data_dir)
    return scoring.point_in_time_scores(
        inputs.snapshots, _materialize_baseline_states(inputs)
    )


def backtest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each deal threshold, reporting flagged deals and how often waiting saved nothing."""
    inputs = Inputs(spark, data_dir)
    return validation.backtest_thresholds(
        inputs.snapshots, _materialize_baseline_states(inputs)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live prices with the historical quartiles, by cabin and lead time."""
    return validation.compute_score_calibration(Inputs(spark, data_dir).scores)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polled prices that are outliers relative to their route's typical fare range."""
    return validation.detect_price_anomalies(Inputs(spark, data_dir).scores)


def price_level_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's daily price level and flag suspected feed-wide mispricing."""
    return validation.flag_price_level_shifts(Inputs(spark, data_dir).scores)


def _materialize_baseline_states(inputs: Inputs) -> DataFrame:
    states = build_baseline_states(inputs.fares).drop("p25_fare_usd", "p75_fare_usd")
    return materialize(states, "baseline-states")
