"""Segment-level baselines that fall back to the route and quarter baseline for small samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.booking import departure_weekday, lead_bucket
from faregauge.functions.money import is_deal
from faregauge.operators.baselines import MIN_SAMPLES
from faregauge.operators.scoring import (
    with_departure_quarter,
    score_columns,
    with_market_columns,
)
from faregauge.operators.staging import with_quarter_bucket
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.quantiles import (
    MEDIAN,
    build_cumulative_histogram,
    compute_subgroup_and_pooled_medians,
    quantile,
)
from faregauge.schemas import MARKET, OFFER
from faregauge.storage.scratch import materialize

# A market can be segmented by any of these columns, as well as by ``carrier``.
SEGMENT_COLUMNS = ("cabin_class", "departure_weekday", "lead_from_days")


def score_by_carrier(
    snapshots: DataFrame, fares: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Score prices against the carrier's market median, or the pooled median if undersampled."""
    medians = materialize(
        compute_subgroup_and_pooled_medians(
            with_quarter_bucket(fares), MARKET, "carrier", "fare_usd"
        ),
        "carrier-medians",
    )
    carrier_medians = medians.dropna(subset=["quarter_bucket", "carrier"]).filter(
        F.col("n") > min_samples
    )
    market_medians = medians.groupBy(*MARKET).agg(
        F.max("pooled_median").alias("median_fare_usd"), F.sum("n").alias("sample_size")
    )
    return (
        lookup_join(
            with_market_columns(snapshots, market_medians),
            carrier_medians,
            [*MARKET, "carrier"],
        )
        .select(
            *OFFER,
            _baseline_level("carrier", F.col("median")),
            F.coalesce("median", "median_fare_usd").alias("baseline_median_usd"),
            F.coalesce("n", "sample_size").alias("baseline_sample_size"),
        )
        .withColumns(score_columns("baseline_median_usd"))
    )


def compute_segment_baselines(
    snapshots: DataFrame,
    baselines: DataFrame,
    by: Sequence[str] = SEGMENT_COLUMNS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compute the baseline price per market, cabin, weekday and lead time.

    Ticket samples lack cabin, weekday and lead time, so these medians come from polled prices.
    """
    segment_median = F.when(
        F.col("snapshot_count") > min_samples, F.col("segment_median_usd")
    )
    return (
        _compute_segment_medians(snapshots, by)
        .join(baselines.select(*MARKET, "median_fare_usd"), list(MARKET), "left")
        .select(
            *MARKET,
            *by,
            "snapshot_count",
            "segment_median_usd",
            F.coalesce(segment_median, "median_fare_usd").alias("baseline_usd"),
            _baseline_level("segment", segment_median),
        )
        .withColumnRenamed("quarter_bucket", "departure_quarter")
    )


def score_by_segment(
    snapshots: DataFrame,
    baselines: DataFrame,
    by: Sequence[str] = SEGMENT_COLUMNS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Score prices against their segment baseline and include the route-level deal flag."""
    well_sampled_segments = _compute_segment_medians(snapshots, by).filter(
        F.col("snapshot_count") > min_samples
    )
    market_medians = baselines.select(*MARKET, "median_fare_usd")
    enriched_snapshots = with_market_columns(
        _with_segment_columns(snapshots), market_medians
    )
    return (
        lookup_join(
            enriched_snapshots,
            materialize(well_sampled_segments, "segments"),
            [*MARKET, *by],
        )
        .withColumn("baseline_usd", F.coalesce("segment_median_usd", "median_fare_usd"))
        .withColumns(score_columns("baseline_usd"))
        .select(
            *OFFER,
            "days_to_departure",
            _baseline_level("segment", F.col("segment_median_usd")),
            "baseline_usd",
            "deal_score",
            "is_deal",
            is_deal(F.col("price_usd"), F.col("median_fare_usd")).alias(
                "route_is_deal"
            ),
        )
    )


def _with_segment_columns(snapshots: DataFrame) -> DataFrame:
    return with_departure_quarter(snapshots).withColumns(
        {"departure_weekday": departure_weekday(), "lead_from_days": lead_bucket()}
    )


def _compute_segment_medians(snapshots: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_snapshots = snapshots.filter(F.isnotnull("departure_date"))
    if "lead_from_days" in by:
        valid_snapshots = valid_snapshots.filter(F.col("days_to_departure") >= 0)
    return (
        build_cumulative_histogram(
            _with_segment_columns(valid_snapshots), [*MARKET, *by], "price_usd"
        )
        .groupBy(*MARKET, *by)
        .agg(
            F.sum("n").alias("snapshot_count"),
            quantile("price_usd", MEDIAN).alias("segment_median_usd"),
        )
    )


def _baseline_level(level_name: str, segment_median: Column) -> Column:
    level = F.when(segment_median.isNotNull(), level_name).when(
        F.isnotnull("median_fare_usd"), "route"
    )
    return level.otherwise("none").alias("baseline_level")
