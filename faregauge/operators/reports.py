"""Rankings and summaries for reports and dashboards."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions import labels
from faregauge.functions.money import deal_score_sort_keys
from faregauge.functions.utc import utc_day, week_start
from faregauge.operators.baselines import MIN_SAMPLES, has_min_samples
from faregauge.primitives.joins import null_safe_join
from faregauge.primitives.quantiles import build_histogram, compute_ratio_medians
from faregauge.primitives.ranking import asc_nulls_last, top_n
from faregauge.schemas import MARKET, ROUTE
from faregauge.storage.scratch import materialize

# Maps each dashboard dimension to the flag column that marks its subtotal rows.
_DIMENSIONS = {
    "week_start": "all_weeks",
    "carrier": "all_carriers",
    "cabin_class": "all_cabins",
}


def get_top_deals(scores: DataFrame, count: int = 20) -> DataFrame:
    """Return the best-scoring prices with display labels, whether or not they are deals."""
    price = F.col("price_usd")
    median = F.col("baseline_median_usd")
    offer_cols = (
        "snapshot_id",
        *ROUTE,
        "carrier",
        "departure_date",
        "days_to_departure",
        "price_usd",
    )
    candidates = scores.filter(median.isNotNull()).select(
        *offer_cols, median, "deal_score", "is_deal"
    )
    sort_keys = [
        *deal_score_sort_keys(price, median),
        *asc_nulls_last(*offer_cols, "baseline_median_usd"),
    ]
    return top_n(candidates, count, sort_keys, "deal_rank").withColumns(
        {
            "route_label": labels.route_label(),
            "price_label": labels.dollars_label(price),
            "baseline_label": labels.dollars_label(median),
            "score_label": labels.percent_label(median - price, median),
            "deal_label": labels.deal_label(F.col("is_deal")),
        }
    )


def get_top_baselines(
    baselines: DataFrame, count: int = 10, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return the top well-sampled markets by passenger volume, with formatted report lines."""
    fare_cols = ("median_fare_usd", "p25_fare_usd", "p75_fare_usd")
    volume_cols = ("sample_size", "total_passengers")
    report_line = F.format_string(
        "%s Q%d: %s (p25: %s, p75: %s) | %s samples, %s passengers",
        labels.route_label(),
        "quarter_bucket",
        *map(labels.dollars_label, fare_cols),
        *map(labels.count_label, volume_cols),
    )
    candidates = baselines.filter(has_min_samples(min_samples)).select(
        *MARKET, *fare_cols, *volume_cols
    )
    sort_keys = [F.desc("total_passengers"), *asc_nulls_last(*MARKET)]
    return top_n(candidates, count, sort_keys, "volume_rank").withColumn(
        "report_line", F.when(F.isnotnull("quarter_bucket"), report_line)
    )


def get_top_routes(
    baselines: DataFrame, count: int = 10, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return the top routes to poll, ranked by passenger volume in well-sampled quarters.

    A route's typical fare is the median of its busiest quarter; ties go to the later quarter.
    """
    volume_key = F.struct("total_passengers", "quarter_bucket")
    routes = (
        baselines.filter(has_min_samples(min_samples))
        .groupBy(*ROUTE)
        .agg(
            F.max_by("median_fare_usd", volume_key).alias("median_fare_usd"),
            F.sum("total_passengers").alias("total_passengers"),
        )
    )
    return top_n(
        routes,
        count,
        [F.desc("total_passengers"), *asc_nulls_last(*ROUTE)],
        "volume_rank",
    )


def summarise_routes_by_day(scores: DataFrame) -> DataFrame:
    """Compute row, score and deal counts, lowest price and best score per poll day and route."""
    return scores.groupBy(utc_day("polled_at").alias("poll_date"), *ROUTE).agg(
        F.count("*").alias("row_count"),
        F.count("deal_score").alias("scored_count"),
        F.count_if("is_deal").alias("deal_count"),
        F.min("price_usd").alias("low_price_usd"),
        F.max("deal_score").alias("best_deal_score"),
    )


def compute_deal_frequency(scores: DataFrame) -> DataFrame:
    """Compute how often each route's prices are deals. The rate excludes unscored rows."""
    return (
        summarise_routes_by_day(scores)
        .groupBy(*ROUTE)
        .agg(
            F.sum("row_count").alias("snapshot_count"),
            F.sum("scored_count").alias("scored_count"),
            F.sum("deal_count").alias("deal_count"),
            F.try_divide(F.sum("deal_count"), F.sum("scored_count")).alias("deal_rate"),
            F.max("best_deal_score").alias("best_deal_score"),
            F.count("*").alias("poll_days"),
            F.count_if(F.col("deal_count") > 0).alias("deal_days"),
        )
    )


def compute_dashboard_metrics(scores: DataFrame) -> DataFrame:
    """Compute scoring metrics by week, carrier and cabin, with all subtotals and the grand total.

    Rows are pre-aggregated to price counts and distinct routes before the cube expands them. The
    grand total covers every price, so medians use range buckets to avoid a global sort.
    """
    dimensions = list(_DIMENSIONS)
    subtotal_flags = [
        (F.grouping(name) == 1).alias(flag) for name, flag in _DIMENSIONS.items()
    ]
    cube_keys = [*dimensions, *_DIMENSIONS.values()]
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    totals = [F.sum(name).alias(name) for name in ("n", "scored_count", "deal_count")]
    scores = scores.withColumn("week_start", week_start("polled_at"))

    count_aggs = [
        F.count("deal_score").alias("scored_count"),
        F.count_if("is_deal").alias("deal_count"),
    ]
    price_counts = (
        build_histogram(scores, dimensions, "price_usd", *count_aggs)
        .groupingSets(
            [[*subset, "price_usd"] for subset in subsets], *dimensions, "price_usd"
        )
        .agg(*subtotal_flags, *totals)
    )
    price_counts = materialize(price_counts, "price-counts")
    price_stats = compute_ratio_medians(
        price_counts, cube_keys, "price_usd", ["scored_count", "deal_count"]
    )
    route_counts = (
        scores.select(*dimensions, *ROUTE)
        .distinct()
        .cube(*dimensions)
        .agg(*subtotal_flags, F.count_distinct(*ROUTE).alias("route_count"))
    )
    return null_safe_join(price_stats, route_counts, cube_keys).select(
        *cube_keys,
        F.col("n").alias("snapshot_count"),
        "route_count",
        "scored_count",
        "deal_count",
        F.try_divide("deal_count", "scored_count").alias("deal_rate"),
        F.col("median").alias("median_price_usd"),
    )
