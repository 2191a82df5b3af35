"""Route analytics on historical fares: seasonality, trends, carrier pricing and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.money import money_ratio
from faregauge.operators.baselines import MIN_SAMPLES, has_min_samples
from faregauge.operators.staging import (
    with_quarter_bucket,
    filter_valid_periods,
    filter_valid_quarters,
)
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.quantiles import (
    MEDIAN,
    with_cumulative_weights,
    build_cumulative_histogram,
    build_histogram,
    compute_subgroup_and_pooled_medians,
    quantile,
)
from faregauge.schemas import MARKET, ROUTE
from faregauge.storage.scratch import materialize


def compute_route_seasonality(fares: DataFrame) -> DataFrame:
    """Compare each quarter's median fare with the route's median across all quarters."""
    bucketed_fares = with_quarter_bucket(filter_valid_quarters(fares))
    median = F.col("median")
    route_window = Window.partitionBy(*ROUTE)
    return compute_subgroup_and_pooled_medians(
        bucketed_fares, ROUTE, "quarter_bucket", "fare_usd"
    ).select(
        *MARKET,
        F.col("n").alias("sample_size"),
        median.alias("median_fare_usd"),
        F.col("pooled_median").alias("route_median_usd"),
        money_ratio(median, F.col("pooled_median")).alias("seasonal_index"),
        (median == F.max(median).over(route_window)).alias("is_peak"),
        (median == F.min(median).over(route_window)).alias("is_low"),
    )


def compute_route_fare_trend(fares: DataFrame) -> DataFrame:
    """Compute quarterly median fares and passengers per route, with year-over-year changes."""
    period_keys = [*ROUTE, "year", "quarter"]
    prior_year_window = (
        Window.partitionBy(*ROUTE, "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    fare_change = money_ratio(F.col("median_fare_usd"), F.col("prior_median_usd")) - 1
    return (
        build_cumulative_histogram(
            filter_valid_periods(fares),
            period_keys,
            "fare_usd",
            F.sum("passengers").alias("passengers"),
        )
        .groupBy(*period_keys)
        .agg(
            F.sum("n").alias("sample_size"),
            F.sum("passengers").alias("total_passengers"),
            quantile("fare_usd", MEDIAN).alias("median_fare_usd"),
        )
        .withColumn(
            "prior_median_usd", F.max("median_fare_usd").over(prior_year_window)
        )
        .withColumn(
            "prior_passengers", F.max("total_passengers").over(prior_year_window)
        )
        .withColumn("fare_change", fare_change)
        .withColumn(
            "passenger_change", F.try_divide("total_passengers", "prior_passengers") - 1
        )
    )


def compare_carrier_pricing(fares: DataFrame) -> DataFrame:
    """Compute median fare, premium, passenger share and price rank per route and carrier."""
    passengers = F.col("passengers")
    route_window = Window.partitionBy(*ROUTE)
    return compute_subgroup_and_pooled_medians(
        fares, ROUTE, "carrier", "fare_usd", ["passengers"]
    ).select(
        *ROUTE,
        "carrier",
        F.col("n").alias("sample_size"),
        passengers.alias("total_passengers"),
        F.col("median").alias("median_fare_usd"),
        F.col("pooled_median").alias("route_median_usd"),
        (money_ratio(F.col("median"), F.col("pooled_median")) - 1).alias("premium"),
        (passengers / F.sum(passengers).over(route_window)).alias("passenger_share"),
        F.dense_rank()
        .over(route_window.orderBy("median"))
        .cast("bigint")
        .alias("price_rank"),
    )


def compute_fare_drift(fares: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Measure fare drift between each market's latest year and its earlier years combined.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic of the two sets of fares.
    """
    fares = with_quarter_bucket(fares).filter(F.isnotnull("year"))
    comparable_markets = (
        fares.groupBy(*MARKET)
        .agg(
            F.count("*").alias("sample_size"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
        )
        .filter(
            has_min_samples(min_samples)
            & (F.col("earliest_year") < F.col("latest_year"))
        )
        .select(*MARKET, "latest_year")
    )
    keys = [*MARKET, "latest_year"]
    samples = ("latest", "earlier")
    is_latest = F.col("year") == F.col("latest_year")
    histogram = build_histogram(
        lookup_join(
            fares,
            materialize(comparable_markets, "comparable-markets"),
            MARKET,
            "inner",
        ),
        keys,
        "fare_usd",
        F.count_if(is_latest).alias("latest"),
        F.count_if(~is_latest).alias("earlier"),
    )
    latest_cdf, earlier_cdf = (F.try_divide(f"{s}_upto", f"{s}_total") for s in samples)
    return (
        with_cumulative_weights(histogram, keys, "fare_usd", samples)
        .groupBy(*keys)
        .agg(
            *[F.sum(sample).alias(f"{sample}_count") for sample in samples],
            *[
                quantile("fare_usd", MEDIAN, s).alias(f"{s}_median_usd")
                for s in samples
            ],
            F.max(F.abs(latest_cdf - earlier_cdf)).alias("ks_distance"),
        )
    )
