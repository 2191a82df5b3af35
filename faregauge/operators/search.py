"""Route search results: current prices, price history and the best deals by airport."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import is_route
from faregauge.functions.money import deal_score_sort_keys
from faregauge.functions.utc import (
    POLL_PERIOD,
    period_index,
    period_start,
    shift_timestamp,
    utc_day,
)
from faregauge.operators.scoring import filter_deals, score_deals
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.quantiles import MEDIAN, build_cumulative_histogram, quantile
from faregauge.primitives.ranking import (
    asc_nulls_last,
    first_per_group,
    top_n_per_group,
)
from faregauge.schemas import ITINERARY, ROUTE
from faregauge.storage.scratch import materialize

_SCORE_COLUMNS = ("baseline_median_usd", "deal_score", "is_deal")
_FLIGHT_COLUMNS = ("departure_date", "carrier", "cabin_class")
_CURRENT_PRICE_COLUMNS = (
    *ITINERARY,
    "snapshot_id",
    "polled_at",
    "price_usd",
    "seats_remaining",
    *_SCORE_COLUMNS,
)


def get_current_prices(
    snapshots: DataFrame, baselines: DataFrame, route: tuple[str, str] | None = None
) -> DataFrame:
    """Return each itinerary's latest price and score, breaking poll time ties by lowest price.

    ``route`` limits the result to the flights between two airports, given in either order.
    """
    if route is not None:
        snapshots = snapshots.filter(is_route(*route))
    return score_deals(_get_latest_per_itinerary(snapshots), baselines).select(
        *_CURRENT_PRICE_COLUMNS
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the equivalent of :func:`get_current_prices` for rows that are already scored."""
    return _get_latest_per_itinerary(scores).select(*_CURRENT_PRICE_COLUMNS)


def aggregate_price_history(
    snapshots: DataFrame, interval: timedelta = POLL_PERIOD
) -> DataFrame:
    """Compute the snapshot count and min, median and max price per route and polling period."""
    keys = [*ROUTE, "period"]
    price_aggs = _price_aggregates("snapshot_count", "{}_price_usd")
    bucketed_snapshots = snapshots.withColumn(
        "period", period_index("polled_at", interval)
    )
    return (
        build_cumulative_histogram(bucketed_snapshots, keys, "price_usd")
        .groupBy(*keys)
        .agg(
            period_start(F.col("period"), interval).alias("period_start"),
            period_start(F.col("period") + 1, interval).alias("period_end"),
            *price_aggs,
        )
        .drop("period")
    )


def build_route_search_cards(
    snapshots: DataFrame, baselines: DataFrame, history_days: int = 30
) -> DataFrame:
    """Return each route's cheapest offer in its latest polling period and recent price range."""
    last_polls = snapshots.groupBy(*ROUTE).agg(F.max("polled_at").alias("last_poll"))
    recent = lookup_join(
        snapshots, materialize(last_polls, "last-polls"), ROUTE
    ).filter(F.datediff(utc_day("last_poll"), utc_day("polled_at")) < history_days)
    is_current = period_index("polled_at", POLL_PERIOD) == period_index(
        "last_poll", POLL_PERIOD
    )
    cheapest_offers = first_per_group(
        recent.filter(is_current),
        ROUTE,
        asc_nulls_last("price_usd", *_FLIGHT_COLUMNS, "polled_at"),
    )
    history = (
        build_cumulative_histogram(
            recent, ROUTE, "price_usd", F.count_if(is_current).alias("current")
        )
        .groupBy(*ROUTE)
        .agg(
            F.sum("current").alias("offer_count"),
            F.struct(*_price_aggregates("history_count", "history_{}_usd")).alias(
                "history"
            ),
        )
    )
    return (
        score_deals(cheapest_offers, baselines)
        .join(history, list(ROUTE))
        .select(
            *ROUTE,
            "offer_count",
            *_FLIGHT_COLUMNS,
            "polled_at",
            "price_usd",
            *_SCORE_COLUMNS,
            "history.*",
        )
    )


def find_best_deals_by_airport(
    snapshots: DataFrame,
    baselines: DataFrame,
    now: Column,
    count: int = 5,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each airport's best recently polled deals on upcoming flights, one per destination."""
    active_snapshots = snapshots.filter(
        (F.col("polled_at") >= shift_timestamp(now, -max_age))
        & (F.col("departure_date") >= utc_day(now))
    )
    score_sort_keys = deal_score_sort_keys(
        F.col("price_usd"), F.col("baseline_median_usd")
    )
    best_per_route = first_per_group(
        filter_deals(get_current_prices(active_snapshots, baselines)),
        ROUTE,
        [*score_sort_keys, *asc_nulls_last(*_FLIGHT_COLUMNS)],
    )
    both_directions = best_per_route.select(
        "*",
        F.stack(F.lit(2), *ROUTE, *reversed(ROUTE)).alias("airport", "other_airport"),
    )
    sort_keys = [*score_sort_keys, F.asc("other_airport")]
    return top_n_per_group(
        both_directions, ["airport"], count, sort_keys, "deal_rank"
    ).select(
        "airport",
        "deal_rank",
        "other_airport",
        "carrier",
        "cabin_class",
        "departure_date",
        "polled_at",
        "price_usd",
        "baseline_median_usd",
        "deal_score",
    )


def _get_latest_per_itinerary(snapshots: DataFrame) -> DataFrame:
    sort_keys = [
        F.desc("polled_at"),
        *asc_nulls_last("price_usd", "snapshot_id", "seats_remaining"),
    ]
    return first_per_group(snapshots, ITINERARY, sort_keys)


def _price_aggregates(count_name: str, name_pattern: str) -> list[Column]:
    return [
        F.sum("n").alias(count_name),
        F.min("price_usd").alias(name_pattern.format("low")),
        quantile("price_usd", MEDIAN).alias(name_pattern.format("median")),
        F.max("price_usd").alias(name_pattern.format("high")),
    ]
