"""Watchlist operators. A watch tracks a route over the interval ``[added_at, removed_at)``.

Watches and polls are both skewed towards popular routes, so they are never joined directly.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import route_columns
from faregauge.functions.statistics import clip
from faregauge.functions.utc import DAY, floor_div, to_micros, shift_timestamp, utc_day
from faregauge.functions.validity import airport_rules, passes_all_rules
from faregauge.operators.scoring import filter_deals
from faregauge.operators.staging import filter_valid_quarters
from faregauge.primitives.as_of import as_of_join
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.ordered import OrderedGroups
from faregauge.schemas import ROUTE
from faregauge.storage.scratch import materialize

# Time bucket (cell) widths in microseconds: day, hour, minute, second and three sub-second levels.
_CELL_WIDTHS = (to_micros(DAY), 3_600_000_000, 60_000_000, 1_000_000, 10_000, 100, 1)
# Day cells use the week as a join key, so a watch only matches deals in the weeks it overlaps.
_WEEK = 7 * to_micros(DAY)
_END_OF_TIME = 1 << 62


def clean_watches(raw_watches: DataFrame) -> DataFrame:
    """Return watches with a valid route and a non-empty active interval."""
    has_valid_interval = F.isnull("removed_at") | (
        F.col("added_at") < F.col("removed_at")
    )
    return (
        raw_watches.filter(passes_all_rules(airport_rules()) & has_valid_interval)
        .withColumns(route_columns())
        .select("watch_id", *ROUTE, "channel", "added_at", "removed_at")
    )


def filter_by_routes(snapshots: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep snapshots for the given routes, such as the busiest ones. Supports streaming."""
    return lookup_join(snapshots, routes.select(*ROUTE).distinct(), ROUTE, "left_semi")


def build_watch_timeline(watches: DataFrame) -> DataFrame:
    """Merge overlapping watches and return the times when each route's ``is_watched`` changes."""
    endpoints = F.stack(F.lit(2), "added_at", F.lit(1), "removed_at", F.lit(-1))
    deltas = watches.select(*ROUTE, endpoints.alias("since", "step")).filter(
        F.isnotnull("since")
    )
    route_groups = OrderedGroups.over_time(deltas, ROUTE, "since")
    net_deltas = route_groups.aggregate(deltas, ["since"], F.sum("step").alias("step"))
    prev_active_count = F.zeroifnull("in_force")
    return (
        route_groups.before(net_deltas, ["since"], in_force=(F.sum, F.col("step")))
        .withColumn("is_watched", prev_active_count + F.col("step") > 0)
        .filter(F.col("is_watched") != (prev_active_count > 0))
        .select(*ROUTE, "since", "is_watched")
    )


def filter_watched_snapshots(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """Keep snapshots polled while their route had any active watch, without duplicating rows."""
    timeline = materialize(build_watch_timeline(watches), "watch-timeline")
    joined = as_of_join(snapshots, timeline, ROUTE, "polled_at", "since")
    return joined.filter("is_watched").select(*snapshots.columns)


def compute_watchlist_coverage(
    watches: DataFrame,
    snapshots: DataFrame,
    fares: DataFrame,
    now: Column,
    stale_after: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Report poll freshness and the number of quarters with fares per route watched at ``now``."""
    is_active = (F.col("added_at") <= now) & (
        F.isnull("removed_at") | (now < F.col("removed_at"))
    )
    watch_counts = (
        watches.filter(is_active).groupBy(*ROUTE).agg(F.count("*").alias("watch_count"))
    )
    latest_polls = snapshots.groupBy(*ROUTE).agg(
        F.max("polled_at").alias("last_polled_at")
    )
    quarter_counts = (
        filter_valid_quarters(fares)
        .groupBy(*ROUTE)
        .agg(F.count_distinct("quarter").alias("quarters"))
    )
    status = (
        F.when(F.isnull("last_polled_at"), "never")
        .when(F.col("last_polled_at") < shift_timestamp(now, -stale_after), "stale")
        .otherwise("fresh")
    )
    return (
        watch_counts.join(latest_polls, list(ROUTE), "left")
        .join(quarter_counts, list(ROUTE), "left")
        .withColumns(
            {"poll_status": status, "baseline_quarters": F.zeroifnull("quarters")}
        )
        .drop("quarters")
    )


def build_watch_alert_digest(scores: DataFrame, watches: DataFrame) -> DataFrame:
    """Build one alert per watch and UTC day, summarising deals polled while the watch was active.

    Deals are pre-aggregated per route into hierarchical time buckets (cells), from days down to
    microseconds. Each watch uses the largest cells contained in its interval: whole days, plus a
    bounded number of smaller cells at either end, regardless of the number of deals.
    """
    watch_start = F.col("watch_start")
    watch_end = F.col("watch_end")
    parent_start = F.col("parent") * F.col("parent_width")
    cell_start = F.col("cell") * F.col("width")

    def is_within_watch(start: Column, width_col: str) -> Column:
        return (watch_start <= start) & (start + F.col(width_col) <= watch_end)

    cells = materialize(_aggregate_deals_by_cell(filter_deals(scores)), "deal-cells")
    week = F.when(F.col("width") == to_micros(DAY), F.col("parent"))
    deal_week_range = cells.agg(
        F.zeroifnull(F.min(week)), F.zeroifnull(F.max(week))
    ).first()
    cell_lookups = _build_cell_lookups(watches, *deal_week_range).filter(
        F.isnull("parent_width") | ~is_within_watch(parent_start, "parent_width")
    )
    return (
        lookup_join(cell_lookups, cells, [*ROUTE, "width", "parent"], "inner")
        .filter(is_within_watch(cell_start, "width"))
        .groupBy(
            "watch_id",
            utc_day("first_polled_at").alias("alert_date"),
            "channel",
            *ROUTE,
        )
        .agg(*_deal_aggregates())
    )


def _cell_levels() -> Column:
    """Generate a ``(width, parent_width)`` row per level; ``parent_width`` is null for days."""
    levels = [
        F.struct(
            F.lit(width).cast("bigint").alias("width"),
            F.lit(parent_width).cast("bigint").alias("parent_width"),
        )
        for parent_width, width in pairwise((None, *_CELL_WIDTHS))
    ]
    return F.inline(F.array(*levels))


def _parent_cell(micros: Column) -> Column:
    return floor_div(micros, F.coalesce("parent_width", F.lit(_WEEK)))


def _build_cell_lookups(
    watches: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Build join keys per watch: its weeks in range, and its endpoints' parents at finer levels."""
    endpoint_parents = [
        _parent_cell(F.col(name)) for name in ("watch_start", "watch_end")
    ]
    weeks = F.sequence(
        *[clip(week, first_week, last_week) for week in endpoint_parents]
    )
    parents = F.when(F.isnull("parent_width"), weeks).otherwise(
        F.array(*endpoint_parents)
    )
    return watches.select(
        "watch_id",
        "channel",
        *ROUTE,
        F.unix_micros("added_at").alias("watch_start"),
        F.coalesce(F.unix_micros("removed_at"), F.lit(_END_OF_TIME)).alias("watch_end"),
        _cell_levels(),
    ).withColumn("parent", F.explode(F.array_distinct(parents)))


def _aggregate_deals_by_cell(deals: DataFrame) -> DataFrame:
    micros = F.unix_micros("first_polled_at")
    return (
        deals.groupBy(*ROUTE, F.col("polled_at").alias("first_polled_at"))
        .agg(
            F.count("*").alias("deal_count"),
            F.min("price_usd").alias("low_price_usd"),
            F.max("deal_score").alias("best_deal_score"),
        )
        .select("*", _cell_levels())
        .withColumns(
            {"parent": _parent_cell(micros), "cell": floor_div(micros, F.col("width"))}
        )
        .groupBy(*ROUTE, "width", "parent", "cell")
        .agg(*_deal_aggregates())
    )


def _deal_aggregates() -> list[Column]:
    return [
        F.sum("deal_count").alias("deal_count"),
        F.min("first_polled_at").alias("first_polled_at"),
        F.min("low_price_usd").alias("low_price_usd"),
        F.max("best_deal_score").alias("best_deal_score"),
    ]
