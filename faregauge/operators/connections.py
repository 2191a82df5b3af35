"""Lowest-cost paths between airports on separate tickets, using baseline medians as leg prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.schemas import ROUTE
from faregauge.storage.scratch import materialize

_TRIP_KEYS = ("quarter_bucket", "start_airport", "end_airport")
_COST_TYPE = "decimal(22,2)"


def get_busiest_airports(baselines: DataFrame, count: int = 10) -> list[str]:
    """Return the top ``count`` airports by total passengers across all routes and quarters."""
    ranked_airports = (
        _build_legs(baselines)
        .groupBy("start_airport")
        .agg(F.sum("total_passengers").alias("passengers"))
        .orderBy(F.desc("passengers"), "start_airport")
    )
    return [row.start_airport for row in ranked_airports.take(count)]


def find_cheapest_connections(
    baselines: DataFrame, start_airports: Sequence[str]
) -> DataFrame:
    """Find the lowest cost per quarter from each start airport to every reachable airport.

    Runs Bellman-Ford on DataFrames until convergence. Each iteration adds one leg to only the
    trips improved by the previous iteration, and keeps the best trip per destination.
    """
    legs = _build_legs(baselines)
    direct_legs = legs.filter(F.col("start_airport").isin(list(start_airports)))
    onward_legs = legs.select(
        "quarter_bucket",
        F.col("start_airport").alias("stop"),
        "end_airport",
        F.col("median_fare_usd").alias("leg_fare"),
    )
    trips = direct_legs.select(
        *_TRIP_KEYS,
        F.col("median_fare_usd").cast(_COST_TYPE).alias("best_cost_usd"),
        F.lit(1).cast("bigint").alias("leg_count"),
        F.lit(True).alias("improved"),
        F.col("median_fare_usd").alias("direct_fare_usd"),
    )
    while not trips.filter("improved").isEmpty():
        trips = materialize(_extend_trips(trips, onward_legs), "trips")
    saving = (F.col("direct_fare_usd") - F.col("best_cost_usd")).cast("decimal(18,2)")
    return trips.drop("improved").withColumn("saving_usd", saving)


def _build_legs(baselines: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), *ROUTE, *reversed(ROUTE)).alias(
        "start_airport", "end_airport"
    )
    return baselines.filter(F.col("quarter_bucket").between(1, 4)).select(
        "quarter_bucket", both_directions, "median_fare_usd", "total_passengers"
    )


def _extend_trips(trips: DataFrame, onward_legs: DataFrame) -> DataFrame:
    extended_trips = (
        trips.filter("improved")
        .withColumnRenamed("end_airport", "stop")
        .join(onward_legs, ["quarter_bucket", "stop"])
        .filter(F.col("end_airport") != F.col("start_airport"))
        .select(
            *_TRIP_KEYS,
            (F.col("best_cost_usd") + F.col("leg_fare"))
            .cast(_COST_TYPE)
            .alias("best_cost_usd"),
            (F.col("leg_count") + 1).alias("leg_count"),
            "improved",
        )
    )
    # False sorts before true, so an existing trip wins a tie with a new one.
    return (
        trips.withColumn("improved", F.lit(False))
        .unionByName(extended_trips, allowMissingColumns=True)
        .groupBy(*_TRIP_KEYS)
        .agg(
            F.min(F.struct("best_cost_usd", "leg_count", "improved")).alias("best"),
            F.max("direct_fare_usd").alias("direct_fare_usd"),
        )
        .select(*_TRIP_KEYS, "best.*", "direct_fare_usd")
    )
