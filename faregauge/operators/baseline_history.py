"""Point-in-time baselines as of each fare load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.operators.staging import with_quarter_bucket
from faregauge.primitives.ordered import OrderedGroups
from faregauge.primitives.running_quantiles import compute_running_quartiles
from faregauge.schemas import MARKET, QUARTILES
from faregauge.storage.scratch import materialize


def build_baseline_states(fares: DataFrame) -> DataFrame:
    """Compute cumulative fare quartiles and counts per market as of each load (``valid_from``)."""
    return compute_running_quartiles(
        with_quarter_bucket(fares), MARKET, "loaded_at", "fare_usd"
    ).select(
        *MARKET,
        F.col("loaded_at").alias("valid_from"),
        *[
            F.get("quartiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ],
        F.col("n").alias("sample_size"),
    )


def build_baseline_versions(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever any quartile changes."""
    states = materialize(states, "baseline-states")
    order_by = ["valid_from"]
    markets = OrderedGroups.over_time(states, MARKET, "valid_from")
    quartiles = F.array(*QUARTILES)
    state = F.struct("valid_from", quartiles.alias("quartiles"))
    changes = markets.before(states, order_by, previous=(F.max, state))
    changes = changes.filter(~quartiles.eqNullSafe(F.col("previous.quartiles")))
    versions = markets.before(changes, order_by, earlier=(F.sum, F.lit(1)))
    return markets.after(
        versions, order_by, valid_to=(F.min, F.col("valid_from"))
    ).select(
        *MARKET,
        (F.zeroifnull("earlier") + 1).alias("version_number"),
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *QUARTILES,
        "sample_size",
    )
