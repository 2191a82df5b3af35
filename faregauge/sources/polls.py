"""Parse a price poller's JSON responses into raw snapshots. Supports batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import snapshot_key
from faregauge.functions.parsing import parse_date, parse_timestamp, to_exact_integer
from faregauge.functions.utc import utc_day
from faregauge.schemas import POLL_MESSAGES, RAW_SNAPSHOTS

# Offers are parsed individually, so a malformed value in one does not affect the others.
MESSAGE_SCHEMA = "polled_at string, origin string, dest string, offers array<string>"
OFFER_SCHEMA = (
    "carrier string, cabin_class string, price_usd double, seats_remaining variant, "
    "departure_date string"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_snapshots(messages: DataFrame) -> DataFrame:
    """Return one raw snapshot per offer in each readable message, deriving its id and lead time."""
    lead_time = F.datediff("departure_date", utc_day("polled_at")).cast("bigint")
    offers = F.when(F.isnull("reason"), F.col("message.offers"))
    return (
        _parse_messages(messages)
        .select(
            "polled_at",
            "message.origin",
            "message.dest",
            F.explode(offers).alias("text"),
        )
        .withColumn("offer", F.from_json("text", OFFER_SCHEMA, _STRICT_JSON))
        .select("polled_at", "origin", "dest", "offer.*")
        .withColumn(
            "seats_remaining", to_exact_integer(_parse_exact_number("seats_remaining"))
        )
        .withColumn("departure_date", parse_date(F.col("departure_date")))
        .withColumns({"snapshot_id": snapshot_key(), "days_to_departure": lead_time})
        .select(*RAW_SNAPSHOTS)
    )


def find_unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be parsed into snapshots, with the rejection reason."""
    reason = F.explode(F.array_compact(F.array("reason"))).alias("reason")
    return _parse_messages(messages).select(*POLL_MESSAGES, reason)


def _parse_exact_number(variant_col: str) -> Column:
    """Parse a JSON number as an exact decimal. Strings and other types become null."""
    is_number = F.schema_of_variant(variant_col).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(variant_col, "$", "decimal(38,18)"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``message``, ``polled_at`` and, for unreadable messages, a ``reason``.

    Callers drop rows by exploding an empty array, since a filter would be pushed down below this
    projection and re-parse the JSON for every field it references.
    """
    # The parser ignores trailing garbage, so wrap the payload in an array, followed by a sentinel
    # it cannot contain. Only a single JSON value gives two elements with the sentinel intact.
    sentinel = F.md5("payload")
    envelope = F.from_json(
        F.concat(F.lit("["), "payload", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')),
        f"array<struct<{MESSAGE_SCHEMA}, _seal string>>",
        _STRICT_JSON,
    )
    is_valid_json = F.get("envelope", 1)["_seal"].eqNullSafe(sentinel) & (
        F.size("envelope") == 2
    )
    reason = (
        F.when(~is_valid_json | F.isnull("message"), "not_a_json_object")
        .when(F.isnull("polled_at"), "no_poll_time")
        .when(F.isnull("message.offers"), "no_offers")
    )
    return (
        messages.select(*POLL_MESSAGES, envelope.alias("envelope"))
        .withColumn("message", F.get("envelope", 0))
        .withColumn("polled_at", parse_timestamp(F.col("message.polled_at")))
        .withColumn("reason", reason)
    )
