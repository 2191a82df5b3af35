"""Input row factories with sensible defaults. All airports, carriers and prices are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faregauge import schemas
from faregauge.sources.landing import INPUT_TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)
CSV_HEADER = (
    "Year,Quarter,Origin,Dest,AirlineID,UniqueCarrier,MktFare,Passengers,Distance"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def fare(price: float | None, **changes: object) -> dict:
    defaults = (2025, 2, "AAA", "BBB", None, "Q0", price, 1, 1000, time_at(days=-30))
    return dict(zip(schemas.RAW_FARES, defaults, strict=True)) | changes


def snapshot(snapshot_id: str | None, price: float | None, **changes: object) -> dict:
    defaults = (
        snapshot_id,
        time_at(),
        "AAA",
        "BBB",
        "Q0",
        "economy",
        price,
        9,
        date(2025, 5, 2),
        62,
    )
    return dict(zip(schemas.RAW_SNAPSHOTS, defaults, strict=True)) | changes


def delivery(
    delivery_id: int, snapshot_id: str | None, price: float, **changes: object
) -> dict:
    row = snapshot(snapshot_id, price, **changes)
    return {"delivery_id": delivery_id, "received_at": row["polled_at"]} | row


def watch(
    watch_id: int, added_at: datetime, removed_at: datetime | None, **changes
) -> dict:
    defaults = (watch_id, "BBB", "AAA", "email", added_at, removed_at)
    return dict(zip(schemas.WATCHLIST, defaults, strict=True)) | changes


def offer(**changes: object) -> dict:
    defaults = {
        "carrier": "Q0",
        "cabin_class": "economy",
        "price_usd": 99.5,
        "seats_remaining": 9,
    }
    return defaults | {"departure_date": "2025-05-02"} | changes


def payload(*offers: object, **changes: object) -> str:
    defaults = {
        "polled_at": "2025-03-01T00:00:00Z",
        "origin": "AAA",
        "dest": "BBB",
        "offers": offers,
    }
    return json.dumps(defaults | changes)


def message(message_id: int, text: str | None) -> dict:
    return {"message_id": message_id, "received_at": time_at(), "payload": text}


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_fares_zip(*prices: float, year: int = 2025, quarter: int = 2) -> bytes:
    records = [f"{year},{quarter},AAA,BBB,7,Q0,{price},1,1000" for price in prices]
    return make_zip({"fares.csv": "\n".join([CSV_HEADER, *records])})


def archive(archive_id: int, content: bytes | None, **changes: object) -> dict:
    defaults = (archive_id, f"file_{archive_id}.zip", 2025, 2, time_at(), content)
    return dict(zip(schemas.ARCHIVES, defaults, strict=True)) | changes


def arrow_table(rows: Iterable[Mapping], columns: schemas.Columns) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from factory rows, using the input schema that matches their columns."""
    rows = list(rows)
    (columns,) = (
        schema for schema in INPUT_TABLES.values() if schema.keys() == rows[0].keys()
    )
    return spark.createDataFrame(arrow_table(rows, columns))
