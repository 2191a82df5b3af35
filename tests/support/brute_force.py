"""Row-by-row reference implementations of the two readers, using only the standard library."""

import csv
import io
import json
import math
import zipfile
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from fractions import Fraction

from faregauge.schemas import RAW_FARES
from faregauge.sources.archives import ACCEPTED_HEADERS


@dataclass
class ParsedArchive:
    error_kind: str | None = None
    headers: list[str] | None = None
    records_read: int = 0
    fares: list[dict] = field(default_factory=list)


def read_archive(archive: dict) -> ParsedArchive:
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b""))
        csv_names = [
            name for name in zip_file.namelist() if name.lower().endswith(".csv")
        ]
        if not csv_names:
            return ParsedArchive("no_csv")
        text = zip_file.read(csv_names[0]).decode("utf-8-sig")
    except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
        return ParsedArchive("unreadable")

    headers, *records = list(
        filter(None, csv.reader(io.StringIO(text, newline="")))
    ) or [[]]
    positions = {
        column: next(
            (headers.index(header) for header in aliases if header in headers), None
        )
        for column, aliases in ACCEPTED_HEADERS.items()
    }
    if any(
        position is None and column != "airline_id"
        for column, position in positions.items()
    ):
        return ParsedArchive("missing_header", headers)

    parsers = {"string": str, "double": float, "bigint": _parse_integer}
    parsed_rows = [
        {
            column: (
                None
                if idx is None
                else _try_parse(parsers[RAW_FARES[column]], record[idx] or None)
            )
            for column, idx in positions.items()
        }
        for record in records
        if len(record) == len(headers)
    ]
    valid_rows = [
        row | {"loaded_at": archive["landed_at"]}
        for row in parsed_rows
        if 0 < (row["mkt_fare_usd"] or 0) < math.inf and (row["passengers"] or 0) > 0
    ]
    return ParsedArchive(None, headers, len(records), valid_rows)


def read_message(message: dict) -> list[dict]:
    payload = _try_parse(json.loads, message["payload"])
    if not isinstance(payload, dict) or not isinstance(payload.get("offers"), list):
        return []
    polled_at = _try_parse(datetime.fromisoformat, payload.get("polled_at"))
    if polled_at is None or polled_at.tzinfo is None:
        return []
    return [
        _build_snapshot(payload, offer, polled_at.astimezone(UTC))
        for offer in payload["offers"]
    ]


def _build_snapshot(payload: dict, offer: dict, polled_at: datetime) -> dict:
    numeric_fields = {
        name: value for name, value in offer.items() if isinstance(value, int | float)
    }
    departure_date = _try_parse(date.fromisoformat, offer.get("departure_date"))
    cabin = offer.get("cabin_class")
    id_parts = [
        payload.get("origin"),
        payload.get("dest"),
        offer.get("carrier"),
        departure_date,
    ]
    id_parts += [
        polled_at.isoformat(),
        *([] if cabin in (None, "economy") else [cabin]),
    ]
    return {
        "snapshot_id": None if None in id_parts else "-".join(map(str, id_parts)),
        "polled_at": polled_at,
        "origin": payload.get("origin"),
        "dest": payload.get("dest"),
        "carrier": offer.get("carrier"),
        "cabin_class": cabin,
        "price_usd": _try_parse(float, numeric_fields.get("price_usd")),
        "seats_remaining": _try_parse(
            _parse_integer, numeric_fields.get("seats_remaining")
        ),
        "departure_date": departure_date,
        "days_to_departure": departure_date
        and (departure_date - polled_at.date()).days,
    }


def _parse_integer(value: str | float) -> int | None:
    number = Fraction(value)
    return int(number) if number.denominator == 1 else None


def _try_parse(parser: Callable, value: object):
    try:
        return None if value is None else parser(value)
    except (TypeError, ValueError):
        return None
