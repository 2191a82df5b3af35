"""Small synthetic input tables covering the edge cases that the schemas allow.

The data is skewed towards one route and one itinerary. Prices include ties and threshold values,
timestamps fall on period boundaries and around a daylight saving transition, and every nullable
column has nulls. The corrupt archives and malformed messages are intentional.
"""

import json
import math
import zipfile
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from faregauge.sources.landing import INPUT_TABLES
from tests.support import rows as make
from tests.support.rows import CSV_HEADER, time_at

_ROUTES = [
    *[("AAA", "BBB")] * 7,
    ("AAA", "CCC"),
    ("BBB", "CCC"),
    ("CCC", "DDD"),
    ("DDD", "aaa"),
    ("", "AAA\n"),
    ("ＡAA", "𝔸AA"),
]
_CARRIERS = ["Q0"] * 5 + ["R1", "R1", "q0", "--", "", "_null_", None]
_CABINS = ["economy"] * 6 + ["business", "ECONOMY", "", None]
_PRICES = [
    50.5,
    85.0,
    86.7,
    99.995,
    100.0,
    100.004,
    102.0,
    127.5,
    150.0,
    170.0,
    200.0,
    400.0,
]
_BAD_PRICES = [None, 0.0, -1.0, math.nan, math.inf, 1e16, 0.004, 1.005, 9.5e15]
_DEPARTURES = [
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 5, 3),
    date(2025, 12, 31),
    None,
]
_LOAD_TIMES = [
    time_at(days=-2),
    time_at(days=3),
    time_at(days=20, hours=23),
    time_at(days=21),
    time_at(days=21, hours=5),
]
_POLL_DAYS = 45


def generate_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    snapshots = _generate_snapshots(rng, 2400)
    return {
        "fares_historical": _generate_fares(rng),
        "price_snapshots": snapshots,
        "snapshot_deliveries": _generate_deliveries(rng, snapshots),
        "poll_messages": _generate_messages(rng),
        "fare_archives": _generate_archives(rng),
        "route_watchlist": _generate_watches(rng, snapshots),
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all six input tables as Parquet; those missing from `rows_by_table` are empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            make.arrow_table(rows_by_table.get(name, []), columns),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_airports(rng: Random) -> dict[str, str | None]:
    origin, dest = rng.sample(rng.choice(_ROUTES), 2)
    return {"origin": rng.choices([origin, dest, None], [30, 1, 1])[0], "dest": dest}


def _random_price(rng: Random) -> float | None:
    common_price = rng.choice(_PRICES)
    arbitrary_price = rng.randrange(6000, 26000) / 100
    return rng.choices(
        [common_price, arbitrary_price, rng.choice(_BAD_PRICES)], [6, 6, 1]
    )[0]


def _random_poll_time(rng: Random) -> datetime:
    jitter = rng.choice([0, 0, -1, 1, rng.randrange(900_000_000)])
    return time_at(hours=6 * rng.randrange(4 * _POLL_DAYS), microseconds=jitter)


def _generate_fares(rng: Random) -> list[dict]:
    fares = [
        make.fare(
            _random_price(rng),
            **_random_airports(rng),
            year=rng.choice([2022, 2024, 2025, 2025, None]),
            quarter=rng.choice([1, 1, 2, 2, 2, 3, 4, 0, None]),
            carrier=rng.choice(_CARRIERS),
            airline_id=rng.choice([7, None]),
            passengers=rng.choice([1, 1, 1, 1, 2, 3, 50, 0, None]),
            distance_miles=rng.choice([300, 1000, 2500, 0, None]),
            loaded_at=rng.choice(_LOAD_TIMES),
        )
        for _ in range(1800)
    ]
    hot_key_fares = [
        make.fare(_random_price(rng), loaded_at=_LOAD_TIMES[0]) for _ in range(400)
    ]
    duplicates = [make.fare(150.0, loaded_at=_LOAD_TIMES[0])] * 300
    reloaded_fares = [
        row | {"loaded_at": time_at(days=9)}
        for row in fares
        if row["loaded_at"] == _LOAD_TIMES[1]
    ]
    zero_median = make.fare(0.004, origin="EEE", dest="FFF", loaded_at=_LOAD_TIMES[0])
    new_market = make.fare(120.0, origin="FFF", dest="GGG", loaded_at=_LOAD_TIMES[-1])
    replaced_market = make.fare(80.0, origin="GGG", dest="HHH", year=2024, quarter=3)
    null_quarter_fares = [
        make.fare(400.0, quarter=None, loaded_at=_LOAD_TIMES[0])
    ] * 101
    single_fare_markets = [zero_median, new_market, replaced_market]
    return [
        *fares,
        *hot_key_fares,
        *duplicates,
        *reloaded_fares,
        *null_quarter_fares,
        *single_fare_markets,
    ]


def _generate_snapshots(rng: Random, count: int) -> list[dict]:
    def make_snapshot(index: int) -> dict:
        snapshot_id = rng.choices([f"s{count}-{index}", "shared", None], [20, 1, 1])[0]
        row = make.snapshot(
            snapshot_id,
            _random_price(rng),
            polled_at=_random_poll_time(rng),
            seats_remaining=rng.choice([3, 9, 45, 0, None]),
            days_to_departure=rng.choice([0, 6, 7, 29, 30, 62, 62, 62, 120, -1, None]),
        )
        if index % 3 == 0:
            return row
        rare_route = rng.choice([("EEE", "FFF"), ("GGG", "FFF"), ("XXX", "YYY")])
        airports = (
            _random_airports(rng)
            if index % 20
            else dict(zip(("origin", "dest"), rare_route))
        )
        return {
            **row,
            **airports,
            "carrier": rng.choice(_CARRIERS),
            "cabin_class": rng.choice(_CABINS),
            "departure_date": rng.choice(_DEPARTURES),
        }

    snapshots = [make_snapshot(index) for index in range(count)]
    return snapshots + rng.choices(snapshots, k=count // 10)


def _generate_deliveries(rng: Random, snapshots: list[dict]) -> list[dict]:
    polls = _generate_snapshots(rng, 700) + rng.sample(snapshots, 60)
    corrections = [
        row
        | rng.choice(
            [{"price_usd": _random_price(rng)}, {"polled_at": _random_poll_time(rng)}]
        )
        for row in rng.sample(polls, 150)
    ]
    delays = [
        timedelta(seconds=s) for s in (-5, 0.5, 30, 30, 21600, 21600.000001, 900_000)
    ]
    deliveries = [
        row | {"received_at": row["polled_at"] + rng.choice(delays)}
        for row in polls + corrections
    ]
    deliveries.sort(key=lambda row: row["received_at"])
    return [
        row | {"delivery_id": 10_000 * (index - 50)}
        for index, row in enumerate(deliveries)
    ]


def _generate_watches(rng: Random, snapshots: list[dict]) -> list[dict]:
    durations = [
        timedelta(seconds=s) for s in (-60, 0, 0.000001, 300, 21600, 86400, 400_000)
    ]

    def make_watch(watch_id: int) -> dict:
        start = rng.choice(snapshots)["polled_at"] + rng.choice(durations[:3])
        end_candidates = [
            start + rng.choice(durations),
            rng.choice(snapshots)["polled_at"],
            None,
        ]
        end = rng.choices(end_candidates, [40, 1, 1])[0]
        channel = rng.choice(["email", "SMS", None])
        return make.watch(
            watch_id, start, end, **_random_airports(rng), channel=channel
        )

    never_polled = make.watch(-1, time_at(), None, origin="ZZZ")
    return [
        *map(make_watch, range(150)),
        never_polled,
        make.watch(-2, time_at(days=44), None),
    ]


def _generate_messages(rng: Random) -> list[dict]:
    poll_times = [
        "2025-03-09T02:30:00Z",
        "2025-03-08T23:59:59.250100-05:00",
        "2025-03-10T06:00+05:30",
    ]
    offer_overrides = [
        *[{}] * 6,
        {"price_usd": "120"},
        {"price_usd": None, "extra": {"carrier": [1]}},
        {"seats_remaining": "few"},
        {"departure_date": "2025-02-30"},
        {"carrier": 'Ø"7', "cabin_class": "first"},
        {"carrier": None},
    ]
    valid_payloads = [
        make.payload(
            *[
                make.offer(price_usd=rng.choice(_PRICES)) | rng.choice(offer_overrides)
                for _ in range(rng.randrange(5))
            ],
            polled_at=rng.choice(poll_times),
            **_random_airports(rng),
        )
        for _ in range(40)
    ]
    malformed_payloads = [
        None,
        "",
        "<html>busy</html>",
        valid_payloads[0][:-1],
        valid_payloads[1] + " and more",
        f"[{valid_payloads[2]}]",
        json.dumps({"error": "quota"}),
        make.payload(make.offer(), polled_at="2025-03-09T02:30:00"),
        make.payload(offers=None),
    ]
    payloads = [*valid_payloads, *malformed_payloads, *valid_payloads[:10]]
    return [make.message(index, payload) for index, payload in enumerate(payloads)]


def _generate_archives(rng: Random) -> list[dict]:
    def make_csv(year: int, quarter: int) -> str:
        records = [
            ",".join(
                [
                    rng.choice([f"{year}"] * 9 + ["", "2019"]),
                    f"{quarter}.00",
                    rng.choice(["AAA", '"B,B"', '""', "NEW"]),
                    rng.choice(["BBB", '"C\r\nC"', 'D"D', '"E""E"']),
                    rng.choice(["7", "", "seven"]),
                    rng.choice(["Q0", "NA", "Ø7"]),
                    rng.choice(
                        ["99.995", "150", "1e2", '"1,204.50"', "nan", "inf", "0", "12d"]
                    ),
                    rng.choice(["1", "1", "2.00", "1.5", "0"]),
                    rng.choice(["300", "300", "", "far", "300,extra"]),
                ]
            )
            for _ in range(60)
        ]
        return "\r\n".join([CSV_HEADER, *records[:30], "", *records[30:]])

    uncompressed_zip = make.make_zip({"a.csv": make_csv(2025, 1)}, zipfile.ZIP_STORED)
    downloads = [
        ("a", 2024, 3, None),
        (
            "b",
            2024,
            3,
            make.make_zip({"readme.txt": "x", "B.CSV": "\ufeff" + make_csv(2024, 3)}),
        ),
        ("c", 2025, 1, uncompressed_zip),
        ("d", 2025, 1, uncompressed_zip.replace(b"AAA", b"AAB")),
        (
            "e",
            2026,
            1,
            make.make_zip({"e.csv": make_csv(2026, 1).replace("AirlineID", "Carrier")}),
        ),
        (
            "f",
            2022,
            2,
            make.make_zip({"f.csv": CSV_HEADER, "g.csv": make_csv(2022, 2)}),
        ),
        ("g", 2026, 2, make.make_zip({"g.csv": make_csv(2026, 2).lower()})),
        ("h", 2026, 2, make.make_zip({"h.csv": ""})),
        ("i", 2026, 2, make.make_zip({"readme.txt": "x"})),
        ("a", 2024, 3, make.make_zip({"a.csv": make_csv(2024, 3)})),
        ("b", 2024, 3, make.make_zip({"b.csv": make_csv(2024, 3)})),
        ("c", 2025, 1, uncompressed_zip[:-30]),
        ("a", 2024, 3, make.make_zip({"a.csv": make_csv(2024, 3)})),
    ]
    return [
        make.archive(
            index,
            content,
            file_name=f"{name}.zip",
            release_year=year,
            release_quarter=quarter,
            landed_at=time_at(days=60, hours=7 * index),
        )
        for index, (name, year, quarter, content) in enumerate(downloads)
    ]
