"""Tests for the zipped CSV and poll response readers. All corrupt input is synthetic."""

import logging
import os
import zipfile
from datetime import UTC, date, datetime
from random import Random

import pyarrow as pa
import pytest

from faregauge.jobs.fare_loads import load_archives, load_new_files
from faregauge.schemas import RAW_FARES
from faregauge.sources.archives import decode_archives, read_archive_files
from faregauge.sources.polls import extract_snapshots, find_unreadable_messages
from faregauge.sources.zipped_csv import cut_into_blocks, split_into_fields
from faregauge.storage import layout
from tests.support.brute_force import read_archive
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.rows import (
    CSV_HEADER,
    archive,
    make_fares_zip,
    make_input_df,
    message,
    offer,
    payload,
    make_zip,
)


def decode(spark, *contents, **options):
    return decode_archives(
        make_input_df(spark, map(archive, range(len(contents)), contents)), **options
    )


def make_messages_df(spark, *payloads):
    return make_input_df(spark, map(message, range(len(payloads)), payloads))


@pytest.mark.parametrize("block_bytes", [1, 37, 1 << 20])
def test_parsed_records_are_independent_of_block_size(spark, block_bytes):
    rng = Random(block_bytes)
    fuzz_tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
        "x",
        " ",
        '"a\nb"',
        "\ufeff",
        "\x00",
    ]

    def make_record():
        noise = "".join(rng.choices(fuzz_tokens, k=rng.randrange(3)))
        return rng.choice(
            [f"2025,2,{noise},BBB,7,Q0,9.5,1,80", f"{noise}2025,2,A,B,7,Q0,9,1,8"]
        )

    texts = [
        "\n".join([CSV_HEADER, *[make_record() for _ in range(12)]]) for _ in range(60)
    ]
    contents = [make_zip({"f.csv": text}) for text in texts]
    expected = [read_archive(archive(0, content)) for content in contents]

    decoded = decode(spark, *contents, block_bytes=block_bytes)

    assert_same_rows(
        decoded.fares.select(*RAW_FARES),
        [f for result in expected for f in result.fares],
    )
    counts = collect_sorted_values(decoded.manifest, "archive_id", "records_read")
    assert counts == list(enumerate(result.records_read for result in expected))


def test_corruption_at_end_of_file_rejects_entire_archive(spark):
    text = "\n".join([CSV_HEADER, *["2025,2,AAA,BBB,7,Q0,99,1,80"] * 200, "END"])
    bad_checksum = make_zip({"f.csv": text}, zipfile.ZIP_STORED).replace(b"END", b"EMD")
    invalid_utf8 = make_zip({"f.csv": text.encode() + b"\xff"})

    decoded = decode(
        spark, bad_checksum, invalid_utf8, make_fares_zip(5), block_bytes=100
    )

    assert collect_sorted_values(decoded.fares, "archive_id") == [2]
    assert collect_sorted_values(decoded.manifest, "error_kind") == [
        None,
        "unreadable",
        "unreadable",
    ]


def test_single_byte_corruption_does_not_crash_load(spark):
    valid_zip = make_fares_zip(5, 6)
    corrupt_zips = [
        valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    ]
    outcomes = collect_sorted_values(
        decode(spark, *corrupt_zips).manifest, "status", "rows_loaded"
    )
    assert len(outcomes) == len(valid_zip)
    assert set(outcomes) == {("failed", 0), ("loaded", 2)}


def test_highest_priority_header_is_used_regardless_of_position(spark):
    text = (
        "ItinFare,Carrier,,DISTANCE,PASSENGERS,MktFare,OriginDest,ORIGIN,QUARTER,YEAR,MktFare\n"
        "1,Q0,x,80.0,2.00,3,BBB,AAA,2,2025,4"
    )
    fares = decode(spark, make_zip({"README": "x", "F.CSV": text})).fares
    assert collect_sorted_values(fares, "mkt_fare_usd", "passengers", "airline_id") == [
        (3.0, 2, None)
    ]


def test_load_logs_warning_for_each_missing_header(spark, warehouse, caplog):
    missing_headers_zip = make_zip(
        {"f.csv": CSV_HEADER.replace("AirlineID", "x").replace("MktFare", "mktfare")}
    )
    with caplog.at_level(logging.WARNING, "faregauge"):
        load_archives(
            warehouse,
            make_input_df(
                spark, [archive(1, missing_headers_zip), archive(2, make_fares_zip(5))]
            ),
        )
    assert [
        record.message for record in caplog.records if record.threadName == "MainThread"
    ] == [
        "1 archives have no header for airline_id",
        "1 archives have no header for mkt_fare_usd",
    ]


def test_archive_files_are_ordered_by_download_time(spark, tmp_path):
    for name, mtime in [
        ("a_2025_2.zip", 2000),
        ("b_2024_4_01.zip", 1000),
        ("other.zip", 500),
    ]:
        (tmp_path / name).write_bytes(make_fares_zip(5))
        os.utime(tmp_path / name, (mtime, mtime))
    archives = read_archive_files(spark, str(tmp_path))
    actual = collect_sorted_values(
        archives, "archive_id", "file_name", "release_year", "release_quarter"
    )
    assert [row[1:] for row in actual] == [
        ("other.zip", None, None),
        ("b_2024_4_01.zip", 2024, 4),
        ("a_2025_2.zip", 2025, 2),
    ]
    assert "binary" not in dict(archives.dtypes).values()


def test_manifest_includes_every_zip_regardless_of_mtime_or_name(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "it's a café"
    folder.mkdir()
    for names, mtime in [
        (["a_2025_2.zip"], 2000),
        (["b_2025_2.ZIP", "other.zip"], 1000),
    ]:
        for name in names:
            (folder / name).write_bytes(make_fares_zip(5))
            os.utime(folder / name, (mtime, mtime))
        load_new_files(warehouse, read_archive_files(spark, str(folder)))
    manifest = warehouse.table(layout.FARE_MANIFEST).read()
    assert collect_sorted_values(
        manifest, "file_name", "error_kind", "rows_loaded"
    ) == [
        ("a_2025_2.zip", None, 1),
        ("b_2025_2.ZIP", None, 1),
        ("other.zip", "unknown_release", 0),
    ]


def test_empty_file_is_reported_then_loaded_after_redownload(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "100% café"
    folder.mkdir()
    zip_path = folder / "a b_2025_2.zip"
    for content, mtime in [(b"", 1000), (b"", 1000), (make_fares_zip(5), 2000)]:
        zip_path.write_bytes(content)
        os.utime(zip_path, (mtime, mtime))
        load_new_files(warehouse, read_archive_files(spark, str(folder)))
    manifest = warehouse.table(layout.FARE_MANIFEST).read()
    assert collect_sorted_values(
        manifest, "rows_loaded", "file_name", "error_kind"
    ) == [
        (0, zip_path.name, "unreadable"),
        (1, zip_path.name, None),
    ]


def test_unclosed_quote_handling_is_independent_of_trailing_text_length(spark):
    record = "2025,2,AAA,BBB,7,Q0,99,1,80"
    suffixes = ['\n""x""' * line_count for line_count in (1, 20_000)]
    prefixes = ['2025,2,"AAA', '2025,2,AAA,BBB,7,Q0,99,1,"80']
    closed_quote = f'2025,2,"A{suffixes[1]}",BBB,7,Q0,99,1,80\n{record}'
    endings = [
        *(prefix + suffix for prefix in prefixes for suffix in suffixes),
        closed_quote,
    ]
    contents = [
        make_zip({"f.csv": f"{CSV_HEADER}\n{record}\n{ending}"}) for ending in endings
    ]
    manifest = decode(spark, *contents, block_bytes=50).manifest
    actual = [
        row[1:]
        for row in collect_sorted_values(
            manifest, "archive_id", "records_read", "rows_loaded"
        )
    ]
    assert actual == [(2, 1), (2, 1), (2, 2), (2, 2), (3, 3)]


@pytest.mark.parametrize("filling", [b"endless\n", b"one line"])
def test_text_after_unclosed_quote_is_discarded(filling):
    content = make_zip({"f.csv": b'a,b\n1,2\n3,"' + filling * (40 << 20)})
    batch = pa.record_batch({"archive": [1], "content": [content]})
    (blocks,) = cut_into_blocks([batch], 1 << 16, headers_only=False)
    assert blocks["block"].to_pylist() == [b"\n1,2\n", b'3,""']


def test_very_long_header_is_parsed(spark):
    text = f"{CSV_HEADER},{'x' * 200_000}\n2025,2,AAA,BBB,7,Q0,99,1,80,"
    assert collect_sorted_values(
        decode(spark, make_zip({"f.csv": text})).fares, "mkt_fare_usd"
    ) == [99]


def test_snapshot_id_and_lead_time_use_utc(spark):
    text = payload(
        offer(cabin_class="first"), polled_at="2025-03-08T21:30:00.0001-05:00"
    )
    snapshots = extract_snapshots(make_messages_df(spark, text))
    assert collect_sorted_values(
        snapshots, "snapshot_id", "polled_at", "days_to_departure"
    ) == [
        (
            "AAA-BBB-Q0-2025-05-02-2025-03-09T02:30:00.000100+00:00-first",
            datetime(2025, 3, 9, 2, 30, 0, 100, UTC),
            54,
        )
    ]


def test_invalid_value_becomes_null_without_affecting_other_fields(spark):
    offers = [
        offer(carrier="a", price_usd="120"),
        offer(carrier="b", price_usd={"amount": [1]}, seats_remaining=2.0),
        7,
        offer(carrier="c", seats_remaining=2.5, departure_date="2025"),
    ]
    snapshots = extract_snapshots(make_messages_df(spark, payload(*offers)))
    assert collect_sorted_values(
        snapshots, "carrier", "price_usd", "seats_remaining", "departure_date"
    ) == [
        (None, None, None, None),
        ("a", None, 9, date(2025, 5, 2)),
        ("b", None, 2, date(2025, 5, 2)),
        ("c", 99.5, None, None),
    ]


def test_payload_with_trailing_content_is_rejected(spark):
    suffixes = [',"x":1', ',"complete":true}<html>', ",{}", "]<html>", ',{"_seal":""}]']
    messages = make_messages_df(
        spark, *[payload(offer()) + suffix for suffix in suffixes]
    )
    assert extract_snapshots(messages).isEmpty()
    assert (
        collect_sorted_values(find_unreadable_messages(messages), "reason")
        == ["not_a_json_object"] * 5
    )


def test_iso_basic_timestamps_and_large_integers_are_parsed_exactly(spark):
    timestamps = [
        "20250301T060000Z",
        "20250301T0700+0100",
        "2025-03-01T06Z",
        "20250301T010000,0-05",
    ]
    payloads = [
        payload(offer(seats_remaining=2**53 + 1), polled_at=timestamp)
        for timestamp in timestamps
    ]
    actual = collect_sorted_values(
        extract_snapshots(make_messages_df(spark, *payloads)),
        "polled_at",
        "seats_remaining",
    )
    assert actual == [(datetime(2025, 3, 1, 6, tzinfo=UTC), 2**53 + 1)] * 4


def test_unreadable_messages_are_distinguished_from_empty_messages(spark):
    valid_json = payload(offer())
    payloads = [
        payload(),
        valid_json[:-1],
        valid_json * 2,
        payload(polled_at="now"),
        payload(offers={"a": 1}),
    ]
    messages = make_messages_df(spark, *payloads)
    assert extract_snapshots(messages).isEmpty()
    assert collect_sorted_values(
        find_unreadable_messages(messages), "message_id", "reason"
    ) == [
        (1, "not_a_json_object"),
        (2, "not_a_json_object"),
        (3, "no_poll_time"),
        (4, "no_offers"),
    ]


@pytest.mark.parametrize(("block_count", "record_count"), [(1000, 1), (8, 200_000)])
def test_blocks_are_parsed_in_bounded_batches(block_count, record_count):
    blocks = [
        {
            "number": number,
            "block": b"%d,x\n" % number * record_count,
            "width": 2,
            "positions": [0],
        }
        for number in range(block_count)
    ]
    batches = list(split_into_fields([pa.RecordBatch.from_pylist(blocks)], ["field"]))

    assert max(map(len, batches)) <= block_count / 4
    parsed = pa.Table.from_batches(batches)
    assert parsed["records_read"].to_pylist() == [record_count] * block_count
    last_values = [
        int(records[record_count - 1]["field"].as_py()) for records in parsed["records"]
    ]
    assert last_values == parsed["number"].to_pylist() == list(range(block_count))


def test_many_small_archives_are_decompressed_in_bounded_batches():
    content = make_zip({"fares.csv": "Year,Quarter\n2025,2\n"})
    archives = pa.record_batch({"archive": range(1000), "content": [content] * 1000})
    batches = list(cut_into_blocks([archives], 1 << 20, headers_only=False))

    assert max(map(len, batches)) <= 250
    assert pa.Table.from_batches(batches)["archive"].to_pylist() == list(range(1000))
