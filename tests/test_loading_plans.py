"""Compare the archive and poll ingestion plans with row-by-row reference readers."""

from collections import Counter

import pytest

from faregauge.sources.archives import ACCEPTED_HEADERS
from tests.support.awkward import write_tables
from tests.support.brute_force import read_archive, read_message
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    read_input_rows,
    run_sql_file,
)


@pytest.fixture
def archives(data_dir):
    return [
        row | {"read": read_archive(row)}
        for row in read_input_rows(data_dir, "fare_archives")
    ]


@pytest.fixture
def offers(data_dir):
    return [
        row
        for message in read_input_rows(data_dir, "poll_messages")
        for row in read_message(message)
    ]


@pytest.fixture
def refreshed(data_dir, archives):
    """Map each (year, quarter) to its expected outcome and fares after a refresh."""
    history = group_rows(
        read_input_rows(data_dir, "fares_historical"), "year", "quarter"
    )
    quarters = {quarter: ("kept", fares) for quarter, fares in history.items()}
    latest_archives = {
        row["file_name"]: row
        for row in sorted(archives, key=lambda row: row["archive_id"])
    }
    for quarter, files in group_rows(
        latest_archives.values(), "release_year", "release_quarter"
    ).items():
        if any(file["read"].error_kind for file in files):
            quarters[quarter] = "failed", history.get(quarter, [])
        else:
            fares = group_rows(
                (f for file in files for f in file["read"].fares), "year", "quarter"
            )
            outcome = "replaced" if quarter in history else "added"
            quarters[quarter] = outcome, fares.get(quarter, [])
    return quarters


@pytest.fixture
def refreshed_dir(data_dir, refreshed, tmp_path):
    """Return a directory containing the refreshed fares and the unchanged deliveries."""
    tables = {
        "fares_historical": [fare for _, fares in refreshed.values() for fare in fares],
        "snapshot_deliveries": read_input_rows(data_dir, "snapshot_deliveries"),
    }
    return write_tables(tmp_path, tables)


def test_load_fare_archives(found, archives):
    assert_same_rows(found, [fare for row in archives for fare in row["read"].fares])


def test_fare_load_manifest(found, archives):
    id_columns = ("archive_id", "file_name", "release_year", "release_quarter")
    expected = [
        {
            **{name: row[name] for name in id_columns},
            "status": "failed" if row["read"].error_kind else "loaded",
            "error_kind": row["read"].error_kind,
            "records_read": row["read"].records_read,
            "rows_loaded": len(row["read"].fares),
        }
        for row in archives
    ]
    assert_same_rows(found, expected)


def test_resume_fare_load(found, archives):
    expected = []
    for (name,), downloads in group_rows(archives, "file_name").items():
        fares_by_archive = {
            d["archive_id"]: d["read"].fares
            for d in downloads
            if not d["read"].error_kind
        }
        first_valid_id = min(fares_by_archive, default=None)
        expected.append(
            {
                "file_name": name,
                "archive_id": first_valid_id,
                "download_count": len(downloads),
                "stored_rows": len(fares_by_archive.get(first_valid_id, [])),
                "stored_passengers": sum(
                    fare["passengers"]
                    for fare in fares_by_archive.get(first_valid_id, [])
                ),
            }
        )
    assert_same_rows(found, expected)


def test_refresh_fare_quarters(found, refreshed):
    expected = [
        {
            "year": year,
            "quarter": quarter,
            "outcome": outcome,
            "row_count": len(fares),
            "total_passengers": sum(fare["passengers"] or 0 for fare in fares),
            "last_loaded_at": max((fare["loaded_at"] for fare in fares), default=None),
        }
        for (year, quarter), (outcome, fares) in refreshed.items()
    ]
    assert_same_rows(found, expected)


def test_baselines_after_refresh(found, refreshed_dir):
    assert_same_rows(found, run_sql_file(refreshed_dir, "route_baselines"))


def test_check_baseline_relationship(found, data_dir, refreshed_dir):
    market_columns = ("route_origin", "route_dest", "quarter_bucket")
    before, after = (
        group_rows(run_sql_file(folder, "route_baselines"), *market_columns)
        for folder in (data_dir, refreshed_dir)
    )
    expected = [
        dict(
            zip(market_columns, key),
            problem=problem,
            row_count=left[key][0]["sample_size"],
        )
        for problem, left, right in (
            ("no_fares", before, after),
            ("no_baseline", after, before),
        )
        for key in left.keys() - right.keys()
    ]
    assert {row["problem"] for row in expected} == {"no_fares", "no_baseline"}
    assert_same_rows(found, expected)


def test_archive_header_audit(found, archives):
    archive_counts = Counter()
    ambiguous_counts = Counter()
    for row in archives:
        for target, accepted in (
            ACCEPTED_HEADERS.items() if row["read"].headers is not None else ()
        ):
            matches = [header for header in accepted if header in row["read"].headers]
            key = (
                row["release_year"],
                row["release_quarter"],
                target,
                next(iter(matches), None),
            )
            archive_counts[key] += 1
            ambiguous_counts[key] += len(matches) > 1
    expected = [
        dict(
            zip(
                ("release_year", "release_quarter", "target_column", "matched_header"),
                key,
            ),
            archive_count=count,
            ambiguous_count=ambiguous_counts[key],
            blocks_load=key[3] is None and key[2] != "airline_id",
        )
        for key, count in archive_counts.items()
    ]
    assert_same_rows(found, expected)


def test_load_poll_messages(found, offers):
    assert_same_rows(found, offers)


def test_stream_poll_ingest(found, offers):
    distinct_offers = {tuple(row.values()): row for row in offers}
    assert len(distinct_offers) < len(offers)
    assert_same_rows(found, distinct_offers.values())


def test_refresh_end_to_end(found, data_dir, archives, offers, tmp_path):
    new_fares = [fare for row in archives for fare in row["read"].fares]
    updated_tables = {
        "fares_historical": read_input_rows(data_dir, "fares_historical") + new_fares,
        "price_snapshots": read_input_rows(data_dir, "price_snapshots") + offers,
    }
    assert_same_rows(
        found, run_sql_file(write_tables(tmp_path, updated_tables), "deal_scores")
    )
