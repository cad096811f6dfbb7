"""Test CLI commands run in sequence against a small warehouse."""

import json

import pytest

from skyledger import schemas
from skyledger.cli import main
from skyledger.plans.dashboard import CARDS
from skyledger.plans.ingest import LANDED_PAYLOADS
from skyledger.sources.configuration import resolve_locations
from skyledger.sources.files import read_locations
from tests.samples import (
    CITIES,
    make_response_block,
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    count_by_column,
    make_daily_payloads,
    list_data_files,
    make_df,
    january_date,
    make_reading,
    make_archive_blocks,
    values,
)


@pytest.fixture
def bare_command(warehouse):
    common_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    return lambda *args: main([str(arg) for arg in (*args, *common_args)])


@pytest.fixture
def command(bare_command, tmp_path):
    """Return a CLI runner for a warehouse that is already set up with the sample cities."""
    bare_command(
        "setup", "--locations", write_city_file(tmp_path / "cities.csv", CITIES)
    )
    return bare_command


def write_city_file(path, cities):
    path.write_text(
        "\n".join(
            [
                ",".join(schemas.LOCATIONS),
                *(f"{i},{city},1,2" for i, city in enumerate(cities)),
            ]
        )
    )
    return path


def write_json_lines(path, rows):
    path.write_text(
        "\n".join(
            json.dumps(row, default=lambda value: value.isoformat()) for row in rows
        )
    )
    return path


def test_fills_missing_city_and_merges_late_row(spark, warehouse, command, tmp_path):
    warehouse.bronze.append_days(make_bronze_df(spark, make_daily_batch(1, ["Alba"])))
    blocks_path = write_json_lines(tmp_path / "old.jsonl", make_archive_blocks(1))
    command(
        "fill-gaps",
        "--start",
        january_date(1),
        "--end",
        january_date(1),
        "--blocks",
        blocks_path,
    )
    assert values(warehouse.gold.read(), "city", "hours_of_data") == [
        ("Alba", 16),
        ("Brix", 16),
    ]

    warehouse.bronze.append_days(
        make_bronze_df(spark, [make_reading("Brix", ingested_at=utc_timestamp(9))])
    )
    command("transform", "--all")
    command("merge-late")
    assert values(warehouse.gold.read(), "city", "hours_of_data") == [
        ("Alba", 16),
        ("Brix", 17),
    ]

    files_before = list_data_files(warehouse)
    command("merge-late")
    assert list_data_files(warehouse) == files_before


def test_configured_service_is_called_once_by_ingest_and_on_every_daily_run(
    warehouse, command, tmp_path
):
    # Serve a mock response from a file; the "#" keeps the query parameters out of the file path.
    response_path = tmp_path / "response.json"
    response_path.write_text(json.dumps([make_response_block(1)] * len(CITIES)))
    command("setup", "--forecast-url", f"{response_path.as_uri()}#", "--connections", 1)
    for _ in range(2):
        command("ingest")
    assert warehouse.bronze.read().count() == 48
    assert warehouse.table(LANDED_PAYLOADS).read().count() == len(CITIES)
    command("daily")
    assert warehouse.table(LANDED_PAYLOADS).read().count() == 2 * len(CITIES)


def test_daily_run_fails_without_source(command):
    with pytest.raises(SystemExit, match="no source"):
        command("daily")


def test_mismatched_locations_are_rejected_except_by_setup(
    warehouse, command, tmp_path
):
    backfill_args = [
        "backfill",
        "--force",
        "--start",
        january_date(1),
        "--end",
        january_date(1),
    ]
    backfill_args += [
        "--blocks",
        write_json_lines(tmp_path / "old.jsonl", make_archive_blocks(1)),
    ]
    for location_args in (["--locations", tmp_path / "cities.csv"], []):
        command(*backfill_args, *location_args)
        assert count_by_column(warehouse.bronze.read(), "city") == dict.fromkeys(
            CITIES, 24
        )
    with pytest.raises(SystemExit, match="other cities"):
        command(
            *backfill_args,
            "--locations",
            write_city_file(tmp_path / "other.csv", ["Cora"]),
        )
    command("setup", "--locations", tmp_path / "other.csv")
    assert values(resolve_locations(warehouse), "city") == ["Cora"]


def test_populated_warehouse_does_not_fall_back_to_default_locations(
    spark, warehouse, bare_command
):
    warehouse.bronze.append_days(make_bronze_df(spark, make_daily_batch(1)))
    with pytest.raises(SystemExit, match="no list of cities"):
        bare_command("publish")


def test_stream_processes_available_data_and_stops(spark, warehouse, command, tmp_path):
    make_df(spark, schemas.PAYLOADS, make_daily_payloads(1)).write.parquet(
        str(tmp_path / "landing")
    )
    command("stream", "ingest", "--landing", tmp_path / "landing")
    assert warehouse.bronze.read().count() == 48


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--start", january_date(9), "--end", january_date(1)], "after its end"),
        ([], "either a start"),
        (["--days", 2], "--blocks"),
    ],
)
def test_backfill_rejects_invalid_options(command, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command("backfill", *options)


def test_reads_default_locations(spark):
    assert values(read_locations(spark), "location_idx") == [0, 1, 2, 3, 4]
