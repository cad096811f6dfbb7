"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.times import to_local_date, utc_now
from skyledger.operators.days import DayRange
from skyledger.operators.recovery import Mode
from skyledger.plans import (
    audit,
    backfill,
    compaction,
    daily,
    dashboard,
    ingest,
    merge,
    migrate,
    mirror,
    names,
    publish,
    setup,
    transform,
)
from skyledger.session import build_session
from skyledger.sources import configuration
from skyledger.sources.export import Export
from skyledger.sources.files import read_files, read_locations
from skyledger.sources.history import HistorySource, RecordedHistory
from skyledger.sources.relational import Database, RelationalTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import layers, monitors, quality
from skyledger.streaming.runner import read_parquet_stream

# Streaming job name -> (start function, input schema, whether it requires locations).
STREAMS = {
    "ingest": (layers.start_ingest, schemas.PAYLOADS, True),
    "all-layers": (layers.start_all_layers, schemas.PAYLOADS, True),
    "silver": (layers.start_silver, schemas.RAW_READINGS, False),
    "gold": (layers.start_gold, schemas.RAW_READINGS, False),
    "quality": (quality.start_quality, schemas.RAW_READINGS, True),
    "latest-conditions": (
        monitors.start_latest_conditions,
        schemas.RAW_READINGS,
        False,
    ),
    "extreme-alerts": (monitors.start_extreme_alerts, schemas.RAW_READINGS, True),
    "rain-windows": (monitors.start_rain_windows, schemas.RAW_READINGS, False),
}

# Strategies for populating silver and gold when loading an export.
UPPER_LAYERS = {"as-exported": setup.restore, "rebuilt": setup.rebuild_from_raw}

# JDBC property -> environment variable holding that database credential.
CREDENTIAL_ENV_VARS = {
    "user": "SKYLEDGER_JDBC_USER",
    "password": "SKYLEDGER_JDBC_PASSWORD",
}

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        dict(setting.split("=", 1) for setting in args.conf)
    )
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    warehouse.finish_rewrites()
    try:
        args.run(warehouse, args)
    except configuration.ConfigurationError as error:
        raise SystemExit(str(error)) from error


def run_setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the layers, save or update the city list and source configuration, and optionally import history."""
    spark = warehouse.spark
    if not args.export and (args.from_database or args.upper_layers):
        raise SystemExit("Moving a history in needs --export.")
    if args.locations:
        configuration.store_locations(warehouse, read_locations(spark, args.locations))
    elif args.export and not args.from_database:
        configuration.resolve_locations(
            warehouse, Export(spark, args.export).locations()
        )
    locations = configuration.resolve_locations(warehouse)
    configuration.store_sources(warehouse, _resolve_sources(warehouse, args))
    if args.export:
        export = Export(spark, args.export)
        if args.from_database:
            migrate.export_database(
                _build_database(spark, args.from_database),
                migrate.SourceTables(),
                locations,
                export,
            )
        setup.set_up(warehouse, export)
        if args.upper_layers:
            UPPER_LAYERS[args.upper_layers](warehouse, export)
    setup.count_table_rows(warehouse).show()


def run_daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the daily pipeline: fetch, ingest, transform, publish and audit."""
    locations = _load_locations(warehouse, args)
    daily.run_daily(
        warehouse, _load_payloads(warehouse, args, locations), locations, args.now
    ).checks.show(truncate=80)


def run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the daily forecast into bronze, skipping the fetch if today's batch already exists."""
    locations = _load_locations(warehouse, args)
    if args.payloads or to_local_date(args.now) not in warehouse.bronze.days():
        ingest.ingest(warehouse, _load_payloads(warehouse, args, locations), locations)


def run_transform(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clean the latest bronze batch and write it to silver."""
    if args.all:
        transform.transform_missing(warehouse, warehouse.bronze.read(), utc_now())
    else:
        transform.transform_latest(
            warehouse, warehouse.bronze.read_last_day(), utc_now(), args.once_per_day
        )


def run_publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Aggregate unpublished days into gold if they have enough silver rows."""
    locations = _load_locations(warehouse, args)
    publish.publish_pending(warehouse, warehouse.silver.read(), locations, utc_now())


def run_checks(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the five data quality checks on the latest bronze batch and log the results."""
    locations = _load_locations(warehouse, args)
    audit.audit_latest(
        warehouse, warehouse.bronze.read_last_day(), locations, utc_now()
    ).show(truncate=80)


def run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch, refetch or rebuild a historical date range."""
    now = utc_now()
    day_range = _resolve_day_range(args, to_local_date(now))
    mode = Mode.from_flags(args.force, args.skip_bronze)
    source = None if mode is Mode.REBUILD else _build_history_source(warehouse, args)
    outcomes = backfill.backfill(
        warehouse, source, _load_locations(warehouse, args), day_range, now, mode
    )
    lines = [
        f"{outcome.day}  {outcome.status:<8}{outcome.note}" for outcome in outcomes
    ]
    print(
        "\n".join(lines) or f"Nothing to do from {day_range.first} to {day_range.last}."
    )


def run_fill_gaps(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refetch incomplete city-days in a date range, insert the missing hours, and rebuild the range."""
    now = utc_now()
    day_range = _resolve_day_range(args, to_local_date(now))
    locations = _load_locations(warehouse, args)
    backfill.fill_city_gaps(
        warehouse,
        _build_history_source(warehouse, args),
        locations,
        day_range,
        to_local_date(now),
        only_short_days=True,
    )
    backfill.backfill(warehouse, None, locations, day_range, now, Mode.REBUILD)


def run_merge_late(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Merge late-arriving silver rows into days already published to gold."""
    merge.merge_stored_late_rows(warehouse, utc_now())


def run_repair_names(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Reassign readings with misspelled city names to the canonical city in silver and gold."""
    names.repair_city_names(warehouse, _load_locations(warehouse, args), utc_now())


def run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact small files in bronze, silver, gold and the audit log."""
    compaction.compact_warehouse(warehouse, args.target_mb << 20)


def run_dashboard(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Refresh the dashboard datasets from gold."""
    dashboard.refresh_dashboard(warehouse, warehouse.gold.read())


def run_copy_gold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Sync gold to a relational table: upsert new and revised days, and delete days that are not in gold."""
    table = RelationalTable(
        _build_database(warehouse.spark, args.url), args.table, schemas.GOLD
    )
    table.create_if_absent()
    print(f"Wrote {len(table.sync(warehouse.gold.read()))} day(s).")


def run_copy_layers(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally copy bronze, silver and the audit log to a relational database by appending missing rows."""
    for layer_name in args.layers:
        layer_df = warehouse.table(mirror.GROWING_LAYERS[layer_name].spec).read()
        mirror.copy_layer(
            _build_database(warehouse.spark, args.url), layer_name, layer_df
        )


def run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files arriving in a landing directory."""
    start_query, schema, needs_locations = STREAMS[args.job]
    if needs_locations:
        start_query = partial(start_query, locations=_load_locations(warehouse, args))
    # Gold processes the backlog in one micro-batch so that a day is not finalized before its last file is read.
    max_batch_bytes = None if args.job == "gold" else args.arrival_mb << 20
    stream_df = read_parquet_stream(
        warehouse.spark, args.landing, schema, max_batch_bytes
    )
    start_query(stream_df, warehouse, interval=args.interval).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="An hourly weather warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        subparser.add_argument(
            "--prefix", default="", help="put before the layers' names in the catalog"
        )
        subparser.add_argument(
            "--locations",
            help="file or folder of tracked cities; only setup can change them",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    def add_service_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--forecast-url", help="address of the service's forecast endpoint"
        )
        subparser.add_argument(
            "--archive-url", help="address of the service's archive endpoint"
        )
        subparser.add_argument(
            "--recorded-forecasts",
            help="payloads to replay by their stamps, instead of the service",
        )
        subparser.add_argument(
            "--calls-per-second", type=float, help="the limit for the whole cluster"
        )
        subparser.add_argument(
            "--connections", type=int, help="the number of tasks that call the service"
        )
        return subparser

    def add_history_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument("--start", type=date.fromisoformat, help="first day")
        subparser.add_argument(
            "--end", type=date.fromisoformat, help="last day (default: yesterday)"
        )
        subparser.add_argument(
            "--days", type=int, help="instead of --start: this many days before today"
        )
        subparser.add_argument(
            "--blocks", help="recorded answers, instead of the service"
        )
        return add_service_args(subparser)

    subparser = add_service_args(add_command("setup", run_setup))
    subparser.add_argument("--export", help="folder with the history to move in")
    subparser.add_argument(
        "--from-database",
        metavar="URL",
        help="first take that export from a relational warehouse",
    )
    subparser.add_argument(
        "--upper-layers",
        choices=UPPER_LAYERS,
        help="also fill silver and gold from the export",
    )

    for name, handler in (("daily", run_daily), ("ingest", run_ingest)):
        subparser = add_service_args(add_command(name, handler))
        subparser.add_argument("--payloads", help="landed answers, instead of a fetch")
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="the clock, for a replay",
        )

    scope_group = add_command("transform", run_transform).add_mutually_exclusive_group()
    scope_group.add_argument(
        "--all",
        action="store_true",
        help="every batch that silver lacks, not just the latest",
    )
    scope_group.add_argument(
        "--once-per-day",
        action="store_true",
        help="skip if anything was transformed today",
    )

    add_command("publish", run_publish)
    add_command("checks", run_checks)

    subparser = add_history_args(add_command("backfill", run_backfill))
    subparser.add_argument(
        "--force", action="store_true", help="also replace the days that bronze has"
    )
    subparser.add_argument(
        "--skip-bronze",
        action="store_true",
        help="fetch nothing; rebuild from stored bronze",
    )

    add_history_args(add_command("fill-gaps", run_fill_gaps))
    add_command("merge-late", run_merge_late)
    add_command("repair-names", run_repair_names)
    add_command("compact", run_compact).add_argument(
        "--target-mb", type=int, default=compaction.TARGET_BYTES >> 20
    )
    add_command("dashboard", run_dashboard)

    subparser = add_command("copy-gold", run_copy_gold)
    subparser.add_argument("--url", required=True, help="JDBC address of the database")
    subparser.add_argument("--table", default="weather_daily")

    subparser = add_command("copy-layers", run_copy_layers)
    subparser.add_argument("--url", required=True, help="JDBC address of the database")
    subparser.add_argument(
        "--layers",
        nargs="+",
        choices=mirror.GROWING_LAYERS,
        default=list(mirror.GROWING_LAYERS),
    )

    subparser = add_command("stream", run_stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("--landing", required=True, help="the folder to watch")
    subparser.add_argument(
        "--interval", help="such as '1 minute' (default: catch up, then stop)"
    )
    subparser.add_argument(
        "--arrival-mb",
        type=int,
        default=65_536,
        help="how much of a backlog to take at a time",
    )
    return parser


def _build_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials)


def _resolve_day_range(args: argparse.Namespace, today: date) -> DayRange:
    try:
        return DayRange.resolve(today, args.start, args.end, args.days)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _load_locations(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    provided_df = (
        read_locations(warehouse.spark, args.locations) if args.locations else None
    )
    return configuration.resolve_locations(warehouse, provided_df)


def _resolve_sources(
    warehouse: Warehouse, args: argparse.Namespace
) -> configuration.Sources:
    """Return the stored source configuration with command-line overrides applied."""
    overrides = {name: getattr(args, name) for name in configuration.SOURCES.schema}
    return configuration.load_sources(warehouse).changed(**overrides)


def _load_payloads(
    warehouse: Warehouse, args: argparse.Namespace, locations: DataFrame
) -> DataFrame:
    """Read ``--payloads`` if set; otherwise fetch and return the warehouse's pending payloads."""
    if args.payloads:
        return read_files(warehouse.spark, args.payloads, schemas.PAYLOADS)
    return daily.fetch_pending_payloads(
        warehouse, _resolve_sources(warehouse, args), locations, args.now
    )


def _build_history_source(
    warehouse: Warehouse, args: argparse.Namespace
) -> HistorySource:
    if args.blocks:
        return RecordedHistory(
            read_files(warehouse.spark, args.blocks, schemas.RECORDED_BLOCKS)
        )
    if service := _resolve_sources(warehouse, args).history():
        return service
    raise SystemExit(
        "Fetching needs --blocks, or both --forecast-url and --archive-url, here or at setup."
    )
