"""Export a warehouse from a relational database so that ``setup`` can import it."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, to_timestamp

from skyledger.rules import UTC_OFFSET_HOURS
from skyledger.sources.export import Export
from skyledger.sources.relational import Database


@dataclass(frozen=True)
class SourceTables:
    """Names of the four tables in the source database. Each has a numeric ``id`` column."""

    bronze: str = "bronze.weather_raw"
    silver: str = "silver.weather_cleaned"
    gold: str = "gold.weather_daily"
    audit_log: str = "bronze.pipeline_runs"


def export_database(
    database: Database, tables: SourceTables, locations: DataFrame, export: Export
) -> None:
    """Export the raw readings, audit log, locations, and the load progress of silver and gold."""
    database = replace(
        database, options={**database.options, "preferTimestampNTZ": "true"}
    )

    def read_table(table_name: str) -> DataFrame:
        return _localise_timestamps(database.read(table_name, split_by="id"))

    export.write("locations", locations)
    export.write("weather_raw", read_table(tables.bronze))
    export.write("check_log", read_table(tables.audit_log))
    export.write(
        "silver_loads",
        read_table(tables.silver).select("ingested_at", "transformed_at").distinct(),
    )
    export.write("gold_keys", read_table(tables.gold))


def _localise_timestamps(df: DataFrame) -> DataFrame:
    """Interpret timezone-naive timestamps as the warehouse's local time."""
    offset = lit(f"{UTC_OFFSET_HOURS:+03d}:00")
    ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {
            name: to_timestamp(concat(col(name).cast("string"), offset))
            for name in ntz_cols
        }
    )
