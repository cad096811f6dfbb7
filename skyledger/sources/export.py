"""Read and write exports: directories with one ``<table>.parquet`` file or directory per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.answers import block_answers, payload_answers
from skyledger.operators.cleaning import clean, get_latest_readings, with_ingest_day
from skyledger.operators.summary import summarise_days
from skyledger.sources.history import RecordedHistory

TABLES = {
    "locations": schemas.LOCATIONS,
    "weather_raw": schemas.RAW_READINGS,
    "forecast_payloads": schemas.PAYLOADS,
    "hourly_blocks": schemas.RECORDED_BLOCKS,
    "silver_loads": {"ingested_at": "TIMESTAMP", "transformed_at": "TIMESTAMP"},
    "gold_keys": {
        "id": "BIGINT",
        "city": "STRING",
        "day": "DATE",
        "loaded_at": "TIMESTAMP",
    },
    "check_log": {
        "id": "BIGINT",
        "run_at": "TIMESTAMP",
        **schemas.CHECK_RESULT,
        "rows_checked": "INT",
        "issues_found": "INT",
    },
    "backfill_requests": {
        "request_id": "BIGINT",
        "requested_at": "TIMESTAMP",
        "start_day": "DATE",
        "end_day": "DATE",
        "last_days": "INT",
        "force_reload": "BOOLEAN",
        "skip_bronze": "BOOLEAN",
    },
    "city_selections": {"selection_id": "BIGINT", "city": "STRING"},
}


@dataclass(frozen=True)
class Export:
    """Reads an export's tables in place and derives bronze, silver and gold without persisting them."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table in ``TABLES``."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table in ``TABLES`` with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
            self.path(table)
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Write a table in ``TABLES`` to the export. Fails if it already exists."""
        df.selectExpr(*schemas.cast_expressions(TABLES[table])).write.parquet(
            self.path(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table in ``TABLES`` as a stream, with all rows available from the start."""
        # The file stream source accepts a single file only through a glob; the same glob also matches a directory.
        pattern = f"{self.folder}/{table}.{{parquet}}"
        return self.spark.readStream.schema(schemas.to_ddl(TABLES[table])).parquet(
            pattern
        )

    def locations(self) -> DataFrame:
        """Return the tracked locations."""
        return self.read("locations")

    def bronze(self) -> DataFrame:
        """Return all raw readings with their ingest day."""
        return with_ingest_day(self.read("weather_raw"))

    def silver(self) -> DataFrame:
        """Return all cleaned readings."""
        return clean(self.bronze())

    def current(self) -> DataFrame:
        """Return the latest cleaned reading for each city and timestamp."""
        return clean(get_latest_readings(self.bronze()))

    def gold(self) -> DataFrame:
        """Return the daily summaries for each city."""
        return summarise_days(self.silver())

    def payload_answers(self) -> DataFrame:
        """Parse and validate the landed daily payloads."""
        return payload_answers(self.read("forecast_payloads"), self.locations())

    def block_answers(self) -> DataFrame:
        """Parse and validate the recorded history blocks."""
        return block_answers(self.read("hourly_blocks"), self.locations())

    def history(self) -> RecordedHistory:
        """Return the recorded history blocks as a backfill source."""
        return RecordedHistory(self.read("hourly_blocks"))

    def loaded_batches(self) -> DataFrame:
        """Return the raw readings of batches already loaded into silver at export time."""
        return self.bronze().join(self.read("silver_loads"), "ingested_at", "left_semi")

    def late_batches(self) -> DataFrame:
        """Return the raw readings of batches not yet loaded into silver at export time."""
        return self.bronze().join(self.read("silver_loads"), "ingested_at", "left_anti")
