"""Configuration persisted in the warehouse: the tracked locations and the data source settings.

Jobs read both from here, so omitting an option cannot make a job run against the wrong locations.
"""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.sources.files import read_files, read_locations
from skyledger.sources.history import HistorySource
from skyledger.sources.http_client import ServiceSettings
from skyledger.sources.service import ForecastSource, RecordedForecasts, WeatherService
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

LOCATIONS = TableSpec("bronze", "locations", schemas.LOCATIONS)
SOURCES = TableSpec(
    "bronze",
    "sources",
    {
        **dict.fromkeys(
            ["forecast_url", "archive_url", "recorded_forecasts"], "STRING"
        ),
        "calls_per_second": "DOUBLE",
        "connections": "INT",
    },
)


class ConfigurationError(Exception):
    """Raised when locations or a source are missing, or the provided locations differ from the stored ones."""


@dataclass(frozen=True)
class Sources:
    """Weather service URLs and rate limits, or a ``recorded_forecasts`` path to replay instead."""

    forecast_url: str | None = None
    archive_url: str | None = None
    recorded_forecasts: str | None = None
    calls_per_second: float = ServiceSettings.calls_per_second
    connections: int = ServiceSettings.connections

    def changed(self, **changes: str | float | None) -> "Sources":
        """Return a copy with the non-None ``changes`` applied. A new forecast URL replaces any stored recording."""
        overrides = {
            name: value for name, value in changes.items() if value is not None
        }
        return replace(
            self,
            **({"recorded_forecasts": None} if "forecast_url" in overrides else {})
            | overrides
        )

    def forecasts(self, spark: SparkSession) -> ForecastSource | None:
        """Return the forecast source for the daily run, or None if none is configured."""
        if self.recorded_forecasts:
            return RecordedForecasts(
                read_files(spark, self.recorded_forecasts, schemas.PAYLOADS)
            )
        return self._service() if self.forecast_url else None

    def history(self) -> HistorySource | None:
        """Return the history source for backfills, or None unless both endpoints are configured."""
        return self._service() if self.forecast_url and self.archive_url else None

    def _service(self) -> WeatherService:
        urls = {"forecast": self.forecast_url, "archive": self.archive_url}
        return WeatherService(
            ServiceSettings(urls, self.calls_per_second, self.connections)
        )


def store_sources(warehouse: Warehouse, sources: Sources) -> None:
    """Overwrite the warehouse's source settings."""
    columns = (
        lit(value).alias(name) for name, value in zip(SOURCES.schema, astuple(sources))
    )
    warehouse.table(SOURCES).rewrite(warehouse.spark.range(1).select(*columns))


def load_sources(warehouse: Warehouse) -> Sources:
    """Load the warehouse's source settings. If none are stored, all URLs and paths are None."""
    table = warehouse.table(SOURCES)
    table.finish_rewrite()
    return Sources(*table.read().first() or ())


def store_locations(warehouse: Warehouse, locations: DataFrame) -> None:
    """Overwrite the warehouse's tracked locations."""
    warehouse.table(LOCATIONS).rewrite(locations)


def resolve_locations(
    warehouse: Warehouse, provided: DataFrame | None = None
) -> DataFrame:
    """Return the tracked locations. ``provided`` locations are stored if none exist, and must otherwise match.

    The default locations are used only if the warehouse has no readings.
    """
    table = warehouse.table(LOCATIONS)
    table.finish_rewrite()
    if not table.files():
        if provided is None and warehouse.bronze.days():
            raise ConfigurationError(
                "This warehouse has readings but no list of cities. Run setup with --locations."
            )
        store_locations(
            warehouse, read_locations(warehouse.spark) if provided is None else provided
        )
    elif (
        provided is not None
        and not table.read()
        .exceptAll(provided)
        .union(provided.exceptAll(table.read()))
        .isEmpty()
    ):
        raise ConfigurationError(
            "This warehouse tracks other cities. Run setup with --locations to change its list."
        )
    return table.read()
