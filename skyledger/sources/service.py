"""DataFrame sources for the live weather service and for replaying recorded daily forecasts."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from skyledger import schemas
from skyledger.operators.payloads import parse_bodies
from skyledger.sources.http_client import Connection, ServiceSettings


class ForecastSource(Protocol):
    """Interface for sources of daily forecast payloads."""

    def forecast(self, locations: DataFrame, fetched_at: datetime) -> DataFrame:
        """Return payloads for ``locations``, all with the timestamp ``fetched_at``."""


@dataclass(frozen=True)
class RecordedForecasts:
    """Replays a table of payloads instead of calling the service."""

    payloads: DataFrame

    def forecast(self, locations: DataFrame, fetched_at: datetime) -> DataFrame:
        """Return the payloads recorded at exactly ``fetched_at``."""
        return self.payloads.where(col("fetched_at") == fetched_at)


@dataclass(frozen=True)
class WeatherService:
    """Fetches raw responses on the executors, for Spark to parse and validate like any landed payload."""

    settings: ServiceSettings

    def forecast(self, locations: DataFrame, fetched_at: datetime) -> DataFrame:
        """Fetch one payload per location for the UTC day of ``fetched_at``, all with that timestamp."""
        today = fetched_at.astimezone(UTC).date()
        requests = locations.withColumns(
            {"endpoint": lit("forecast"), "target_day": lit(today)}
        )
        return (
            self._download(requests)
            .withColumn("fetched_at", lit(fetched_at))
            .withColumn("payload_id", xxhash64("fetched_at", "location_idx"))
            .select(*schemas.PAYLOADS)
        )

    def reply(self, requests: DataFrame) -> DataFrame:
        """Fetch and parse the response to each history request. Implements ``HistorySource``."""
        block_id = xxhash64("endpoint", "target_day", "location_idx")
        return parse_bodies(self._download(requests)).withColumn("block_id", block_id)

    def _download(self, requests: DataFrame) -> DataFrame:
        settings = self.settings

        def download_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            connection = Connection(settings, slot=TaskContext.get().partitionId())
            for batch in batches:
                yield from connection.download(batch)

        return (
            requests.repartition(settings.connections, "location_idx")
            .sortWithinPartitions("endpoint", "target_day", "location_idx")
            .mapInPandas(download_partition, f"{requests.schema.toDDL()}, body STRING")
        )
