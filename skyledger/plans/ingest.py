"""The ingest stage: from the weather service to bronze."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, unix_date

from skyledger import schemas
from skyledger.functions.calendar import Day, from_epoch_day
from skyledger.functions.times import is_in_days, local_day
from skyledger.operators.answers import (
    get_first_fetch_per_day,
    payload_answers,
    filter_rejected,
    to_readings,
)
from skyledger.session import cached
from skyledger.sources.service import ForecastSource
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED_PAYLOADS = TableSpec(
    "bronze",
    "forecast_payloads",
    {**schemas.PAYLOADS, "ingest_day": "DATE"},
    ("ingest_day",),
)
REJECTED_ANSWERS = TableSpec(
    "bronze", "rejected_answers", schemas.ANSWERS, ("target_day",)
)


def land_forecast(
    warehouse: Warehouse, source: ForecastSource, locations: DataFrame, now: datetime
) -> None:
    """Fetch today's forecast for every location and store the raw responses, including failures."""
    payloads = source.forecast(locations, now)
    warehouse.table(LANDED_PAYLOADS).append(
        payloads.withColumn("ingest_day", local_day("fetched_at"))
    )


def read_pending_payloads(warehouse: Warehouse) -> DataFrame:
    """Read the landed payloads for days not yet loaded into bronze."""
    landing_table = warehouse.table(LANDED_PAYLOADS)
    return landing_table.read(
        set(landing_table.days()).difference(warehouse.bronze.days())
    )


def ingest(
    warehouse: Warehouse, payloads: DataFrame, locations: DataFrame
) -> list[Day]:
    """Append the first non-empty fetch for each day missing from bronze, and return the days loaded."""
    existing_days = warehouse.bronze.days()
    pending = payloads.withColumn("ingest_day", local_day("fetched_at")).filter(
        ~is_in_days("ingest_day", existing_days)
    )
    with cached(payload_answers(pending, locations)) as responses:
        report_rejects(warehouse, responses)
        warehouse.bronze.append_days(to_readings(get_first_fetch_per_day(responses)))
    loaded_days = sorted(set(warehouse.bronze.days()).difference(existing_days))
    log.info("Ingested %d new day(s).", len(loaded_days))
    return loaded_days


def report_rejects(warehouse: Warehouse, responses: DataFrame) -> None:
    """Store each rejected response in full with its reason, and log a warning with the count per reason."""
    with cached(filter_rejected(responses)) as rejected:
        summary = (
            rejected.groupBy("reason")
            .agg(F.count("*"), collect_set(unix_date("target_day")))
            .collect()
        )
        if not summary:
            return
        table = warehouse.table(REJECTED_ANSWERS)
        days = {
            from_epoch_day(epoch_day)
            for _, _, epoch_days in summary
            for epoch_day in epoch_days
        }
        table.append_new(
            rejected, ["ingested_at", "endpoint", "location_idx", "answer_id"], days
        )
    reason_counts = ", ".join(
        f"{count} {reason}" for reason, count, _ in sorted(summary)
    )
    log.warning(
        "Answers that could not be loaded, see %s: %s", table.name, reason_counts
    )
