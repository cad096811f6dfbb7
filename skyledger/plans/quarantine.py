"""Split bronze into accepted rows and quarantined rows that fail a data quality check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger import schemas
from skyledger.operators.days import collect_days, repartition_if_needed
from skyledger.operators.diagnostics import FAULT_FLAGS, flag_faults
from skyledger.session import snapshot
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

_ROW_SCHEMA = {**schemas.RAW_READINGS, "ingest_day": "DATE"}

ACCEPTED_ROWS = TableSpec(
    "bronze", "accepted_rows", _ROW_SCHEMA, ("ingest_day",), rebalance=False
)
QUARANTINED_ROWS = TableSpec(
    "bronze",
    "quarantined_rows",
    {**_ROW_SCHEMA, **dict.fromkeys(FAULT_FLAGS, "BOOLEAN")},
    ("ingest_day",),
)


def quarantine_rows(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Route each ``bronze`` row, unchanged, to the accepted or quarantine table, overwriting its ingest day in both.

    Rows are flagged once and both tables are written from that snapshot, so each row ends up in exactly one.
    """
    flagged = snapshot(flag_faults(bronze))
    is_invalid = expr(" OR ".join(FAULT_FLAGS))
    days = collect_days(flagged, "ingest_day")
    warehouse.table(QUARANTINED_ROWS).replace_days(flagged.filter(is_invalid), days)
    warehouse.table(ACCEPTED_ROWS).replace_days(
        repartition_if_needed(flagged.filter(~is_invalid), "ingest_day"), days
    )
