"""Serving tables for the dashboard."""

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.operators.reports import city_cards
from skyledger.session import checkpoint
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

TREND = TableSpec(
    "gold",
    "dashboard_trend",
    schemas.select_fields(
        schemas.GOLD,
        "city",
        "day",
        "avg_temperature",
        "min_temperature",
        "max_temperature",
    ),
    rebalance=False,
)
PRECIPITATION = TableSpec(
    "gold",
    "dashboard_precipitation",
    schemas.select_fields(schemas.GOLD, "city", "day", "total_precipitation"),
    rebalance=False,
)
CARDS = TableSpec(
    "gold",
    "dashboard_cards",
    {
        "city": "STRING",
        "first_day": "DATE",
        "last_day": "DATE",
        "day_count": "BIGINT",
        "peak_temperature": "DOUBLE",
        "min_temperature": "DOUBLE",
        "max_uv_index": "DOUBLE",
    },
    rebalance=False,
)


def refresh_dashboard(warehouse: Warehouse, gold: DataFrame) -> None:
    """Overwrite the trend, precipitation and cards tables. The cards table also populates the city filter.

    All three are built from one checkpoint, so they stay consistent if gold is published concurrently. Files are
    sorted by city so that the city filter can skip most of the data.
    """
    chart_columns = {**TREND.schema, **PRECIPITATION.schema}
    snapshot = checkpoint(
        gold.select(*chart_columns, "max_uv_index")
        .repartition("city")
        .sortWithinPartitions("city", "day")
    )
    warehouse.table(TREND).overwrite(snapshot)
    warehouse.table(PRECIPITATION).overwrite(snapshot)
    warehouse.table(CARDS).overwrite(city_cards(snapshot).sortWithinPartitions("city"))
