"""Store daily sketches so that coverage over any period can be estimated without rescanning bronze."""

from pyspark.sql import DataFrame

from skyledger.operators.sketches import coverage_sketches, estimate_coverage
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

COVERAGE_SKETCHES = TableSpec(
    "bronze",
    "coverage_sketches",
    {
        "ingest_day": "DATE",
        "row_count": "BIGINT",
        "cities": "BINARY",
        "readings": "BINARY",
    },
    ("ingest_day",),
)


def update_coverage(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Write or overwrite the sketches for each ingest day in ``bronze``, leaving other days unchanged."""
    warehouse.table(COVERAGE_SKETCHES).overwrite(coverage_sketches(bronze))


def read_coverage(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, monthly and overall coverage from the stored sketches."""
    return estimate_coverage(warehouse.table(COVERAGE_SKETCHES).read())
