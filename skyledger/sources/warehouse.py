"""The warehouse: bronze, silver and gold namespaces of Parquet tables under one root directory."""

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.session import ensure_folder, shared_folder, unique_name
from skyledger.sources.tables import Table, TableSpec

BRONZE = TableSpec(
    "bronze", "weather_raw", schemas.BRONZE, ("ingest_day",), optional=("answer_id",)
)
AUDIT_LOG = TableSpec(
    "bronze", "check_log", schemas.AUDIT_LOG, optional=("ingest_day", "load_id")
)
# A batch spans two days and a day spans two batches, so partition by both: loads prune by ingest day, gold by day.
# Rows come directly from bronze files, so writes need no shuffle.
# Silver is the largest table, so it uses the strongest compression.
SILVER = TableSpec(
    "silver",
    "weather_cleaned",
    schemas.SILVER,
    ("ingest_day", "day"),
    rebalance=False,
    compression="zstd",
)
GOLD = TableSpec("gold", "weather_daily", schemas.GOLD, ("day",))

CORE_TABLES = (BRONZE, AUDIT_LOG, SILVER, GOLD)

# Composite key for bronze and silver rows. IDs of fetched rows are hashes and may collide, so ID alone is not enough.
ROW_KEY = ("id", "ingested_at", "city", "date")


class Warehouse:
    """The tables under ``root``, registered in Spark SQL with names such as ``<prefix>bronze.weather_raw``.

    Tables are created on first use. All state is stored under ``root``, so a new session with an empty catalog
    can reopen the warehouse. ``prefix`` lets several warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = ensure_folder(spark, root)
        self.prefix = prefix
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        name = unique_name("scratch")
        return cls(spark, f"{shared_folder(spark)}/{name}", prefix=f"{name}_")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it and its namespace if they do not exist."""
        key = (spec.layer, spec.name)
        if key not in self._tables:
            namespace = f"{self.prefix}{spec.layer}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :location",
                args={"location": self.folder(spec.layer)},
            )
            table = Table(self.spark, spec, namespace, self.folder(*key))
            table.create_if_absent()
            self._tables[key] = table
        return self._tables[key]

    def finish_rewrites(self) -> None:
        """Complete core table rewrites left pending by a merge, repair or compaction. Call this before reading."""
        for spec in CORE_TABLES:
            self.table(spec).finish_rewrite()

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    @property
    def bronze(self) -> Table:
        """Raw hourly readings."""
        return self.table(BRONZE)

    @property
    def audit_log(self) -> Table:
        """One entry per quality check and run."""
        return self.table(AUDIT_LOG)

    @property
    def silver(self) -> Table:
        """Cleaned and labelled readings, one per bronze row."""
        return self.table(SILVER)

    @property
    def gold(self) -> Table:
        """One summary per city and published day."""
        return self.table(GOLD)
