"""Readers for job input files."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.rules import DEFAULT_LOCATIONS


def read_files(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a file or directory based on its extension: CSV with a header, JSON Lines, or Parquet by default."""
    reader = spark.read.schema(schemas.to_ddl(schema))
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    if path.endswith((".json", ".jsonl")):
        return reader.json(path, mode="FAILFAST")
    return reader.parquet(path)


def read_locations(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the tracked locations from ``path``, or return the defaults if no path is given."""
    if path:
        return read_files(spark, path, schemas.LOCATIONS)
    indexed_locations = [
        (idx, *location) for idx, location in enumerate(DEFAULT_LOCATIONS)
    ]
    return spark.createDataFrame(indexed_locations, schemas.to_ddl(schemas.LOCATIONS))
