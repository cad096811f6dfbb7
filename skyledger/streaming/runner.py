"""Helpers for reading, starting and replaying streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger import schemas
from skyledger.session import scratch_folder
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``path``, including files over a week old, which Spark skips by default.

    A backlog is processed in micro-batches of about ``max_bytes_per_trigger``, or in a single batch if unset.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        if max_bytes_per_trigger
        else reader
    ).parquet(path)


def for_each_arrival(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A failed batch is retried with the same data and ID.

    Spark does not prune columns across ``foreachBatch``, so ``stream_df`` should contain only the required columns.
    """
    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), warehouse, name, interval
    )


def append_to_files(
    stream_df: DataFrame, warehouse: Warehouse, spec: TableSpec, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once through Spark's file sink. Read the result with ``read_appended``."""
    writer = (
        stream_df.select(*spec.schema)
        .writeStream.format("parquet")
        .partitionBy(*spec.partition_by)
        .option("path", warehouse.folder(spec.layer, spec.name))
    )
    return _start_query(writer, warehouse, spec.name, interval)


def read_appended(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the rows committed by a file sink. Only path-based reads use the sink's metadata log."""
    reader = warehouse.spark.read.schema(schemas.to_ddl(spec.schema))
    return reader.parquet(warehouse.folder(spec.layer, spec.name)).select(*spec.schema)


def replay(
    df: DataFrame,
    schema: schemas.Schema,
    timestamp_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a table through a streaming job in two batches, split at the midpoint of the ``timestamp_col`` range.

    The job stops after the first batch and is restarted for the second. Columns of ``schema`` that the job does not
    read can be omitted from ``df`` to avoid copying them.
    """
    spark = df.sparkSession
    landing_dir = scratch_folder(spark, "landing")
    (midpoint,) = df.selectExpr(
        f"(unix_seconds(min({timestamp_col})) + unix_seconds(max({timestamp_col}))) div 2"
    ).first()
    is_after_midpoint = col(timestamp_col) > timestamp_seconds(lit(midpoint or 0))
    for batch_df in (
        df.filter(~is_after_midpoint | isnull(timestamp_col)),
        df.filter(is_after_midpoint),
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        start_job(read_parquet_stream(spark, landing_dir, schema)).awaitTermination()


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.queryName(f"{warehouse.prefix}{name}")
        .option("checkpointLocation", warehouse.folder("_checkpoints", name))
        .trigger(**trigger)
        .start()
    )
