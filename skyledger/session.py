"""Spark session setup and helpers for scratch storage, checkpointing and caching.

Results do not depend on session settings such as the time zone, so jobs can run on any session.
"""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every city's open daily windows. Use RocksDB so it need not fit in the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single run or micro-batch needs more than the default 100 codegen cache entries, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site accounts for most of the cost of building a column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName("skyledger")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned to use every core on tables of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors: ``spark.checkpoint.dir``.

    Local mode falls back to a temporary folder if it is unset; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a folder or namespace name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` on its file system if it does not exist, and return its fully qualified URI."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def read_text_file(spark: SparkSession, file_path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but uses Parquet to suit large, wide data. The files are deleted on application exit."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "snapshot")
    df.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. Other threads see them, so they must not affect results."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
