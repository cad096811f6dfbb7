"""Compact the small files produced by daily and streaming appends."""

import logging
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.session import override_settings, resolve_hadoop_path
from skyledger.sources.tables import Partition, Table
from skyledger.sources.warehouse import CORE_TABLES, Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20

# Partitions up to this size share one scan and shuffle, which is cheaper than scanning each separately.
_SHUFFLED_BYTES = 1 << 20
# Limits the size of the query plan, which every task has to load.
_SCANS_PER_REWRITE = 64


def compact_warehouse(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> None:
    """Compact bronze, the audit log, silver and gold."""
    for spec in CORE_TABLES:
        compact(warehouse.table(spec), target_bytes)


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite only the partitions that have at least twice as many files as their size requires.

    One task per output file streams its share of the input files, so large partitions are written in parallel
    without buffering rows. Compaction reduces the total size, so it repeats until another run would be a no-op.
    An interrupted run is completed by the next one; see ``Table.rewrite``.
    """
    table.finish_rewrite()
    even_split_conf = {
        "spark.sql.files.maxPartitionBytes": math.ceil(target_bytes / 2),
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        # Otherwise Spark runs a union of single-partition DataFrames as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    previous_file_counts = None
    while sizes := _get_fragmented_partition_sizes(table, target_bytes):
        target_file_counts = {
            partition: math.ceil(size / target_bytes)
            for partition, size in sizes.items()
        }
        if target_file_counts == previous_file_counts:
            return
        previous_file_counts = target_file_counts
        log.info(
            "Compacting %d partition(s) of %s.", len(target_file_counts), table.name
        )
        small_partitions = [
            name
            for name, size in sizes.items()
            if name and size <= min(_SHUFFLED_BYTES, target_bytes)
        ]
        if small_partitions:
            table.rewrite(
                table.read_partitions(small_partitions).repartition(
                    *table.spec.partition_by
                ),
                laid_out=True,
            )
        large_partitions = sorted(set(target_file_counts).difference(small_partitions))
        for start in range(0, len(large_partitions), _SCANS_PER_REWRITE):
            batch = large_partitions[start : start + _SCANS_PER_REWRITE]
            partition_dfs = (
                table.read_partitions([name]).coalesce(target_file_counts[name])
                for name in batch
            )
            with override_settings(table.spark, even_split_conf):
                table.rewrite(reduce(DataFrame.union, partition_dfs), laid_out=True)


def _get_fragmented_partition_sizes(
    table: Table, target_bytes: int
) -> Mapping[Partition, int]:
    sizes = {}
    for partition, file_names in table.files().items():
        if len(file_names) > 1:
            file_system, partition_path = resolve_hadoop_path(
                table.spark, f"{table.location}/{partition}"
            )
            size = file_system.getContentSummary(partition_path).getLength()
            if len(file_names) >= 2 * math.ceil(size / target_bytes):
                sizes[partition] = size
    return sizes
