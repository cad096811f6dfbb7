"""Parquet tables in the Spark catalog, with idempotent writes.

Each table supports one writer at a time. Whole days are written with dynamic partition overwrite: Spark stages the
files and commits each partition after the job succeeds, so a failed run leaves no partial partitions.

Spark deletes a partition before moving its replacement into place. This is safe for data that can be recomputed, but
not for data read from the table itself, which must be written with ``Table.rewrite``.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnotnull

from skyledger import schemas
from skyledger.functions.calendar import Day, parse_day
from skyledger.functions.times import is_in_days
from skyledger.operators.days import MAX_OPEN_FILES, collect_days
from skyledger.operators.keys import force_shuffle_join, anti_join
from skyledger.session import (
    override_settings,
    ensure_folder,
    read_text_file,
    write_text_file,
)

# A partition path relative to the table location, such as "ingest_day=2024-01-01/day=2024-01-02".
Partition = str

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OWNER_PROPERTY = "skyledger.owner"
_STAGING_COMMIT_MARKER = "The staged rows are due"

# Use concurrent writers so that tasks do not have to sort rows by partition. Each open file buffers one page.
_UNSORTED_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
    "parquet.page.size": 256 << 10,
}
# Parquet v2 delta-encodes IDs and timestamps, which is compact because consecutive values are close.
# Always write timestamps as INT64; the default INT96 has no statistics and is decoded row by row.
_ENCODING = {
    "parquet.writer.version": "v2",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
}


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    Attributes:
        partition_by: date or integer partition columns. All ``days`` arguments refer to the first.
        optional: columns that a writer may omit; they are stored as null.
        rebalance: shuffle before each write, which coalesces small partitions into few files and splits large ones
            across tasks. Disabled for tables whose input is already suitably partitioned.
        compression: the Parquet codec for new files; defaults to the session's codec.
    """

    layer: str
    name: str
    schema: schemas.Schema
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    rebalance: bool = True
    compression: str | None = None


class Table:
    """A warehouse table. Writes resolve columns by name and drop any that are not in the table schema."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, namespace: str, location: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{namespace}.{spec.name}"
        self.location = location
        self._namespace = namespace
        self._catalog_is_current = False

    def create_if_absent(self) -> None:
        """Register the table in the catalog, including any existing data at its location.

        Raises ``ValueError`` if the name belongs to a table this warehouse does not own, leaving that table untouched.
        """
        # Hash the location, because Spark redacts property values that contain "url" or "token".
        owner = hashlib.sha256(self.location.encode()).hexdigest()
        if self.spark.catalog.tableExists(self.name):
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if properties.get(_OWNER_PROPERTY) != owner:
                raise ValueError(
                    f"The catalog has another table called {self.name}; give this warehouse a prefix."
                )
            return
        ensure_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
            if self.spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schemas.to_ddl(self.spec.schema)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :location "
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}')",
            args={"location": self.location},
        )
        if self.spec.partition_by:
            self._register_stored_partitions()

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given days."""
        df = self.spark.table(self.name).selectExpr(*self.spec.schema)
        return df if days is None else df.filter(is_in_days(self._day_column, days))

    def read_last_day(self) -> DataFrame:
        """Read the table's latest day."""
        return self.read(self.days()[-1:])

    def partition_name(self) -> Column:
        """Return a column expression for each row's ``Partition`` path."""
        segments = (
            f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self.spec.partition_by
        )
        return concat_ws("/", *map(expr, segments))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions."""
        return self.read().filter(self.partition_name().isin(list(partitions)))

    def read_files(
        self, file_names: Collection[str], days: Collection[Day]
    ) -> DataFrame:
        """Read the named data files, filtered to the given days."""
        df = self.spark.table(self.name).filter(
            col("_metadata.file_name").isin(list(file_names))
        )
        return df.filter(is_in_days(self._day_column, days)).selectExpr(
            *self.spec.schema
        )

    def days(self) -> list[Day]:
        """Return the sorted partition days from the catalog, without scanning data."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            {partition_day(partition) for (partition,) in partitions} - {None}
        )

    def files(self, days: Collection[Day] | None = None) -> dict[Partition, list[str]]:
        """Return the sorted data file names per partition, without opening the files. Every write uses new names."""
        files_by_partition = defaultdict(list)
        for path in sorted(self.read(days).inputFiles()):
            *segments, file_name = unquote(path).split("/")[
                -len(self.spec.partition_by) - 1 :
            ]
            files_by_partition["/".join(segments)].append(file_name)
        return dict(files_by_partition)

    def append(self, df: DataFrame, laid_out: bool = False) -> None:
        """Append ``df`` unconditionally. Set ``laid_out`` to skip the shuffle if it is already partitioned."""
        self.finish_rewrite()
        self._insert(df, overwrite=False, laid_out=laid_out)

    def append_days(self, df: DataFrame, laid_out: bool = False) -> None:
        """Append rows for days not yet in the table. Existing days are left unchanged."""
        self.finish_rewrite()
        is_new = isnotnull(self._day_column) & ~is_in_days(
            self._day_column, self.days()
        )
        self._insert(df.filter(is_new), overwrite=True, laid_out=laid_out)

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Collection[Day] | None = None,
    ) -> None:
        """Append rows whose key is not yet in the table, which also completes an interrupted write.

        Only the days present in ``df`` are scanned for existing keys. Pass them as ``days`` to avoid collecting them.
        """
        self.finish_rewrite()
        if not self.spec.partition_by:
            new_df = anti_join(df, self.read(), key_columns)
            if not new_df.isEmpty():
                self.append(new_df)
            return
        target_days = set(collect_days(df, self._day_column) if days is None else days)
        existing_days = target_days.intersection(self.days())
        if existing_days:
            self._register_stored_partitions()
            existing_df = force_shuffle_join(self.read(existing_days))
            missing_df = anti_join(
                df.filter(is_in_days(self._day_column, existing_days)),
                existing_df,
                key_columns,
            )
            # Rebalance after the join's shuffle, or every task would write a file to every partition.
            self.append(
                missing_df.hint("rebalance", *self.spec.partition_by), laid_out=True
            )
        if target_days - existing_days:
            self.append_days(df)

    def overwrite(self, df: DataFrame, laid_out: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self.finish_rewrite()
        self._insert(df, overwrite=True, laid_out=laid_out)

    def replace_days(self, df: DataFrame, days: Collection[Day]) -> None:
        """Replace all data for ``days`` with ``df``, dropping any of their partitions that receive no rows."""
        if not days:
            return
        self.finish_rewrite()
        files_before = self.files(days)
        self._insert(df, overwrite=True)
        if files_before:
            self._empty_unchanged(files_before, self.files(days))

    def rewrite(self, df: DataFrame, laid_out: bool = False) -> None:
        """Like ``overwrite``, but safe for data that is read from this table or cannot be recomputed.

        Writes ``df`` to a staging table, followed by a commit marker. If the job fails after that, ``finish_rewrite``
        applies the staged data. With ``laid_out``, one file is written per task and partition.
        """
        self.finish_rewrite()
        self._staging().overwrite(
            df if laid_out else df.hint("rebalance", *self.spec.partition_by)
        )
        write_text_file(self.spark, self._note, f"{_STAGING_COMMIT_MARKER}.\n")
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite. Every write calls this first; read-modify-write jobs must before reading."""
        if not read_text_file(self.spark, self._note).startswith(
            _STAGING_COMMIT_MARKER
        ):
            return
        staging = self._staging()
        with override_settings(self.spark, _TASK_PER_FILE):
            self._write(staging.read(), overwrite=True)
        write_text_file(self.spark, self._note, "")
        staging.overwrite(
            self.spark.range(0).selectExpr(
                *(f"NULL AS {name}" for name in self.spec.schema)
            )
        )

    @property
    def _note(self) -> str:
        return f"{self.location}_staged.due"

    def _staging(self) -> "Table":
        spec = replace(
            self.spec, name=f"{self.spec.name}_staged", partition_by=(), rebalance=False
        )
        staging = Table(self.spark, spec, self._namespace, f"{self.location}_staged")
        staging.create_if_absent()
        return staging

    @property
    def _day_column(self) -> str:
        return self.spec.partition_by[0]

    @property
    def _data_columns(self) -> list[str]:
        return [name for name in self.spec.schema if name not in self.spec.partition_by]

    def _register_stored_partitions(self) -> None:
        """Recover partitions from storage, including any that a failed process wrote but never registered."""
        if not self._catalog_is_current:
            self.spark.catalog.recoverPartitions(self.name)
            self._catalog_is_current = True

    def _insert(self, df: DataFrame, overwrite: bool, laid_out: bool = False) -> None:
        rebalance = self.spec.rebalance and not laid_out
        self._write(
            df.hint("rebalance", *self.spec.partition_by) if rebalance else df,
            overwrite,
        )

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        missing_columns = set(self.spec.optional).difference(df.columns)
        columns = [*self._data_columns, *self.spec.partition_by]
        aligned_df = df.selectExpr(
            *(
                f"NULL AS {name}" if name in missing_columns else name
                for name in columns
            )
        )
        codec = (
            {"spark.sql.parquet.compression.codec": self.spec.compression}
            if self.spec.compression
            else {}
        )
        with override_settings(df.sparkSession, _UNSORTED_WRITE | _ENCODING | codec):
            aligned_df.write.insertInto(self.name, overwrite=overwrite)
        # Micro-batches write through a separate session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _empty_unchanged(
        self,
        before: Mapping[Partition, list[str]],
        after: Mapping[Partition, list[str]],
    ) -> None:
        """Truncate and drop the partitions that an overwrite had no rows for, identified by unchanged file lists."""
        null_columns = ", ".join(f"NULL AS {name}" for name in self._data_columns)
        for partition in (
            partition
            for partition, files in before.items()
            if after.get(partition, files) == files
        ):
            pairs = (segment.split("=") for segment in partition.split("/"))
            partition_spec = ", ".join(
                f"{name} = {'NULL' if value == _NULL_PARTITION else repr(value)}"
                for name, value in pairs
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {null_columns} WHERE false"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
            )


def partition_day(partition: Partition) -> Day | None:
    """Parse the day from the first column of a partition path, or return None for a null partition."""
    value = partition.split("/")[0].partition("=")[2]
    return None if value in (_NULL_PARTITION, "null") else parse_day(value)
