"""DataFrame utilities that keep partitions balanced when keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from skyledger.session import resolve_hadoop_path, scratch_folder

# Maximum number of bucket offsets that ``with_row_numbers`` broadcasts, unless the key count exceeds it.
_COUNTERS = 1 << 20


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new temporary path in shared storage that is deleted when the application exits."""
    file_system, path = resolve_hadoop_path(spark, scratch_folder(spark, label))
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{path.toString()}/data"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, this supports column pruning and gives the optimizer accurate size statistics.
    """
    path = make_temp_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with few rows per key, adding a ``salt`` column to spread skewed keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, which avoids inflating a large lookup.
    """
    salted_df = _with_salt(df, spread_by)
    salted_lookup_df = (
        salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, "salt"], how)


def with_group_aggregates(
    input_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add sum, min or max columns per ``key``, along with the ``salt`` column. Keys must be non-null.

    Equivalent to a window over the key, but a task only combines one partial aggregate per salt. Neither side is
    broadcast, because Spark underestimates the size of exploded rows from the size of their source files.
    """
    salted_df = _with_salt(input_df, spread_by)
    partials_df = salted_df.groupBy(*key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(*key))
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(
        partials_df.withColumns(final_aggs).hint("merge"), [*key, "salt"]
    )


def with_row_numbers(
    df: DataFrame, key: str, max_keys: int, order_col: str, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per ``key``, which must be non-null with at most ``max_keys`` values.

    ``order_col`` holds a row hash. Its leading bits split each key into buckets that are numbered independently and
    then offset by the row count of preceding buckets, so the numbering follows ``order_col`` on any cluster.
    """
    bucket_bits = max(
        1, min(get_shuffle_partitions(df), _COUNTERS // max_keys).bit_length() - 1
    )
    bucketed_df = df.withColumn("stripe", shiftright(order_col, 64 - bucket_bits))
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("stripe"))
    offsets_df = (
        bucketed_df.groupBy(key, "stripe")
        .count()
        .select(key, "stripe", (running_count - col("count")).alias("shift"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(key, "stripe").orderBy(order_col)) - 1
    )
    return (
        bucketed_df.withColumn(output_col, index_in_bucket)
        .join(broadcast(offsets_df), [key, "stripe"])
        .withColumn(output_col, col(output_col) + col("shift"))
        .drop("stripe", "shift")
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df)))
    )
