"""Helpers for building small test corpora. All texts, pages and vectors here are synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import data_folder

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "node",
    "salt",
    "key",
    "order",
    "count",
    "rate",
    "digest",
    "version",
    "lines",
    "stripe",
    "a.b",
]


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, "doc_id BIGINT, text STRING", rows)


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create an embeddings DataFrame from ``(vec_id, embedding, label)`` tuples."""
    return table(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT", rows)


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_cols`` to ``df``, each filled with its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*COLLIDING_COLUMNS, *extra_cols])
    )


def preserves_colliding_columns(df: DataFrame) -> bool:
    """Return whether the ``COLLIDING_COLUMNS`` added by ``with_colliding_columns`` are unchanged."""
    arrow_table = df.toArrow()
    return all(
        set(arrow_table[name].to_pylist()) == {name} for name in COLLIDING_COLUMNS
    )


def words(count: int, seed: int, vocab_size: int = 100_000) -> list[str]:
    """Generate ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_test_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a test table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_folder(scale)}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
