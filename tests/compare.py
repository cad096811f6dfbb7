"""Helpers for comparing Spark results with DuckDB results and with each other."""

import io
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.sources.export import TABLES

CLOCK_COLUMNS = ("transformed_at", "loaded_at", "run_at")


def data_folder(name: str) -> str:
    """Return the path of the named export under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a query in DuckDB against an export's tables and any additional ``dataframes``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-9
    )


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches the DuckDB query. Audit timestamps that the query omits must be non-null."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    audit_cols = [
        name
        for name in CLOCK_COLUMNS
        if name in actual.column_names and name not in expected.column_names
    ]
    assert all(actual[name].null_count == 0 for name in audit_cols)
    assert_same_rows(actual.drop_columns(audit_cols), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first. Add null flags, as pandas conflates null and NaN."""
    columns = {}
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        column = table[field.name]
        int_type = pa.int32() if pa.types.is_date(field.type) else pa.int64()
        columns[field.name] = (
            column.cast(int_type).fill_null(0)
            if pa.types.is_temporal(field.type)
            else column
        )
        columns[f"{field.name} is null"] = column.is_null()
    return (
        pa.table(columns).sort_by([(name, "ascending") for name in columns]).to_pandas()
    )
