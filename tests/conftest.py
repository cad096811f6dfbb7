from contextlib import contextmanager
from pathlib import Path

import pytest

from skyledger.session import build_session, local_settings, unique_name
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from tests.samples import make_locations_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Its time zone is neither UTC nor the warehouse's, to catch results that depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            **local_settings(8),
            "spark.driver.memory": "6g",
            # The optimising JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"{unique_name('test')}_"
    )


@pytest.fixture(scope="session")
def locations(spark):
    """A DataFrame of the two sample cities."""
    return make_locations_df(spark)


@pytest.fixture
def crash_in_overwrite(monkeypatch, tmp_path):
    """A context manager that simulates an overwrite failing after deleting old files but before committing new ones."""

    @contextmanager
    def simulate_crash(table_name):
        original_write = Table._write

        def failing_write(table, df, overwrite):
            if table.spec.name != table_name or not overwrite:
                return original_write(table, df, overwrite)
            original_write(table, df, overwrite)
            table_dir = Path(table.location.removeprefix("file:"))
            assert table_dir.is_relative_to(tmp_path)
            for new_file in set(table_dir.rglob("*.parquet")) - existing_files:
                new_file.unlink()
            table.spark.catalog.refreshTable(table.name)
            raise InterruptedError("stopped before the commit")

        existing_files = set(tmp_path.rglob("*.parquet"))
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before the commit"
        ):
            patch.setattr(Table, "_write", failing_write)
            yield

    return simulate_crash
