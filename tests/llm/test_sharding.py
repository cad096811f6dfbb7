"""Tests for sharding: group co-location, contiguous slots and load balancing."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from skyledger.llm import queries
from skyledger.llm.sharding import (
    assign_shards,
    allocate_loads,
    with_loads,
    write_shards,
)
from tests.compare import data_folder
from tests.llm.samples import (
    preserves_colliding_columns,
    make_documents,
    read_test_rows,
    table,
    with_colliding_columns,
)
from tests.samples import count_by_column, values


def assert_well_formed(sharded_df, group_col):
    assert set(
        values(
            sharded_df.groupBy(group_col).agg(count_distinct("shard").alias("shards")),
            "shards",
        )
    ) == {1}
    expected_slots = [
        (shard, slot)
        for shard, row_count in count_by_column(sharded_df, "shard").items()
        for slot in range(row_count)
    ]
    assert values(sharded_df, "shard", "slot") == expected_slots


def get_relative_shard_ranges(sharded_df):
    """Return (max - min) / mean of the per-shard byte, token and row totals."""
    loads = np.array(
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.sum("tokens"), count("*"))
        .collect()
    )[:, 1:]
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_stored_documents_are_sharded_evenly(spark):
    sharded_df = queries.document_shards(spark, data_folder("sf0.1"))
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_test_rows("documents", "doc_id", "text", scale="sf0.1")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), len(text.split()))
        for doc_id, text in sorted(texts)
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32", "tokens") == expected
    assert_well_formed(sharded_df, "text_crc32")
    assert (get_relative_shard_ranges(sharded_df) < [0.001, 0.01, 0.02]).all()


def test_allocation_uses_remaining_capacity_per_dimension():
    remaining_capacity = np.array([[1.0, 0.2, 1.0], [1.0, 1.0, 0.2], [0.05, 9.0, 9.0]])
    assert allocate_loads(
        np.array([[0.1, 0.3, 0.0], [0.1, 0.0, 0.3]]), remaining_capacity
    ).tolist() == [1, 0]


def test_lanes_balance_independent_loads_with_skewed_group(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, doc_id, rng.randrange(1, 1000), rng.randrange(1, 1000))
        for doc_id in range(8000)
    ]
    rows.append((-1, -1, 250_000, 250_000))
    sharded_df = assign_shards(
        table(spark, "doc_id INT, group INT, size INT, tokens INT", rows),
        5,
        lane_groups=1000,
    )
    assert_well_formed(sharded_df, "group")
    assert (get_relative_shard_ranges(sharded_df) < [0.01, 0.15, 0.35]).all()


def test_bytes_stay_balanced_when_a_third_of_texts_are_null(spark):
    rows = [
        (doc_id, None if doc_id % 3 == 0 else f"{doc_id} " * (20 + doc_id % 50))
        for doc_id in range(3000)
    ]
    sharded_df = assign_shards(with_loads(make_documents(spark, rows)))
    assert_well_formed(sharded_df, "text")
    assert get_relative_shard_ranges(sharded_df)[0] < 0.01


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 1_000_000),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (None, "a tie"),
    ]
    sharded_df = assign_shards(
        with_loads(
            with_colliding_columns(make_documents(spark, rows), "shard", "slot", "size")
        ),
        3,
    )
    assert values(sharded_df, "size") == [1, 1, 6, 6, 6, 6, 2_000_001]
    assert_well_formed(sharded_df, "group")
    assert preserves_colliding_columns(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "shard", "slot", "text") == values(
        sharded_df, "shard", "slot", "text"
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert values(assign_shards(with_loads(make_documents(spark, [])))) == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(with_loads(make_documents(spark, [])), 0)
