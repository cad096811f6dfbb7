"""Test the DataFrame and graph helpers shared by all operators."""

import random
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.llm.frames import (
    lookup_join,
    with_row_numbers,
    materialize,
    with_group_aggregates,
)
from skyledger.llm.links import (
    FOREST_SCHEMA,
    merge_forests,
    connected_components,
    assign_tiles,
)
from skyledger.session import shared_folder
from tests.compare import get_physical_plan
from tests.llm.samples import brute_force_components, table
from tests.samples import count_by_column, values


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5), "numbers")
    assert values(df) == [0, 1, 2, 3, 4]
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_skewed_key_is_salted_and_joins_and_aggregates_correctly(spark):
    skewed_df = spark.range(900).selectExpr("id", "if(id < 800, 0, id) AS key")
    joined_df = lookup_join(
        skewed_df,
        table(spark, "key BIGINT, name STRING", [(0, "hot"), (850, "cold")]),
        ["key"],
        "id",
    )
    assert count_by_column(joined_df, "name") == {"hot": 800, "cold": 1, None: 99}
    assert max(count_by_column(joined_df.filter("key = 0"), "salt").values()) < 200
    assert count_by_column(
        with_group_aggregates(skewed_df, ["key"], "id", total=(F.sum, lit(1))), "total"
    ) == {800: 800, 1: 100}


def test_row_numbers_are_consecutive_and_ordered_by_hash(spark):
    df = spark.range(500).selectExpr(
        "id % 7 div 6 AS key", "xxhash64(id div 2) AS hash"
    )
    actual = values(
        with_row_numbers(df, "key", 2, "hash", "number"), "key", "hash", "number"
    )
    assert [row_number for *_, row_number in actual] == [*range(429), *range(71)]


def test_each_pair_in_a_cell_is_compared_in_exactly_one_tile(spark):
    members_df = spark.range(60).selectExpr("id AS node", "id div 50 AS cell")
    assignments = values(
        assign_tiles(members_df, ["cell"], lit(1), 12), "cell", "tile", "node", "side"
    )
    pair_counts = Counter(
        (a[2], b[2])
        for a, b in combinations(assignments, 2)
        if a[:2] == b[:2] and a[3] + b[3] == 0
    )
    assert pair_counts == Counter(
        [*combinations(range(50), 2), *combinations(range(50, 60), 2)]
    )
    assert max(Counter(row[:2] for row in assignments).values()) < 35


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-100, 100), 70)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 560)),
        (201, 202),
        (202, 203),
        (203, 201),
        (7, 7),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = dict(
        values(connected_components(table(spark, "node BIGINT, root BIGINT", edges)))
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_members_exploded_from_small_file_and_their_components_are_not_broadcast(spark):
    index_df = materialize(
        spark.range(2000).selectExpr("id AS node", "sequence(0, 99) AS probes"), "index"
    )
    members_df = index_df.selectExpr("node", "explode(probes) AS cell")
    assert "Broadcast" not in get_physical_plan(
        assign_tiles(members_df, ["cell"], lit(1), 4096)
    )
    assert "Broadcast" not in get_physical_plan(
        merge_forests(table(spark, FOREST_SCHEMA, [(1, 1, 1), (2, 1, 1)]))
    )
