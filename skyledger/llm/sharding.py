"""Sharding as vector bin packing, using the dot-product heuristic of Panigrahy et al. (2011).

Each group of rows has a load vector of bytes, tokens and rows, normalized by the mean load per shard. Groups are
assigned largest first to the shard whose remaining capacity has the highest dot product with that vector, among
those with enough free bytes. The few *heavy* groups are assigned first, on the driver. The rest are hash-partitioned
into parallel *lanes*, each of which fills its own share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from skyledger.llm.frames import lookup_join, with_row_numbers, materialize
from skyledger.llm.shingles import text_digest
from skyledger.session import checkpoint

_LOAD_COLUMNS = ("size", "tokens", "rows")
# Bytes get double weight so that a shard does not exhaust its byte capacity while it is still short of rows.
_LOAD_WEIGHTS = np.array([2.0, 1.0, 1.0])
_CAPACITY_EPSILON = 1e-12
# A heavy group exceeds 1/64 of a shard in some load dimension, so there are at most 3 * 64 * num_shards of them.
_HEAVY_GROUP_DIVISOR = 64


def with_loads(docs: DataFrame) -> DataFrame:
    """Add the columns required by ``assign_shards``, replacing any with the same names.

    ``size`` is the UTF-8 byte length plus one, ``tokens`` is the whitespace-delimited word count, and identical texts
    share a ``group``. Null text is treated as empty. Overwrite ``tokens`` with tokenizer counts when available.
    """
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 1
    tokens = regexp_count(text, lit(r"\S+")).cast("long")
    return docs.withColumns({"size": size, "tokens": tokens, "group": text_digest()})


def assign_shards(
    df: DataFrame, num_shards: int = 8, lane_groups: int = 50_000
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. Slots are contiguous from 0, in hash order.

    Rows in the same ``group`` share a shard, and shards are jointly balanced on ``size``, ``tokens`` and row count.
    Size takes priority: shard sizes are nearly equal unless a single group exceeds a shard's capacity. Each lane is
    loaded by one task and has about ``lane_groups`` groups. Other columns pass through, so drop unneeded wide ones.

    Null loads count as 0, and null ``group`` values form one group. Duplicate rows and rows with a null ID each get a
    slot. Ties go to the lower shard ID. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an
    empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Hash collisions are harmless: the colliding groups just share a shard.
    keyed_rows = checkpoint(
        df.drop("shard", "slot").select(
            xxhash64("group").alias("key"),
            xxhash64("doc_id", "group").alias("order"),
            *(
                coalesce(col(name).cast("long"), lit(0)).alias(name)
                for name in ("size", "tokens")
            ),
            struct("*").alias("row"),
        )
    )
    aggs = [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    ]
    group_shards = _assign_groups(
        materialize(keyed_rows.groupBy("key").agg(*aggs), "group_loads"),
        num_shards,
        lane_groups,
    )
    assigned = checkpoint(
        lookup_join(keyed_rows, group_shards, ["key"], "order").select(
            "shard", "order", "row"
        )
    )
    return with_row_numbers(assigned, "shard", num_shards, "order", "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard with files in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def allocate_loads(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a shard ID for each row of ``loads``, subtracting the load from that shard's ``capacity`` in place.

    Both vectors are normalized by the total remaining capacity in each dimension, so the scarcest one dominates.
    A group whose bytes fit in no shard goes to the shard with the most free bytes.
    """
    shard_ids = np.empty(len(loads), np.int32)
    for group in np.argsort(-np.linalg.norm(loads, axis=1), kind="stable"):
        load = loads[group]
        available = np.maximum(capacity, _CAPACITY_EPSILON)
        fits = capacity[:, 0] >= load[0]
        scores = (
            np.where(
                fits,
                available @ (_LOAD_WEIGHTS * load / available.sum(axis=0) ** 2),
                -1,
            )
            if fits.any()
            else capacity[:, 0]
        )
        shard_ids[group] = shard_id = scores.argmax()
        capacity[shard_id] -= load
    return shard_ids


def _assign_groups(groups: DataFrame, num_shards: int, lane_groups: int) -> DataFrame:
    num_groups, *totals = groups.agg(
        count("*"), *(F.sum(name) for name in _LOAD_COLUMNS)
    ).first()
    target_loads = np.array([max(total or 0, 1) / num_shards for total in totals])

    def normalize_loads(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in _LOAD_COLUMNS])
            / target_loads
        )

    is_heavy = (
        greatest(
            *(
                col(name) / float(target)
                for name, target in zip(_LOAD_COLUMNS, target_loads)
            )
        )
        > 1 / _HEAVY_GROUP_DIVISOR
    )
    heavy_groups = groups.filter(is_heavy).toArrow().sort_by("key")
    capacity = np.ones((num_shards, len(_LOAD_COLUMNS)))
    heavy_assignments = pa.table(
        {
            "key": heavy_groups["key"],
            "shard": allocate_loads(normalize_loads(heavy_groups), capacity),
        }
    )
    available = np.maximum(capacity, _CAPACITY_EPSILON)

    def assign_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("key")
        loads = normalize_loads(lane)
        return pa.table(
            {
                "key": lane["key"],
                "shard": allocate_loads(
                    loads, available / available.sum(axis=0) * loads.sum(axis=0)
                ),
            }
        )

    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod("key", lit(num_groups // lane_groups + 1))
    )
    light_assignments = light_groups.groupBy("lane").applyInArrow(
        assign_lane, "key BIGINT, shard INT"
    )
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_assignments, light_assignments.schema)
    )
