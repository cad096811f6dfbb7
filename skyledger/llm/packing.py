"""Packing tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    array_from_buffer,
    sanitize_text,
    get_run_ids,
    slice_text_batches,
)
from skyledger.llm.frames import with_row_numbers
from skyledger.llm.packing_plan import Placement, plan_packing
from skyledger.llm.tokenizer import SLICE_BYTES, broadcast_encoder
from skyledger.session import checkpoint


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), the piece's ``start`` and ``length`` within the document's tokens, and
    the token ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    the EOS token. Every row is tokenized, including duplicates and rows with a null id. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, bounds = get_encoder().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            bounds += np.arange(len(bounds))
            piece_bounds = np.append(0, np.cumsum(-(-np.diff(bounds) // capacity)))
            rows = get_run_ids(piece_bounds)
            piece = np.arange(len(rows)) - piece_bounds[rows]
            offsets = np.append(bounds[rows] + piece * capacity, len(ids))
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "length": np.diff(offsets),
                    "ids": array_from_buffer(ids, 4 * offsets, pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; sequences are filled contiguously from offset 0.

    Spark builds a histogram of ``length`` and ranks the pieces within each length. The plan (``packing_plan``) is
    computed from the histogram, which has at most ``capacity`` entries, and maps each rank to a position. All columns
    are preserved, so drop ``ids`` if only the layout is needed. Duplicate rows are packed separately, and ties are
    broken by a hash of ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    empty input produces an empty result.
    """
    items = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("long"),
            xxhash64("doc_id", "piece").alias("order"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(items.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    plan = pieces.sparkSession.createDataFrame(
        _build_plan_table(plan_packing(histogram, capacity))
    )
    ranked = with_row_numbers(items, "length", capacity, "order", "rank").join(
        broadcast(plan), "length"
    )
    return ranked.filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    ).selectExpr(
        "row.*",
        "sequence + (rank - first_rank) div each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble ``pack_pieces`` output into training sequences: ``sequence_id``, ``ids``, ``offsets``, ``doc_ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concat_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
    by_sequence = packed.groupBy("sequence_id").agg(parts)
    return by_sequence.selectExpr(
        "sequence_id", concat_expr, "parts.offset AS offsets", "parts.doc_id AS doc_ids"
    )


def _build_plan_table(placements: list[Placement]) -> pa.Table:
    """Convert placements to a table, adding each one's starting rank among same-length pieces as ``first_rank``."""
    next_rank, rows = Counter(), []
    for placement in placements:
        rows.append((*placement, next_rank[placement.length]))
        next_rank[placement.length] += placement.pieces
    column_names = [*Placement._fields, "first_rank"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
