"""Test sequence packing: exact chunking, contiguous layouts, and plans against exhaustive search and naive best fit."""

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import pack_pieces, build_sequences, tokenize_into_pieces
from skyledger.llm.packing_plan import fix_dominant_sets, plan_packing
from skyledger.llm.tokenizer import get_tokenizer_path
from tests.compare import data_folder
from tests.llm.samples import (
    preserves_colliding_columns,
    make_documents,
    read_test_rows,
    table,
    with_colliding_columns,
)
from tests.samples import values


def tokenize_and_chunk(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validated_sequence_lengths(layout, capacity):
    """Return the token count of each sequence, asserting that the layout has no gaps, overlaps or overflow."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(layout):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@cache
def min_sequence_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    next_states = [
        (*free_space[:i], free - lengths[0], *free_space[i + 1 :])
        for i, free in enumerate([*free_space, capacity])
    ]
    return min(
        min_sequence_count(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def reduce_packing_problem(lengths, capacity):
    counts = np.bincount(lengths, minlength=capacity + 1)
    num_fixed = sum(repeats for _, repeats in fix_dominant_sets(counts))
    return num_fixed, tuple(np.repeat(np.arange(capacity + 1), counts)[::-1].tolist())


def test_matches_reference_on_sample_dataset(spark):
    packed_df = queries.packed_documents(spark, data_folder("sf0.01"))
    pieces = sorted(
        tokenize_and_chunk(read_test_rows("documents", "doc_id", "text"), 4096)
    )
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    sequence_lengths = validated_sequence_lengths(
        values(packed_df, "sequence_id", "offset", "length"), 4096
    )
    assert len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2


def test_reduction_preserves_optimal_sequence_count():
    rng, total_fixed = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randrange(6, 40)
        lengths = sorted(
            (rng.randint(1 + capacity // 7, 2 * capacity // 3) for _ in range(9)),
            reverse=True,
        )
        num_fixed, remaining_lengths = reduce_packing_problem(lengths, capacity)
        assert num_fixed + min_sequence_count(
            remaining_lengths, capacity
        ) == min_sequence_count(tuple(lengths), capacity)
        total_fixed += num_fixed
    assert total_fixed > 3000


def test_plan_matches_best_fit_decreasing_after_reduction():
    rng = random.Random(1)
    for _ in range(200):
        lengths = rng.choices(rng.sample(range(1, 70), 8), k=80)
        num_fixed, remaining_lengths = reduce_packing_problem(lengths, 100)
        free_space = []
        for length in remaining_lengths:
            best_fit = min(
                (free for free in free_space if free >= length), default=None
            )
            free_space.append(
                (
                    100
                    if best_fit is None
                    else free_space.pop(free_space.index(best_fit))
                )
                - length
            )
        layout = [
            (
                entry.sequence + rank // entry.each,
                entry.offset + rank % entry.each * entry.length,
                entry.length,
            )
            for entry in plan_packing(Counter(lengths), 100)
            for rank in range(entry.pieces)
        ]
        assert sorted(length for *_, length in layout) == sorted(lengths)
        assert sorted(
            100 - used
            for sequence_id, used in validated_sequence_lengths(layout, 100).items()
            if sequence_id >= num_fixed
        ) == sorted(free_space)


def test_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 300) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096)
    assert sum(entry.pieces for entry in plan) == sum(histogram.values())
    assert len(plan) < 12 * 4096


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(1, None), (2, ""), (3, "a " * 15), (4, "a " * 16), (5, "é北 " * 20_000)]
    rows += [(6, "twice"), (6, "twice"), (None, "x")]
    docs_df = with_colliding_columns(make_documents(spark, rows), "ids", "length")
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(queries.PACKING_TOKENIZER), 1, capacity=16
    )
    packed_df = pack_pieces(
        with_colliding_columns(pieces_df, "offset", "rank", "pieces"), 16
    )
    validated_sequence_lengths(values(packed_df, "sequence_id", "offset", "length"), 16)
    sequence_bytes = dict(values(build_sequences(packed_df), "sequence_id", "ids"))
    layout = values(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "length"
    )
    unpacked = [
        (*piece, sequence_bytes[sequence_id][4 * offset : 4 * (offset + piece[3])])
        for sequence_id, offset, *piece in layout
    ]
    assert Counter(unpacked) == Counter(tokenize_and_chunk(rows, 16))
    assert preserves_colliding_columns(packed_df)


def test_handles_empty_input(spark):
    assert values(queries.build_sequence_layout(make_documents(spark, []))) == []


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark,
                "doc_id INT, piece INT, length INT",
                [(1, 0, length) for length in (None, 0, 8, 9)],
            ),
            8,
        )
