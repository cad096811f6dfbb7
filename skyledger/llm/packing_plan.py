"""Bin packing on a length histogram: Martello and Toth's reduction (1990), followed by best-fit decreasing.

Pieces of equal length are interchangeable, so each step processes them in bulk. Time and memory depend on the
sequence capacity rather than the number of pieces, and the plan matches the one produced by a single pass over
the individual pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of ``pieces`` pieces of the same ``length`` to consecutive sequences, starting at ``sequence``.

    Every sequence receives ``each`` contiguous pieces, starting at ``offset``.
    """

    length: int
    pieces: int
    sequence: int
    each: int
    offset: int


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces, given their counts by length. Sequence IDs are contiguous from 0.

    Each length opens only a few runs of identical sequences, and each placement at least halves its run's remaining
    capacity, so the number of placements is ``O(capacity * log2(capacity))``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    placements, num_sequences = [], 0
    for lengths, repeats in fix_dominant_sets(counts):
        placements += [
            Placement(length, repeats, num_sequences, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        num_sequences += repeats
    return placements + _best_fit_decreasing(counts, num_sequences)


def fix_dominant_sets(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Remove dominant sets from ``counts`` in place and return each with its multiplicity.

    Each set forms a sequence in some optimal packing. Removing pieces only eliminates alternatives, so a set stays
    dominant until one of its lengths is exhausted.
    """
    dominant_sets = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length] and (lengths := _find_dominant_set(length, counts)):
            repeats = min(
                int(counts[member]) // required
                for member, required in Counter(lengths).items()
            )
            np.subtract.at(counts, lengths, repeats)
            dominant_sets.append((lengths, repeats))
    return dominant_sets


def _find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return a dominant set of at most three pieces that includes a piece of ``length``, or None.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a distinct piece of A.
    Swapping the groups for those pieces then never makes a packing worse.
    """
    remaining_capacity = len(counts) - 1 - length
    feasible_lengths = np.flatnonzero(counts[: remaining_capacity + 1])
    candidates = np.repeat(
        feasible_lengths,
        np.minimum(counts[feasible_lengths] - (feasible_lengths == length), 3),
    )
    if not len(candidates):
        return [length]
    longest = int(candidates[-1])
    if longest == remaining_capacity:
        return [length, longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= remaining_capacity:
        return None
    third_length = int(
        candidates[:-1][candidates[:-1] <= remaining_capacity - longest].max(initial=0)
    )
    # A feasible pair breaks dominance if both pieces exceed ``third_length`` and their sum exceeds ``longest``.
    longer = candidates[candidates > third_length]
    partner_idx = (
        np.minimum(
            np.searchsorted(longer, remaining_capacity - longer, "right"),
            np.arange(len(longer)),
        )
        - 1
    )
    if ((partner_idx >= 0) & (longer + longer[partner_idx] > longest)).any():
        return None
    return [length, longest, third_length] if third_length else [length, longest]


def _best_fit_decreasing(counts: np.ndarray, first_sequence: int) -> list[Placement]:
    """Assign each piece, longest first, to the sequence with the least remaining capacity that fits it.

    Sequences are stored as sorted runs ``(remaining_capacity, run_start, run_size)``; the last run holds the empty
    ones. A sequence that receives a piece is also the best fit for the next piece of that length, so it receives as
    many as fit.
    """
    capacity = len(counts) - 1
    placements = []
    runs = [(capacity, first_sequence, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        num_unplaced = int(counts[length])
        while num_unplaced:
            remaining_capacity, run_start, run_size = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(remaining_capacity // length, num_unplaced)
            num_used = min(run_size, num_unplaced // per_sequence)
            placements.append(
                Placement(
                    length,
                    num_used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - remaining_capacity,
                )
            )
            num_unplaced -= num_used * per_sequence
            insort(
                runs, (remaining_capacity - per_sequence * length, run_start, num_used)
            )
            if num_used < run_size:
                insort(
                    runs,
                    (remaining_capacity, run_start + num_used, run_size - num_used),
                )
    return placements
