"""Executor-side helpers for viewing Arrow data as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def sanitize_text() -> Column:
    """Make ``text`` safe to decode by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``slice_bytes`` of ``text`` to limit task memory usage."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds(np.cumsum(byte_lengths) // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
