"""Build the word shingle set of each distinct text, ordered by ascending document frequency.

Frequencies are aggregated with a shuffle and never collected on the driver. Texts are hash-partitioned into *chunks*
and shingles into *buckets*. Both have a fixed size, so their number grows with the corpus. Each chunk sends its
counts to each bucket as one packed array and receives the totals for its shingles that occur in multiple texts. A
shingle that occurs in every text therefore costs only one entry per chunk.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from skyledger.llm.batches import (
    array_from_buffer,
    find_run_bounds,
    get_run_ids,
    slice_text_batches,
)
from skyledger.llm.frames import get_shuffle_partitions

CHUNK_BYTES = 1 << 22
_CHUNKS_PER_TASK = 64
# Odd 64-bit multiplier (the golden ratio's fractional part) used to combine consecutive word hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "chunk INT, bucket INT, keys BINARY, counts BINARY"
_SETS_SCHEMA = "digest BINARY, node BIGINT, copies BIGINT, size BIGINT, prefix ARRAY<BIGINT>, shared BINARY"


def text_digest() -> Column:
    """Return a content hash of ``text`` for exact deduplication. Null is treated as empty."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias("digest")


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text shorter than ``shingle_size`` words is one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(1, len(word_hashes) - shingle_size + 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def build_ordered_sets(
    docs: DataFrame, num_chunks: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text: its ``digest``, minimum ID as ``node``, number of ``copies`` and set ``size``.

    Two sets that meet the Jaccard ``threshold`` must overlap in their first ``size - ceil(threshold * size) + 1``
    shingles (prefix filtering). Shingles unique to one text sort first and cannot match, so they are counted but not
    stored. ``prefix`` holds the remaining prefix shingles, and ``shared`` holds the packed hashes of all shingles that
    also occur in other texts. Both are empty for a text that cannot match any other.
    """
    texts = (
        docs.select(
            text_digest(),
            col("doc_id").alias("node"),
            coalesce("text", lit("")).alias("text"),
        )
        .mapInArrow(
            _preaggregate_duplicates,
            "digest BINARY, node BIGINT, copies BIGINT, text BINARY",
        )
        .withColumn("chunk", pmod(xxhash64("digest"), lit(num_chunks)).cast("int"))
        .repartition(
            max(get_shuffle_partitions(docs), num_chunks // _CHUNKS_PER_TASK), "chunk"
        )
    )
    frequencies = (
        texts.groupBy("chunk")
        .applyInArrow(
            lambda chunk: _count_chunk(chunk, shingle_size, num_chunks), _COUNTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_count_bucket, _COUNTS_SCHEMA)
    )
    cogrouped = texts.groupBy("chunk").cogroup(frequencies.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, counts: _order_chunk(
            chunk, counts, shingle_size, num_chunks, threshold
        ),
        _SETS_SCHEMA,
    )


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count duplicates per slice before the shuffle, emitting a heavily duplicated text only once per task."""
    emitted_digests = set()
    for batch in slice_text_batches(batches, CHUNK_BYTES):
        table = pa.table(batch).append_column(
            "copies", pa.array(np.ones(len(batch), np.int64))
        )
        deduped = _deduplicate_texts(table).to_pydict()
        for row_idx, (digest, num_copies) in enumerate(
            zip(deduped["digest"], deduped["copies"])
        ):
            if digest in emitted_digests:
                deduped["text"][row_idx] = None
            elif num_copies > 1:
                emitted_digests.add(digest)
        yield pa.record_batch(
            {**deduped, "text": pa.array(deduped["text"], pa.binary())}
        )


def _deduplicate_texts(table: pa.Table) -> pa.Table:
    """Aggregate to one row per digest, keeping the first non-null text."""
    is_null_text = table["text"].is_null().to_numpy()
    indexed = table.append_column(
        "row", pa.array(np.arange(len(table)), mask=is_null_text)
    )
    totals = indexed.group_by("digest", use_threads=False).aggregate(
        [("node", "min"), ("copies", "sum"), ("row", "min")]
    )
    text = table["text"].take(totals["row_min"]).cast(pa.binary())
    columns = {
        "digest": totals["digest"],
        "node": totals["node_min"],
        "copies": totals["copies_sum"],
        "text": text,
    }
    return pa.table(columns)


def _make_count_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build each shingle's aggregation key: its bucket ID followed by the low 32 bits of its hash.

    Rare key collisions overestimate a shingle's frequency, but do so equally for all texts, so results are unaffected.
    """
    return ((shingles >> 32) * np.uint64(num_buckets) >> 32 << 32) | (
        shingles & 0xFFFFFFFF
    )


def _count_chunk(chunk: pa.Table, shingle_size: int, num_buckets: int) -> pa.Table:
    texts = _deduplicate_texts(chunk)["text"].to_pylist()
    keys = np.sort(
        _make_count_keys(
            np.concatenate([hash_shingles(text, shingle_size) for text in texts]),
            num_buckets,
        )
    )
    bounds = find_run_bounds(keys)
    keys = keys[bounds[:-1]]
    return _pack_counts(
        np.full(len(keys), chunk["chunk"][0].as_py()), keys, np.diff(bounds)
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    chunk_ids, keys, counts = _unpack_counts(bucket)
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.add.reduceat(counts[order], bounds[:-1], dtype=np.int64)[
        get_run_ids(bounds)
    ]
    is_shared = totals > 1
    return _pack_counts(
        chunk_ids[is_shared],
        keys[is_shared],
        np.minimum(totals[is_shared], np.iinfo(np.uint32).max),
    )


def _pack_counts(
    chunk_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same chunk and bucket into one row."""
    bounds = find_run_bounds(chunk_ids, keys >> 32)
    return pa.table(
        {
            "chunk": chunk_ids[bounds[:-1]].astype(np.int32),
            "bucket": (keys[bounds[:-1]] >> 32).astype(np.int32),
            "keys": array_from_buffer(keys.astype("<u4"), 4 * bounds, pa.binary()),
            "counts": array_from_buffer(counts.astype("<u4"), 4 * bounds, pa.binary()),
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = table["keys"].to_pylist()
    lengths = np.array([len(packed) // 4 for packed in keys], np.int64)
    bucket_ids = np.repeat(table["bucket"].to_numpy().astype(np.uint64), lengths)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")
    return (
        np.repeat(table["chunk"].to_numpy(), lengths),
        bucket_ids << 32 | np.frombuffer(b"".join(keys), "<u4"),
        counts,
    )


def _order_chunk(
    chunk: pa.Table,
    counts: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    texts = _deduplicate_texts(chunk)
    shingle_sets = [
        hash_shingles(text, shingle_size) for text in texts["text"].to_pylist()
    ]
    _, keys, totals = _unpack_counts(counts)
    key_indices = pc.index_in(
        _make_count_keys(np.concatenate(shingle_sets), num_buckets), pa.array(keys)
    )
    frequencies = pa.array(totals).take(key_indices).fill_null(1).to_numpy()
    sizes = [len(shingles) for shingles in shingle_sets]
    prefixes, shared_sets = [], []
    for shingles, (start, end) in zip(shingle_sets, pairwise(np.cumsum([0, *sizes]))):
        doc_freqs = frequencies[start:end]
        is_shared = doc_freqs > 1
        shared = shingles[is_shared].view(np.int64)
        prefix_len = len(shared) - math.ceil(threshold * len(shingles)) + 1
        prefixes.append(
            shared[np.argsort(doc_freqs[is_shared], kind="stable")[:prefix_len]]
            if prefix_len > 0
            else []
        )
        shared_sets.append(shared.tobytes() if prefix_len > 0 else b"")
    return (
        texts.drop_columns("text")
        .append_column("size", pa.array(sizes, pa.int64()))
        .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
        .append_column("shared", pa.array(shared_sets, pa.binary()))
    )
