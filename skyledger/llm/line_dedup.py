"""Cross-document line deduplication by sorting line hashes.

Only hashes, ids and positions are sorted. The result is a run-length encoded bitmap of the lines to keep in each
document, which is far smaller than the text and can be applied at read time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from skyledger.llm.batches import find_run_bounds, get_run_ids, slice_text_batches
from skyledger.llm.frames import lookup_join, materialize

# ``version`` is a hash of the text, used to distinguish different texts with the same id.
_OCCURRENCES_SCHEMA = (
    "high BIGINT, low BIGINT, doc_id BIGINT, version BIGINT, position INT"
)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, the text ``version`` and the keep bitmap ``flips`` for each document with lines to drop.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_length`` code points and occurs under at least ``min_documents`` ids, its lines are dropped
    from every document except the one with the largest id. The bitmap starts as "keep" and toggles at each
    zero-based line number in ``flips``: ``[2, 5]`` drops lines 2, 3 and 4.

    Rows with a null id are ignored. Rows with the same id count as one document, whether or not they are identical.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "xxhash64(text) AS version",
        "coalesce(text, '') AS text",
    )
    occurrences = materialize(
        texts.mapInArrow(
            lambda batches: _extract_line_occurrences(batches, min_length),
            _OCCURRENCES_SCHEMA,
        ),
        "lines",
    )
    # Range partitioning on the full sort key splits a hot key's occurrences across tasks, which avoids skew.
    sort_keys = ["high", "low", desc("doc_id"), "position"]
    flagged = materialize(
        occurrences.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _find_duplicate_lines(batches, min_documents),
            f"{_OCCURRENCES_SCHEMA}, at_seam BOOLEAN",
        ),
        "line_verdicts",
    )
    dropped = flagged.filter("NOT at_seam").unionByName(
        _resolve_boundary_keys(flagged.filter("at_seam"), min_documents)
    )
    positions = dropped.groupBy("doc_id", "version").agg(
        sort_array(collect_set("position")).alias("gone")
    )
    flips_expr = """flatten(transform(gone, (line, i) -> array_compact(array(
        if(get(gone, i - 1) <=> line - 1, NULL, line), if(get(gone, i + 1) <=> line + 1, NULL, line + 1)))))"""
    return positions.select("doc_id", "version", expr(flips_expr).alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text`` and add the counts ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; a text with all its lines dropped becomes empty.
    Existing ``n_lines`` and ``n_dropped`` columns are replaced, and other columns are preserved.
    """
    count_cols = ["n_lines", "n_dropped"]
    rows = docs.drop(*count_cols).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    kept_lines_expr = """flatten(transform(sequence(0, size(bounds) - 2, 2),
        i -> slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i])))"""
    text = when(isnull("flips"), col("row.text")).otherwise(array_join("kept", "\n"))
    return (
        rows.join(bitmaps, ["doc_id", "version"], "left")
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        .withColumn(
            "bounds",
            expr("concat(array(0), coalesce(flips, array()), array(size(lines)))"),
        )
        .withColumn("kept", expr(kept_lines_expr))
        .select(
            col("row").withField("text", text).alias("row"),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        )
        .select("row.*", *count_cols)
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines with ``build_keep_bitmaps`` and ``apply_bitmaps``. Empty input produces an empty result."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def _extract_line_occurrences(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(xxh3_128_digest, keys.take(eligible).cast(pa.binary()).to_pylist())
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        row_indices = lines.value_parent_indices().to_numpy()[eligible]
        positions = (eligible - lines.offsets.to_numpy()[row_indices]).astype(np.int32)
        doc_cols = {
            name: batch[name].take(row_indices) for name in ("doc_id", "version")
        }
        yield pa.record_batch(
            {"high": high, "low": low, **doc_cols, "position": positions}
        )


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those to drop: all but the first document's, if a key meets ``min_documents``.

    A batch's first and last keys may continue in another batch or task. Occurrences in their first ``min_documents``
    documents are flagged ``at_seam`` and left for ``_resolve_boundary_keys``.
    """
    for batch in batches:
        high, low, doc_ids = (
            batch[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        bounds = find_run_bounds(high, low)
        key_run = get_run_ids(bounds)
        doc_run = get_run_ids(find_run_bounds(high, low, doc_ids))
        rank = doc_run - doc_run[bounds[:-1]][key_run]
        doc_counts = rank[bounds[1:] - 1][key_run] + 1
        at_boundary = ((key_run == 0) | (key_run == len(bounds) - 2)) & (
            rank < min_documents
        )
        is_duplicate = (rank > 0) & (doc_counts >= min_documents)
        yield batch.append_column("at_seam", pa.array(at_boundary)).filter(
            is_duplicate | at_boundary
        )


def _resolve_boundary_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    stats = lines.groupBy("high", "low").agg(
        F.max("doc_id").alias("keeper"), count_distinct("doc_id").alias("held")
    )
    repeated = lookup_join(
        lines,
        stats.filter(col("held") >= min_documents),
        ["high", "low"],
        "doc_id",
        "inner",
    )
    return repeated.filter("doc_id <> keeper").select(lines.columns)
