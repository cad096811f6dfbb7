"""Incrementally update token counts after edits without re-tokenizing whole documents.

Each text is split into short *leaves* at guaranteed pre-token boundaries, so its token count is the sum of the leaf
counts. A segment tree over the leaves stores the character and token totals for each node. An edit locates the
affected leaves through the character sums; only those leaves are re-encoded, and only their ancestors are updated.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import sanitize_text, slice_text_batches
from skyledger.llm.tokenizer import SLICE_BYTES, Encoder, broadcast_encoder

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)
# Characters of lookahead that determine whether a position is a valid leaf boundary.
_BOUNDARY_CHARS = 2


def index_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_chars: int = 128
) -> DataFrame:
    """Count the tokens in each full text and build the index for ``apply_edits``. The result can be persisted as is.

    Each row has ``doc_id``, ``text``, ``n_tokens``, ``encoded_chars`` (characters tokenized), and the segment tree as
    ``char_sums`` and ``token_sums``. Null text becomes empty and has no tokens. Duplicate rows and rows with a null
    ID are processed normally. Other columns are ignored, and empty input returns an empty index.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            trees = [
                SegmentTree.over(leaves)
                for leaves in _measure_leaves(
                    batch["text"].to_pylist(), get_encoder(), leaf_chars
                )
            ]
            yield _build_index_batch(
                batch["doc_id"], batch["text"], trees, [tree.chars[1] for tree in trees]
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def apply_edits(
    index: DataFrame, edits: DataFrame, tokenizer_path: str, leaf_chars: int = 128
) -> DataFrame:
    """Apply ``edits`` and return the index with updated texts and counts that match a full re-tokenization.

    An edit has ``doc_id``, ``start``, ``end`` and ``replacement``; it replaces the zero-based code point range
    ``[start, end)`` of the indexed text. A document's edits are applied together, sorted by those last three columns.
    Positions are clamped to the text, and to the end of the previous edit on overlap. A null ``end`` inserts, a null
    ``replacement`` deletes, and edits with a null start or unknown ID are ignored. Duplicate edits are applied once,
    to every row with a matching ID. The tokenizer must be the one used to build the index.
    """
    get_encoder = broadcast_encoder(index.sparkSession, tokenizer_path)

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield _edit_batch(batch, get_encoder(), leaf_chars)

    edit_struct = struct(
        col("start").cast("long").alias("start"),
        coalesce("end", "start").cast("long").alias("end"),
        make_valid_utf8(coalesce("replacement", lit(""))).alias("replacement"),
    )
    valid_edits = edits.where("doc_id IS NOT NULL AND start IS NOT NULL")
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        sort_array(collect_set(edit_struct)).alias("edits")
    )
    return (
        index.select(_INDEX_SCHEMA.names)
        .join(edits_by_doc, "doc_id", "left")
        .mapInArrow(update_batches, from_arrow_schema(_INDEX_SCHEMA))
    )


class SegmentTree(NamedTuple):
    """Segment tree of character and token sums. Node 1 is the root; node ``i`` has children ``2i`` and ``2i + 1``.

    The leaves occupy the second half of each array, and any of them may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from per-leaf (character count, token count) pairs."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        tree = cls(chars, tokens)
        tree.add_up(width, 2 * width - 1)
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(
        self, changes: list[tuple[int, int, list[tuple[int, int]]]]
    ) -> "SegmentTree":
        """Return the tree with each ``(first, last, new leaves)`` change applied, in place if the new leaves fit."""
        if any(len(leaves) > last - first + 1 for first, last, leaves in changes):
            nodes = list(zip(self.chars, self.tokens))
            for first, last, leaves in reversed(changes):
                nodes[first : last + 1] = leaves
            return self.over(
                [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
            )
        for first, last, leaves in changes:
            padded = leaves + [(0, 0)] * (last - first + 1 - len(leaves))
            self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
            self.add_up(first, last)
        return self

    def add_up(self, first: int, last: int) -> None:
        """Recompute the sums for all ancestors of a range of leaves."""
        while first > 1:
            first, last = first // 2, last // 2
            for sums in self:
                sums[first : last + 1] = [
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                ]


class _EditRegion(NamedTuple):
    """The affected leaves, ``first`` to ``last``, and their ``[start, end)`` span in the edited text."""

    first: int
    last: int
    start: int
    end: int


def _edit_text(
    text: str, tree: SegmentTree, edits: list[dict]
) -> tuple[str, list[_EditRegion]]:
    """Return the edited text and the regions to re-encode. No edit modifies a region's boundary characters."""
    parts = []
    regions = []
    prev_end = 0
    length_delta = 0
    for edit in edits:
        start = min(max(edit["start"], prev_end), len(text))
        end = min(max(edit["end"], start), len(text))
        first, region_start = tree.find(start - _BOUNDARY_CHARS)
        last, last_start = tree.find(end - 1)
        region_start += length_delta
        while regions and first <= regions[-1].last:
            first, _, region_start, _ = regions.pop()
        parts += [text[prev_end:start], edit["replacement"]]
        prev_end = end
        length_delta = length_delta + len(edit["replacement"]) - (end - start)
        regions.append(
            _EditRegion(
                first, last, region_start, last_start + tree.chars[last] + length_delta
            )
        )
    return "".join([*parts, text[prev_end:]]), regions


def _edit_batch(
    batch: pa.RecordBatch, encoder: Encoder, leaf_chars: int
) -> pa.RecordBatch:
    sums = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("char_sums", "token_sums")
    )
    trees = [
        SegmentTree(chars.tolist(), tokens.tolist()) for chars, tokens in zip(*sums)
    ]
    edits_by_doc = (edits or [] for edits in batch["edits"].to_pylist())
    edited = list(map(_edit_text, batch["text"].to_pylist(), trees, edits_by_doc))
    region_texts = [
        text[region.start : region.end]
        for text, regions in edited
        for region in regions
    ]
    leaf_sizes = _measure_leaves(region_texts, encoder, leaf_chars)
    for row_idx, (_, regions) in enumerate(edited):
        trees[row_idx] = trees[row_idx].replaced(
            [(region.first, region.last, next(leaf_sizes)) for region in regions]
        )
    encoded_chars = [
        sum(region.end - region.start for region in regions) for _, regions in edited
    ]
    return _build_index_batch(
        batch["doc_id"], [text for text, _ in edited], trees, encoded_chars
    )


def _split_into_leaves(text: str, encoder: Encoder, leaf_chars: int) -> list[str]:
    """Split at the first boundary after every ``leaf_chars`` characters. A short remainder stays in the last leaf."""
    leaves, start = [], 0
    while boundary := encoder.boundary.search(
        text, start + leaf_chars, max(0, len(text) - leaf_chars // 2)
    ):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _measure_leaves(
    texts: list[str], encoder: Encoder, leaf_chars: int
) -> Iterator[list[tuple[int, int]]]:
    """Return the character and token counts of each text's leaves, using a single encoder call."""
    leaves_by_text = [_split_into_leaves(text, encoder, leaf_chars) for text in texts]
    leaves = [leaf for text_leaves in leaves_by_text for leaf in text_leaves]
    leaf_sizes = zip(map(len, leaves), encoder.count(leaves))
    return (
        list(islice(leaf_sizes, len(text_leaves))) for text_leaves in leaves_by_text
    )


def _build_index_batch(
    doc_ids: pa.Array,
    texts: pa.Array | list,
    trees: list[SegmentTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    char_sums, token_sums = zip(*trees)
    return pa.record_batch(
        [
            doc_ids,
            texts,
            [sums[1] for sums in token_sums],
            encoded_chars,
            char_sums,
            token_sums,
        ],
        _INDEX_SCHEMA,
    )
