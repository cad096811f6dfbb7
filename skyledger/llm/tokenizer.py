"""Batch tokenization with a word-level cache, so the tokenizer only runs on cache misses."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.batches import array_from_buffer, to_utf8_buffer

# Every call rehashes the cached words, so slices should be large relative to the cache.
SLICE_BYTES = 6 << 20
_MEMORY_BYTES = 40 << 20
_WORDS_PER_CALL = 2048


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII_LETTER = _build_byte_mask(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Covers every type of word boundary; used to check tokenizer compatibility.
_PROBE_TEXT = (
    "It's 12 o'clock,  Zoë said.\n\nWe'll see... e.g., x.y \t(über)\n 北京 ́a.\nEnd. "
)


class Encoder:
    """Caching encoder that produces the same token IDs as a ``tokenizers`` file, without adding special tokens.

    Texts are split into words where a GPT-2 or CLIP style pre-tokenizer always starts a new pre-token: before the
    last space or line feed of a whitespace run, and between an ASCII letter and a period or comma. Merges never cross
    these boundaries, so token IDs can be cached per word. Tokenizers that violate this on a probe text are rejected.

    ``boundary`` matches the two characters after a whitespace split. Whitespace before a special token is never
    split, because the tokenizer extracts special tokens first and then treats that whitespace as trailing.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._may_start_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in special_tokens)
        )
        self.boundary = re.compile(
            rf"[ \n][^\s{re.escape(''.join(token[0] for token in special_tokens))}]"
        )
        probe = "  ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer merges across the boundaries of words, so it cannot encode in parts."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. ``texts`` must not contain nulls."""
        cache_indices, offsets = self._look_up(texts)
        ids = self._ids.take(cache_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        cache_indices, offsets = self._look_up(pa.array(texts, pa.string()))
        lengths = self._ids.value_lengths().take(cache_indices).to_numpy()
        return np.diff(np.append(0, np.cumsum(lengths))[offsets]).tolist()

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cache any new words, then return each word's cache index and each text's word offsets."""
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _find_word_bounds(data, text_offsets, self._may_start_word)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, array_from_buffer(data, word_offsets, pa.string())]
        ).dictionary_encode()
        starts = range(num_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(dict_encoded.dictionary[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return dict_encoded.indices[num_cached:], np.searchsorted(
            word_offsets, text_offsets
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a getter for the worker's encoder. Only the driver needs the file.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def _find_word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, may_start_word: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace_idx = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[whitespace_idx[may_start_word[data[whitespace_idx + 1]]]] = True
    is_boundary[punctuation_idx[_ASCII_LETTER[data[punctuation_idx - 1]]]] = True
    return np.flatnonzero(is_boundary)
