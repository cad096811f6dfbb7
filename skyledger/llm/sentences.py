"""Vectorised sentence splitting, word tokenization and word-level feature extraction for classifiers."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import array_from_buffer, get_run_ids, to_utf8_buffer

# A word's features are the word plus a trailing space, and its prefixes of these lengths, which its inflections share.
_STEM_LENGTHS = (4, 6)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII quotation marks and other punctuation to trim from words.
_UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¿¡…–—。、，！？"


class Sentences(NamedTuple):
    """Sentences and words for a batch of texts. The ``sentences`` cover the texts without gaps."""

    sentences: pa.Array
    text_of_sentence: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split ``texts`` into sentences and words.

        A sentence ends with a newline, or with the space after a full stop, question mark or exclamation mark.
        """
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.append(False, data == ord("\n"))
        is_terminator = (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
        is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
        # A terminator at the end of one text must not create a boundary inside the next.
        starts = text_offsets[text_offsets < len(data)]
        is_boundary[starts + 1] = data[starts] == ord("\n")
        is_boundary[text_offsets] = True
        sentence_offsets = np.flatnonzero(is_boundary)

        normalized = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE).lower(), np.uint8
        )
        tokens = pc.utf8_split_whitespace(
            array_from_buffer(normalized, sentence_offsets, pa.string())
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        return cls(
            array_from_buffer(data, sentence_offsets, pa.string()),
            get_run_ids(np.searchsorted(sentence_offsets, text_offsets)),
            pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)),
            encoded.indices.to_numpy()[is_word],
            tokens.value_parent_indices().to_numpy()[is_word],
        )

    def cues(self) -> list[pa.Array]:
        """Return one array per feature type, aligned with the vocabulary; null where the word is too short."""
        lengths = pc.utf8_length(self.vocabulary)
        stems = [
            pc.if_else(
                pc.greater_equal(lengths, length),
                pc.utf8_slice_codeunits(self.vocabulary, 0, length),
                None,
            )
            for length in _STEM_LENGTHS
        ]
        return [pc.binary_join_element_wise(self.vocabulary, "", " "), *stems]

    def occurrences(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, ``lexicon`` index) pairs for matching features, sorted by sentence."""
        packed_pairs = []
        for features in self.cues():
            feature_ids = (
                pc.index_in(features, lexicon).fill_null(-1).to_numpy()[self.words]
            )
            packed_pairs.append(
                self.sentence_of_word[feature_ids >= 0] << 32
                | feature_ids[feature_ids >= 0]
            )
        return unpack_distinct_pairs(np.concatenate(packed_pairs))


def unpack_distinct_pairs(packed_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the 64-bit ``packed_pairs``, and return their high and low 32 bits."""
    packed_pairs = np.sort(packed_pairs)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
