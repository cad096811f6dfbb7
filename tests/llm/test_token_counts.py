"""Tests that token IDs and incremental token counts match full-text encoding."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm import tokenizer
from skyledger.llm.token_counts import apply_edits, index_tokens
from skyledger.llm.tokenizer import Encoder, get_tokenizer_path
from tests.llm.samples import (
    make_documents,
    read_test_rows,
    table,
    with_colliding_columns,
    words,
)
from tests.samples import values

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDITS_SCHEMA = "doc_id BIGINT, start INT, end INT, replacement STRING"
# Inputs that pre-tokenizers treat specially: whitespace, contractions, punctuation, combining accents and special tokens.
FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\xa0 　..,,'-7aZéΣİ北́ᅡ\0",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def load_encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def get_reference_token_ids(name, text):
    return load_reference_tokenizer(name).encode(text, add_special_tokens=False).ids


def assert_encoding_matches_reference(name, texts):
    token_ids, offsets = load_encoder(name).encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [get_reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_encoding_matches_reference(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_whitespace_before_special_token_is_not_split(name):
    assert_encoding_matches_reference(name, ["end\n\n<|endoftext|>  <|endoftext|>next"])


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 2000)
    for (text,) in read_test_rows("documents", "text", scale="sf0.001"):
        assert_encoding_matches_reference(TOKENIZER_NAMES[1], [text])


def test_rejects_tokenizer_incompatible_with_chunked_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_NAMES[0]))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="cannot encode in parts"):
        Encoder(prefix_space_tokenizer.to_str())


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_counts_match_reference_after_random_edit_batches(spark, name):
    rng = random.Random(0)
    path = get_tokenizer_path(name)
    texts = {doc_id: "".join(rng.choices(FRAGMENTS, k=doc_id)) for doc_id in range(200)}
    index_df = index_tokens(make_documents(spark, texts.items()), path, leaf_chars=4)
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            edit_starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(9)))
            )
            for start, max_end in reversed(
                list(zip(edit_starts, [*edit_starts[1:], len(text)]))
            ):
                end = min(max_end, start + rng.choice([0, 1, 2, 50]))
                edits.append(
                    (
                        doc_id,
                        start,
                        end,
                        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 20]))),
                    )
                )
                text = texts[doc_id] = text[:start] + edits[-1][3] + text[end:]
        index_df = apply_edits(
            index_df, table(spark, EDITS_SCHEMA, edits), path, leaf_chars=4
        )
    expected = [
        (doc_id, text, len(get_reference_token_ids(name, text)), len(text))
        for doc_id, text in texts.items()
    ]
    assert values(index_df, "doc_id", "text", "n_tokens", "char_sums[1]") == expected


def test_small_edit_to_long_persisted_text_reencodes_few_chars(spark, tmp_path):
    text = " ".join(words(200_000, 0, 5000))
    path = get_tokenizer_path(TOKENIZER_NAMES[0])
    index_tokens(
        make_documents(spark, [(1, text), (2, "untouched")]), path
    ).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    edited_df = apply_edits(
        index_df, table(spark, EDITS_SCHEMA, [(1, 999_999, 1_000_003, "é")]), path
    )
    (token_count, encoded_chars), (_, unedited_encoded_chars) = [
        row[1:] for row in values(edited_df, "doc_id", "n_tokens", "encoded_chars")
    ]
    assert token_count == len(
        get_reference_token_ids(
            TOKENIZER_NAMES[0], text[:999_999] + "é" + text[1_000_003:]
        )
    )
    assert 0 < encoded_chars < 300 and unedited_encoded_chars == 0


def test_handles_edge_case_rows_and_edits(spark):
    rows = [
        (1, None),
        (2, "abc def"),
        (2, "abc def"),
        (3, "abc def"),
        (4, "abc def"),
        (5, "gone"),
        (None, "no id"),
    ]
    edits = [
        *[(1, 5, None, "new")] * 2,
        *[(2, -9, 1, None), (2, 6, 99, "!")],
        *[(3, 1, 5, "X"), (3, 2, 3, "Y"), (3, 6, 2, "Z")],
        *[(4, None, 2, "x"), (None, 0, 2, "x"), (99, 0, 2, "x"), (5, 0, 4, "")],
    ]
    path = get_tokenizer_path(TOKENIZER_NAMES[0])
    index_df = index_tokens(
        with_colliding_columns(make_documents(spark, rows), "n_tokens"), path
    )
    edited_df = apply_edits(
        with_colliding_columns(index_df, "edits"),
        with_colliding_columns(table(spark, EDITS_SCHEMA, edits), "text"),
        path,
    )
    expected_texts = ["new", "bc de!", "bc de!", "aXYeZf", "abc def", "", "no id"]
    assert [row[1:] for row in values(edited_df, "doc_id", "text", "n_tokens")] == [
        (text, len(get_reference_token_ids(TOKENIZER_NAMES[0], text)))
        for text in expected_texts
    ]


def test_handles_empty_input(spark):
    path = get_tokenizer_path(TOKENIZER_NAMES[0])
    assert (
        values(
            apply_edits(
                index_tokens(make_documents(spark, []), path),
                table(spark, EDITS_SCHEMA, []),
                path,
            )
        )
        == []
    )
