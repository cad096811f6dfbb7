"""Test the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from skyledger.llm import queries
from skyledger.llm.jaccard import drop_near_duplicates, cluster_similar_documents
from skyledger.llm.shingles import build_ordered_sets
from tests.compare import data_folder
from tests.llm.samples import (
    preserves_colliding_columns,
    make_documents,
    brute_force_components,
    read_test_rows,
    with_colliding_columns,
    words,
)
from tests.samples import values


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
        if tokens
    }


def brute_force(rows, width=5, threshold_percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            edges.append((i, j))
    degrees = Counter(i for edge in edges for i in edge)
    roots = brute_force_components(
        dict(rows), [(rows[i][0], rows[j][0]) for i, j in edges]
    )
    return sorted(
        (doc_id, len(shingle_sets[i]), roots[doc_id], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def mutated_corpus(seed):
    """Generate documents by applying small edits to a few base texts, so that many pairs are near any threshold."""
    rng = random.Random(seed)
    shared_prefix = words(60, -1)
    texts = [words(length, length, 30) for length in (3, 8, 20, 45, 90)] + [
        shared_prefix + words(n, n) for n in range(12)
    ]
    while len(texts) < 400:
        tokens = list(rng.choice(texts))
        start = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
        tokens[start : start + rng.randrange(3)] = words(
            rng.randrange(3), rng.random(), 30
        )
        texts.append(tokens)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_matches_brute_force_on_sample_dataset(spark):
    actual = values(queries.near_duplicate_documents(spark, data_folder("sf0.01")))
    assert actual == brute_force(read_test_rows("documents", "doc_id", "text"))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55), (1, 100)])
def test_counts_each_similar_pair_exactly_once_across_chunks_cells_and_tiles(
    spark, width, percent
):
    rows = mutated_corpus(percent)
    result_df = cluster_similar_documents(
        make_documents(spark, rows),
        width,
        percent / 100,
        chunk_bytes=9000,
        block_shingles=8000,
    )
    assert values(result_df) == brute_force(rows, width, percent)


def test_handles_edge_case_rows(spark):
    long_text = words(120_000, 1)
    texts = [
        *(None, None, "", " \t\n"),
        *(
            "One TWO",
            "one\x0btwo",
            "one\xa0two",
            "É",
            "é",
            "x " * 9,
            "x " * 5,
            "x " * 4,
        ),
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g"),
        *(
            " ".join(long_text),
            " ".join(long_text[:100_000]),
            " ".join(long_text[:60_000] + words(60_000, 2)),
        ),
    ]
    rows = [*enumerate(texts), (50, "repeated row"), (50, "repeated row")]
    docs_df = with_colliding_columns(
        make_documents(spark, [*rows, (None, "one two")]),
        "size",
        "group",
        "component_id",
    )
    assert values(cluster_similar_documents(docs_df)) == brute_force(rows)


def test_texts_differing_only_in_unique_shingles_form_one_group(spark):
    rows = [
        (doc_id, " ".join([*words(80, 0), f"ending{doc_id}"])) for doc_id in range(30)
    ]
    sets_df = build_ordered_sets(make_documents(spark, rows), 3, 5, Fraction(4, 5))
    assert values(
        sets_df.groupBy("size", "prefix").count(), "size", "size(prefix)", "count"
    ) == [(77, 15, 30)]


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(words(50, 3))
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        with_colliding_columns(make_documents(spark, rows))
    )
    assert values(deduped_df, "doc_id") == [2, 5, 6, None, None]
    assert preserves_colliding_columns(deduped_df)


def test_handles_empty_input(spark):
    assert values(cluster_similar_documents(make_documents(spark, []))) == []
