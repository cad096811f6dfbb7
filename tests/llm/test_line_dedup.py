"""Test line deduplication against an in-memory reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.compare import data_folder
from tests.llm.samples import (
    preserves_colliding_columns,
    make_documents,
    settings,
    read_test_rows,
    with_colliding_columns,
)
from tests.samples import values

FOOTER = "a footer that many pages have"


def brute_force(rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sorted(results)


def test_matches_brute_force_on_sample_dataset(spark):
    deduped_rows = brute_force(read_test_rows("documents", "doc_id", "text"))
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in deduped_rows
    ]
    assert values(queries.deduplicated_lines(spark, data_folder("sf0.01"))) == expected


@pytest.mark.parametrize(
    ("batch_rows", "min_documents"), [(1, 3), (7, 3), (50, 2), (5, 6)]
)
def test_handles_keys_spanning_arrow_batches_and_partitions(
    spark, batch_rows, min_documents
):
    rng = random.Random(batch_rows)
    lines = (
        [FOOTER] * 150
        + [f"line number {i} of the stock" for i in range(300)]
        + ["", "short"] * 20
    )
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(200)
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        deduped_df = drop_repeated_lines(
            make_documents(spark, rows), min_documents=min_documents
        )
        assert values(
            deduped_df, "doc_id", "n_lines", "n_dropped", "text"
        ) == brute_force(rows, min_documents)


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    rows = [
        (1, "\n".join(["own", *[FOOTER] * 1000, "own", FOOTER])),
        (2, FOOTER),
        (3, FOOTER),
        (4, "own"),
    ]
    assert values(
        build_keep_bitmaps(make_documents(spark, rows)), "doc_id", "flips"
    ) == [(1, [1, 1001, 1002, 1003]), (2, [0, 1])]


def test_handles_edge_case_rows(spark):
    boundary_text = "\n".join(["é" * 19, "\U0001f327" * 20, ""])
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, f"\t{FOOTER.upper()} \r\n\xa0{FOOTER}"),
    ]
    rows += [
        (5, f"{FOOTER}\nx\n" * 100_000),
        (6, boundary_text),
        (7, boundary_text),
        (8, boundary_text),
    ]
    rows += [(9, f"{FOOTER}\n{FOOTER}"), (0, f"x\n{FOOTER}"), (0, f"{FOOTER}\ny\nz")]
    rows += [(10, "a line of a row that is repeated")] * 3 + [
        (11, "a line of a row that is repeated")
    ]
    deduped_df = drop_repeated_lines(
        with_colliding_columns(
            make_documents(spark, [*rows, (None, FOOTER)]), "n_lines", "flips"
        )
    )
    assert values(deduped_df, "doc_id", "n_lines", "n_dropped", "text") == [
        *brute_force(rows),
        (None, 1, 0, FOOTER),
    ]
    assert preserves_colliding_columns(deduped_df)


def test_handles_empty_input(spark):
    assert values(drop_repeated_lines(make_documents(spark, []))) == []
