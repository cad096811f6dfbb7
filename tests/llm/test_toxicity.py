"""Tests for the toxicity model. The "insults" are nonsense words made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import noisy_or, queries, toxicity
from tests.compare import data_folder
from tests.llm.samples import (
    preserves_colliding_columns,
    make_documents,
    read_test_rows,
    table,
    with_colliding_columns,
    words,
)
from tests.samples import values

INSULTS = ["grumbix", "snarflet", "vex"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def sentence(seed, insult=None):
    return (
        " ".join([*words(4, seed, 300), *filter(None, [insult]), *words(3, -seed, 300)])
        + ". "
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on twelve-sentence documents, where every fifth document has one toxic sentence."""
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        insults = {rng.randrange(12): rng.choice(INSULTS)} if doc_id % 5 == 0 else {}
        rows.append(
            (
                doc_id,
                "".join(
                    sentence(rng.random(), insults.get(position))
                    for position in range(12)
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (1, None),
        (None, 1),
        (5, 1),
    ]
    return toxicity.train(
        with_colliding_columns(make_documents(spark, [*rows, (401, None)]), "toxic"),
        table(spark, LABELS_SCHEMA, labels),
    )


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.75), ("sf0.1", 0.88)])
def test_held_out_f1_meets_threshold(spark, scale, least_f1):
    scored_df = queries.toxicity_scores(spark, data_folder(scale))
    predictions = dict(values(scored_df.filter("held_out"), "doc_id", "predicted"))
    labels = read_test_rows("labels", "doc_id", "toxic", scale=scale)
    y_true, y_pred = np.array(
        [
            (toxic, predictions[doc_id])
            for doc_id, toxic in labels
            if doc_id in predictions
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= least_f1


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = [
        values(queries.toxicity_scores(spark, path), "doc_id", "score")
        for path in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_offending_sentences_are_located_and_combined_by_noisy_or(spark, model):
    sentences = [
        "Ünïcode \U0001f327 first!\n",
        sentence(1, "“GRUMBIX”,"),
        sentence(2),
        "vex?",
    ]
    text = "".join(sentences)
    (row,) = toxicity.score(make_documents(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.offending] == [
        sentences[1],
        sentences[3],
    ]
    assert [span.sentence for span in row.offending] == [sentences[1], sentences[3]]
    non_toxic_prob = np.prod([1 - span.score for span in row.offending]) * np.exp(
        -noisy_or.hazard(model.leak)
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = "".join(sentence(seed) for seed in range(80_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "... \n\n"),
        (4, long_text),
        (5, long_text + "snarflet"),
        (6, "vex"),
        (6, "vex"),
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, [*rows, (None, "fine")]), "score", "verdict"
    )
    scored_df = toxicity.score(docs_df, model)
    assert values(scored_df.filter("score BETWEEN 0.5 AND 1"), "doc_id") == [5, 6, 6]
    assert values(scored_df.filter("score BETWEEN 0 AND 0.05"), "doc_id") == [
        1,
        2,
        3,
        4,
        None,
    ]
    assert values(toxicity.drop_toxic(docs_df, model), "doc_id") == [1, 2, 3, 4, None]
    assert preserves_colliding_columns(scored_df)


@pytest.mark.parametrize("rows", [[], [(1, "vex")]])
def test_training_without_labels_yields_low_scores(spark, rows):
    docs_df = make_documents(spark, rows)
    model = toxicity.train(docs_df, table(spark, LABELS_SCHEMA, []))
    assert values(toxicity.score(docs_df, model), "score < 0.05") == [True] * len(rows)
