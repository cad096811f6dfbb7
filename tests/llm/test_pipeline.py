"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm.frames import materialize
from skyledger.llm.queries import read_table
from tests.compare import data_folder
from tests.llm import test_jaccard, test_line_dedup
from tests.llm.samples import read_test_rows, table, with_colliding_columns, words
from tests.samples import count_by_column, values


def test_each_stage_processes_full_output_of_previous_stage(spark):
    data_dir = data_folder("sf0.01")
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        values(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    dropped_ids = {doc_id for doc_id, _ in set(raw) - set(non_toxic)}
    confusion_matrix = Counter(
        (toxic, doc_id in dropped_ids)
        for doc_id, toxic in read_test_rows("labels", "doc_id", "toxic")
    )
    assert (
        confusion_matrix[1, True] > 4 * confusion_matrix[1, False]
        and confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]
    )
    assert (
        line_deduped
        == [
            (doc_id, text)
            for doc_id, _, _, text in test_line_dedup.brute_force(non_toxic)
        ]
        != non_toxic
    )
    assert stage_dfs[2].filter("n_chars <> length(text)").isEmpty()
    canonical_ids = {
        component_id for _, _, component_id, _ in test_jaccard.brute_force(line_deduped)
    }
    assert (
        doc_deduped
        == [row for row in line_deduped if row[0] in canonical_ids]
        != line_deduped
    )
    assert set(mixed) < set(doc_deduped) and len(mixed) > len(set(mixed))
    assert count_by_column(stage_dfs[-1].filter("piece = 0"), "doc_id") == Counter(
        doc_id for doc_id, _ in mixed
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, copies):
    texts = [
        None,
        "",
        "\n",
        " ".join(words(30_000, 0)),
        *(f"text number {i}" for i in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id")] * copies
    docs_df = table(
        spark,
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        rows,
    )
    with_colliding_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = table(spark, "doc_id BIGINT, toxic INT", [(1, None), (2, 0)] * copies)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (copies == 0)
