"""Test source mixing against row-by-row inverse-CDF Poisson sampling."""

import hashlib
import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import mixing, queries
from tests.compare import data_folder, get_physical_plan
from tests.llm.samples import (
    preserves_colliding_columns,
    read_test_rows,
    table,
    with_colliding_columns,
)
from tests.samples import count_by_column, values

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING"


def expected_copies(doc_id, rate):
    uniform = (
        int(hashlib.md5(f"0:{doc_id}".encode()).hexdigest()[:13], 16) + 0.5
    ) / 16**13
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= uniform)


@pytest.mark.parametrize("broadcast_sources", [mixing.BROADCAST_SOURCES, 0])
def test_matches_reference_on_sample_dataset(spark, monkeypatch, broadcast_sources):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", broadcast_sources)
    rows = sorted(read_test_rows("documents", "doc_id", "text", "source"))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.encode()) + 1
    bytes_per_weight = sizes.total() / sum(map(math.sqrt, sizes.values()))
    rates = {
        source: bytes_per_weight / math.sqrt(size) for source, size in sizes.items()
    }
    mixed_df = queries.mixed_documents(spark, data_folder("sf0.01"))
    expected = [
        (doc_id, copy, text)
        for doc_id, text, source in rows
        for copy in range(expected_copies(doc_id, rates[source]))
    ]
    assert values(mixed_df, "doc_id", "copy", "text") == expected
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(mixed_df))


def test_output_matches_source_weights_and_order_depends_only_on_seed(spark):
    source_expr = "elt(int(id % 10 div 4) + 1, 'a', 'b', 'c') AS source"
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "'' AS text", source_expr)

    def collect_mix(df, seed):
        mixed_df = mixing.mix_sources(
            df, {"a": 1, "c": 3, "absent": 9}, epochs=2, seed=seed
        )
        return mixed_df.select("doc_id", "source").toArrow().to_pydict()

    mix = collect_mix(docs_df, 0)
    assert Counter(mix["source"]) == pytest.approx({"a": 15_000, "c": 45_000}, rel=0.03)
    assert mix["source"][:2000].count("a") == pytest.approx(500, rel=0.2)
    assert collect_mix(docs_df.repartition(5), 0) == mix != collect_mix(docs_df, 1)


def test_upsamples_tiny_source_thousands_of_times(spark):
    docs_df = table(
        spark,
        DOCUMENTS,
        [(doc_id, "", "rare" if doc_id < 2 else "common") for doc_id in range(100)],
    )
    mixed_df = mixing.mix_sources(docs_df, {"rare": 1}, epochs=100, size=lit(1))
    expected = [
        (doc_id, copy)
        for doc_id in (0, 1)
        for copy in range(expected_copies(doc_id, 5000))
    ]
    assert values(mixed_df, "doc_id", "copy") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (3, "x" * 1_000_000, None),
        *[(4, "twice", "")] * 2,
        (None, "a", ""),
    ]
    docs_df = with_colliding_columns(
        table(spark, DOCUMENTS, rows), "copy", "size", "draw"
    )
    mixed_df = mixing.mix_sources(docs_df, {None: 1, "": 2}, epochs=6, size=lit(1))
    expected = {
        1: expected_copies(1, 4),
        2: expected_copies(2, 4),
        3: expected_copies(3, 4),
        4: 2 * expected_copies(4, 8),
    }
    assert count_by_column(mixed_df, "doc_id") == +Counter(
        {**expected, None: expected_copies(hashlib.md5(b"a").hexdigest(), 8)}
    )
    assert preserves_colliding_columns(mixed_df)


@pytest.mark.parametrize(
    ("rows", "weights"),
    [([], None), ([(1, "x", "a")], {}), ([(1, "x", "a")], {"a": 0})],
)
def test_returns_no_rows_for_empty_input_or_no_positive_weights(spark, rows, weights):
    assert values(mixing.mix_sources(table(spark, DOCUMENTS, rows), weights)) == []
