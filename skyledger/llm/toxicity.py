"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels (``noisy_or``)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import noisy_or
from skyledger.llm.batches import sanitize_text, find_run_bounds, slice_text_batches
from skyledger.llm.frames import materialize
from skyledger.llm.sentences import Sentences, unpack_distinct_pairs

# Log-likelihood ratio at which a cue's association with toxicity is no longer shrunk toward zero.
_STRONG_EVIDENCE_THRESHOLD = 10
_PREDICTION_SCHEMA = "score DOUBLE, offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE, sentence: STRING>>"


class ToxicityModel(NamedTuple):
    """JSON-serializable model parameters: cue weights (``lexicon``), sentence ``bias`` and noisy-OR ``leak``."""

    lexicon: dict[str, float]
    bias: float
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_cues: int = 4096,
    penalty: float = 1.5,
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Samples up to ``max_documents`` labelled IDs by hash and uses their full texts. Spark counts their cues and
    selects the ``max_cues`` most associated with toxic documents. Only the per-sentence indices of those cues are
    collected to the driver, which fits the weights.

    Label rows containing nulls are ignored. An ID or text with conflicting labels is treated as toxic, and texts are
    deduplicated. With no toxic examples, the model has no cues and scores every text near 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    ordered_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    ).orderBy(xxhash64("doc_id"))
    labelled_df = docs.select("doc_id", sanitize_text()).join(
        broadcast(ordered_labels.limit(max_documents)), "doc_id"
    )
    sample_df = materialize(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled_texts"
    )

    selected_cues = _select_cues(sample_df, max_cues)
    lexicon = selected_cues["cue"].combine_chunks().cast(pa.string())
    schema = "toxic BOOLEAN, key BIGINT, sentences ARRAY<ARRAY<INT>>"
    encoded_df = sample_df.withColumn("key", xxhash64("text")).mapInArrow(
        lambda batches: _build_cue_bags(batches, lexicon), schema
    )
    bags = encoded_df.toArrow().sort_by("key")
    sentences = bags["sentences"].combine_chunks()
    columns = (
        bags["toxic"],
        sentences.value_parent_indices(),
        sentences.flatten().value_parent_indices(),
        sentences.flatten().flatten(),
    )
    weights, bias, leak = noisy_or.fit(
        noisy_or.Bags(*map(np.asarray, columns)),
        np.asarray(selected_cues["lean"]),
        penalty,
    )
    nonzero_weights = {
        cue: weight
        for cue, weight in zip(lexicon.to_pylist(), weights.tolist())
        if weight
    }
    return ToxicityModel(nonzero_weights, bias, leak)


def score(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1 and an array of ``offending`` sentences to each row.

    Offending sentences score at least ``sentence_threshold``; each has zero-based ``start`` and ``end`` code point
    offsets, a ``score`` and the ``sentence``. Scores depend only on the text, so duplicate rows score the same. Null
    or empty text scores just the leak. Existing ``score`` and ``offending`` columns are replaced; others are kept.
    """
    scored_df = docs.drop("score", "offending").select(
        struct("*").alias("row"), _prediction_column(model, sentence_threshold)
    )
    return scored_df.select("row.*", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(
        _prediction_column(model, sentence_threshold=float("inf"))["score"] < threshold
    )


def _prediction_column(model: ToxicityModel, sentence_threshold: float) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _score_texts(batch["text"], model, sentence_threshold)
                for batch in batches
            ]
        )

    return predict_toxicity(sanitize_text()).alias("verdict")


def _score_texts(
    texts: pa.Array, model: ToxicityModel, sentence_threshold: float
) -> pa.StructArray:
    segmented = Sentences.of(texts)
    sentence_idx, cue_idx = segmented.occurrences(
        pa.array(model.lexicon.keys(), pa.string())
    )
    weight_sums = np.bincount(
        sentence_idx,
        np.fromiter(model.lexicon.values(), float)[cue_idx],
        len(segmented.sentences),
    )
    hazards = noisy_or.sentence_hazards(weight_sums, model.bias)
    scores = noisy_or.hazard_to_probability(
        np.bincount(segmented.text_of_sentence, hazards, len(texts))
        + noisy_or.hazard(model.leak)
    )

    offending_idx = np.flatnonzero(
        noisy_or.hazard_to_probability(hazards) >= sentence_threshold
    )
    doc_idx = segmented.text_of_sentence[offending_idx]
    sentence_offsets = np.append(
        0, np.cumsum(pc.utf8_length(segmented.sentences).to_numpy())
    )
    doc_starts = sentence_offsets[np.searchsorted(segmented.text_of_sentence, doc_idx)]
    fields = {
        "start": sentence_offsets[offending_idx] - doc_starts,
        "end": sentence_offsets[offending_idx + 1] - doc_starts,
        "score": noisy_or.hazard_to_probability(hazards[offending_idx]),
        "sentence": segmented.sentences.take(offending_idx),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offending = pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def _select_cues(sample_df: DataFrame, max_cues: int) -> pa.Table:
    """Select the cues most significantly associated with toxicity. ``lean`` is the association strength, from 0 to 1.

    A cue must occur in at least two toxic documents and at least double the odds of toxicity. This excludes common
    words, which appear in most sentences and do not predict the label.
    """
    toxic_count, doc_count = sample_df.agg(count_if("toxic"), count("*")).first()
    base_rate = (toxic_count + 1) / (doc_count + 2)
    counts_by_cue = sample_df.mapInArrow(
        _count_cues, "cue STRING, toxic BIGINT, clean BIGINT"
    ).groupBy("cue")
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    toxic_rate = (toxic_count + base_rate) / (toxic_count + clean_count + 1)
    evidence = toxic_count * log(toxic_rate / base_rate) + clean_count * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    association = (
        (toxic_rate - base_rate)
        / (1 - base_rate)
        * least(evidence / _STRONG_EVIDENCE_THRESHOLD, lit(1.0))
    )
    doubles_odds = toxic_rate / (1 - toxic_rate) >= 2 * base_rate / (1 - base_rate)
    cue_stats = counts_by_cue.agg(
        when((toxic_count >= 2) & doubles_odds, evidence).alias("evidence"),
        association.alias("lean"),
    )
    return cue_stats.dropna().orderBy(desc("evidence"), "cue").limit(max_cues).toArrow()


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each cue, per batch slice."""
    for batch in slice_text_batches(batches):
        segmented = Sentences.of(batch["text"])
        is_toxic = np.asarray(batch["toxic"])
        word_doc_idx = segmented.text_of_sentence[segmented.sentence_of_word]
        for cues in segmented.cues():
            dict_encoded = cues.dictionary_encode()
            cue_idx = dict_encoded.indices.fill_null(-1).to_numpy()[segmented.words]
            doc_idx, cue_idx = unpack_distinct_pairs(
                word_doc_idx[cue_idx >= 0] << 32 | cue_idx[cue_idx >= 0]
            )
            counts = np.bincount(
                2 * cue_idx + is_toxic[doc_idx],
                minlength=2 * len(dict_encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "cue": dict_encoded.dictionary,
                    "toxic": counts[1::2],
                    "clean": counts[::2],
                }
            )


def _build_cue_bags(
    batches: Iterator[pa.RecordBatch], lexicon: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each document as per-sentence lists of lexicon indices, skipping sentences without cues."""
    for batch in slice_text_batches(batches):
        segmented = Sentences.of(batch["text"])
        sentence_idx, cue_idx = segmented.occurrences(lexicon)
        sentence_offsets = find_run_bounds(sentence_idx)
        doc_offsets = np.searchsorted(
            segmented.text_of_sentence[sentence_idx[sentence_offsets[:-1]]],
            np.arange(len(batch) + 1),
        )
        bags = pa.ListArray.from_arrays(
            doc_offsets,
            pa.ListArray.from_arrays(sentence_offsets, cue_idx.astype(np.int32)),
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "key": batch["key"], "sentences": bags}
        )
