"""Pipeline that turns raw documents into packed training sequences using the ``skyledger.llm`` operators.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Every stage
except the last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skyledger.llm import jaccard, line_dedup, mixing, queries, toxicity
from skyledger.llm.frames import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity model on the labels in ``sf_dir`` and filter out the documents it flags."""
    return toxicity.drop_toxic(
        docs_df, queries.train_toxicity_model(docs_df, sf_dir)
    ).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``. No documents are dropped."""
    deduped_df = line_dedup.drop_repeated_lines(docs_df.select(DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs_df.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources. Oversampled documents appear as duplicate rows."""
    return mixing.mix_sources(docs_df.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences of at most 4,096 tokens."""
    return queries.build_sequence_layout(docs_df)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs_df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), name)
    return docs_df
