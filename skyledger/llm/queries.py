"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from skyledger.llm import (
    embedding_dedup,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    packing,
    sharding,
    toxicity,
    warc,
)
from skyledger.llm.frames import make_temp_path, materialize
from skyledger.llm.tokenizer import get_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Small enough that a long page is split across several records.
SEGMENT_BYTES = 8192


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard.cluster_similar_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return embedding_dedup.cluster_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload size and digest."""
    archive_dir = make_temp_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, segment_bytes=SEGMENT_BYTES
    )
    size = octet_length("payload").cast("long")
    payload_cols = {
        "payload_bytes": size,
        "payload_digest": warc.payload_digest("payload"),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    catalogue = records.select(
        "record_id",
        "record_type",
        "page_id",
        "refers_to_record",
        "problem",
        *payload_cols,
    )
    resolved = warc.resolve_revisits(
        materialize(catalogue, "archive_catalogue"), *payload_cols
    )
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "problem"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout split."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of nearly equal byte size, co-locating identical texts.

    Size-balanced sharding cannot add a shard without moving rows, so ``grown_shard`` is null.
    """
    docs = sharding.with_loads(read_table(spark, data_dir, "documents"))
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    return sharding.assign_shards(
        docs.select("doc_id", "size", "tokens", "group", checksum)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "tokens",
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece's position and token ID checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_sequence_layout`` on all documents."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduped = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
