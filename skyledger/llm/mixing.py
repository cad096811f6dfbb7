"""Mixing sources to target weights by Poisson resampling, using only DataFrame functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm.frames import lookup_join, get_shuffle_partitions, materialize

# Each source's rate takes under 100 bytes, so a rate table with this many sources is safe to broadcast.
BROADCAST_SOURCES = 50_000
# Maximum number of document copies exploded from a single row.
_COPIES_PER_CHUNK = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` reaches its target share, then shuffle them.

    Shares are fractions of the total ``size``, which defaults to the text's byte length plus one. They are
    proportional to ``weights`` if given (unlisted sources get 0), otherwise to each source's size raised to
    ``1 / temperature``. The expected output size is ``epochs`` times the corpus size. A source's sampling rate is its
    target size divided by its actual size. Each document's copy count is Poisson distributed with that mean, and is
    sampled using a hash of ``seed`` and ``doc_id``.

    Returns the columns of ``docs``, then ``copy`` (zero-based) and ``shuffle_key``, replacing any columns with those
    names. Rows are sorted by that key, so the same seed gives the same rows in the same order on any cluster.

    A null source is treated as a regular source, and a null size counts as 0. Rows with a null id are hashed by
    text. Rows with the same id share a random draw and are each replicated. The result is empty if the input is
    empty or all sources have zero weight.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive."
        )
    size = coalesce(octet_length("text"), lit(0)) + 1 if size is None else size
    rates = materialize(
        _compute_sampling_rates(docs, size, weights, temperature, epochs),
        "source_rates",
    )
    n_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()

    doc_key = coalesce(col("doc_id").cast("string"), md5("text"))
    rows = docs.drop("copy", "shuffle_key").select(
        struct("*").alias("row"),
        _source_key(),
        md5(concat_ws(":", lit(str(seed)), doc_key)).alias("draw"),
    )
    if n_sources <= BROADCAST_SOURCES:
        rows = rows.join(broadcast(rates), "source_key")
    else:
        rows = lookup_join(rows, rates, ["source_key"], "draw", "inner")
    uniform = (conv(substring("draw", 1, 13), 16, 10).cast("long") + 0.5) / float(
        16**13
    )
    with_counts = rows.select(
        "row", "draw", explode(array(_poisson_quantile(uniform))).alias("count")
    )

    last_copy = col("count") - 1
    chunk_starts = sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK))
    chunks = with_counts.filter("count > 0").withColumn("first", explode(chunk_starts))
    if (max_rate or 0) > _COPIES_PER_CHUNK:
        # Repartition to avoid skew: otherwise the few tasks that read a tiny source would write all its copies.
        chunks = chunks.repartition(get_shuffle_partitions(docs), "draw", "first")
    copies = explode(
        sequence("first", least(col("first") + _COPIES_PER_CHUNK - 1, last_copy))
    )
    mixed = chunks.withColumn("copy", copies).select(
        "row.*", "copy", xxhash64("draw", "copy").alias("shuffle_key")
    )
    return mixed.orderBy("shuffle_key")


def _source_key() -> Column:
    """Build a null-safe join key of bounded length from ``source``."""
    return coalesce(md5(col("source").cast("string")), lit("")).alias("source_key")


def _compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute the sampling ``rate`` and Poisson normalising constant ``mass`` of each source with a nonzero share."""
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(size).cast("double").alias("size"))
        .filter("size > 0")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(share))
            for name, share in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sources = materialize(
        sizes.select(_source_key(), "size", weight.alias("weight")), "source_sizes"
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rates = sources.select(
        "source_key", (col("weight") * size_per_weight / col("size")).alias("rate")
    )
    return rates.filter("rate > 0").withColumn(
        "mass", _sum_poisson_terms(lit(0.0))["total"]
    )


def _poisson_quantile(uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF for the row's ``rate`` reaches ``uniform``."""
    return _sum_poisson_terms(uniform * col("mass"))["count"]


def _sum_poisson_terms(threshold: Column) -> Column:
    """Sum the Poisson terms for the row's ``rate``; return the ``total`` and the ``count`` that reaches ``threshold``.

    The sum covers nine standard deviations on either side of the mean; terms beyond that are below the precision of
    the uniform draw. Terms are scaled relative to the first, because ``exp(-rate)`` underflows for large rates.
    """
    rate = col("rate")
    min_count = greatest(floor(rate - 9 * sqrt(rate)), lit(0))
    max_count = ceil(rate + 9 * sqrt(rate) + 12)

    def make_state(
        term: Column, total: Column, count: Column, target: Column
    ) -> Column:
        return struct(
            term.alias("term"),
            total.alias("total"),
            count.alias("count"),
            target.alias("goal"),
        )

    def add_term(acc: Column, count: Column) -> Column:
        total = acc["total"] + acc["term"]
        quantile = when(total < acc["goal"], count + 1).otherwise(acc["count"])
        return make_state(
            acc["term"] * rate / (count + 1), total, quantile, acc["goal"]
        )

    return aggregate(
        sequence(min_count, max_count),
        make_state(lit(1.0), lit(0.0), min_count, threshold),
        add_term,
    )
