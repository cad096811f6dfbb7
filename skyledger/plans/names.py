"""Correct misspelt city names in stored readings so that each city has a single name in gold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from skyledger.functions.times import is_in_days
from skyledger.operators.days import collect_days
from skyledger.operators.diagnostics import find_unlisted_names
from skyledger.operators.keys import broadcast_or_salted_join
from skyledger.plans.merge import summarise_city_days
from skyledger.session import checkpoint
from skyledger.sources.warehouse import Warehouse


def repair_city_names(
    warehouse: Warehouse, locations: DataFrame, now: datetime
) -> DataFrame:
    """Replace misspelt city names with their canonical names in silver and gold. Bronze is left unchanged.

    No silver rows are dropped or merged. Misspelt gold rows are deleted, and each city-day that gains readings is
    recomputed if its day is already published. Only partitions with a misspelling are rewritten. Returns the
    city-days that gained readings, with the count in ``refiled_rows``.

    Gold is written first so that, if the job fails, the next run still finds the misspellings in silver and retries.
    """
    warehouse.finish_rewrites()
    silver = warehouse.silver
    gold = warehouse.gold
    join_keys = ["city", "day"]
    name_map = checkpoint(
        find_unlisted_names(silver.read(), locations)
        .select("city", "likely_city")
        .dropna()
    )

    def correct_names(df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(df, name_map, ["city"], "id").withColumn(
            "city", coalesce("likely_city", "city")
        )

    row_counts = (
        silver.read()
        .groupBy(*join_keys, silver.partition_name().alias("partition"))
        .count()
    )
    misspelt = checkpoint(row_counts.join(name_map, "city"))
    corrections = misspelt.groupBy(col("likely_city").alias("city"), "day").agg(
        F.sum("count").alias("refiled_rows")
    )

    if days := set(collect_days(misspelt, "day")).intersection(gold.days()):
        stale_keys = misspelt.select(*join_keys).union(corrections.select(*join_keys))
        recomputed = summarise_city_days(
            correct_names(silver.read().filter(is_in_days("day", days))),
            corrections,
            now,
        )
        gold.rewrite(
            gold.read(days)
            .join(stale_keys, join_keys, "left_anti")
            .unionByName(recomputed)
        )
    if partitions := [
        partition for (partition,) in misspelt.select("partition").distinct().collect()
    ]:
        silver.rewrite(correct_names(silver.read_partitions(partitions)))
    return corrections
