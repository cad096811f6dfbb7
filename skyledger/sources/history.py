"""Fetch historical weather data from the live service or from recorded responses."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from skyledger.operators.answers import decode_blocks, parse_history_responses
from skyledger.operators.keys import force_shuffle_join, anti_join
from skyledger.operators.recovery import history_requests
from skyledger.session import checkpoint


class HistorySource(Protocol):
    """Interface for sources that serve historical data by location and day."""

    def reply(self, requests: DataFrame) -> DataFrame:
        """Add ``block_id``, ``state``, ``body`` and the block columns: one row per response, at least one per request.

        ``requests`` has the location columns, ``target_day`` and ``endpoint``.
        """


@dataclass(frozen=True)
class RecordedHistory:
    """Replays a table of decoded blocks instead of calling the service."""

    blocks: DataFrame

    def reply(self, requests: DataFrame) -> DataFrame:
        """Return the recorded blocks for each request, or one row with state ``no_answer`` if none match.

        The left join is split into inner and anti joins, because Spark can split skewed blocks only in an inner join.
        Requests are joined to the block keys alone, so the arrays are shuffled once, by ID, which also deduplicates.
        """
        join_keys = ["location_idx", "target_day", "endpoint"]
        # The broadcast is bounded at one row per calendar day, and filters out other days' blocks before the shuffle.
        blocks = self.blocks.join(
            broadcast(requests.select("target_day").distinct()),
            "target_day",
            "left_semi",
        )
        matched = requests.join(
            force_shuffle_join(
                blocks.select("block_id", *join_keys).dropDuplicates(["block_id"])
            ),
            join_keys,
        )
        responses = matched.join(
            force_shuffle_join(decode_blocks(blocks.drop(*join_keys))), "block_id"
        )
        unmatched = anti_join(requests, blocks, join_keys).withColumn(
            "state", lit("no_answer")
        )
        return responses.unionByName(unmatched, allowMissingColumns=True)


def fetch_history(
    source: HistorySource,
    locations: DataFrame,
    days: DataFrame,
    today: date,
    city_days: DataFrame | None = None,
) -> DataFrame:
    """Fetch and validate responses for every location on ``days``, optionally limited to the pairs in ``city_days``.

    The result is checkpointed, so the source is queried once and all downstream steps see the same responses.
    """
    requests = history_requests(locations, days, today)
    if city_days is not None:
        requests = requests.join(city_days, ["city", "target_day"], "left_semi")
    return checkpoint(parse_history_responses(source.reply(requests)))
