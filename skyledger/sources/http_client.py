"""Executor-side HTTP client that fetches batches of locations with rate limiting and retries."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd

from skyledger.rules import MEASURES
from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)


def http_get(url: str) -> str:
    """GET ``url`` and return the response body. Raises ``HTTPError`` on an error status."""
    with urlopen(url, timeout=60) as response:
        return response.read().decode()


@dataclass(frozen=True)
class ServiceSettings:
    """Endpoints, rate limits and retry settings for the weather service.

    Attributes:
        urls: the URLs of the ``forecast`` and ``archive`` endpoints.
        calls_per_second: the cluster-wide rate limit, including retries.
        connections: the number of tasks that call the service; they share the rate limit equally.
        backoff_s: the delay before the first retry, doubled for each subsequent retry.
        transport: a callable that returns the response body for a URL.
    """

    urls: Mapping[str, str]
    calls_per_second: float = 0.5
    connections: int = 4
    locations_per_call: int = 100
    retries: int = 5
    backoff_s: float = 0.2
    transport: Callable[[str], str] = http_get


class Connection:
    """Per-task service client. ``slot`` staggers the tasks so that they do not all send requests at once."""

    def __init__(self, settings: ServiceSettings, slot: int) -> None:
        self.settings = settings
        self._next_call = time.monotonic() + slot / settings.calls_per_second

    def download(self, requests: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Yield ``requests`` with a ``body`` column, in batches of locations that share an endpoint and day."""
        batch_size = self.settings.locations_per_call
        for (endpoint, day), group in requests.groupby(["endpoint", "target_day"]):
            for start in range(0, len(group), batch_size):
                locations = group.iloc[start : start + batch_size]
                yield locations.assign(body=self._bodies(endpoint, day, locations))

    def _url(self, endpoint: str, day: date, locations: pd.DataFrame) -> str:
        query = {
            "latitude": ",".join(map(str, locations["latitude"])),
            "longitude": ",".join(map(str, locations["longitude"])),
            "start_date": day,
            "end_date": day,
            "hourly": ",".join(MEASURES),
            "timezone": "UTC",
            "timeformat": "unixtime",
        }
        base_url = self.settings.urls[endpoint]
        return (
            f"{base_url}{'&' if '?' in base_url else '?'}{urlencode(query, safe=',')}"
        )

    def _bodies(self, endpoint: str, day: date, locations: pd.DataFrame) -> list[str]:
        """Fetch one body per location. Persistent failures become error bodies, reported like any service error.

        One invalid location makes the service reject the whole request, so the batch is bisected to isolate it.
        """
        url = self._url(endpoint, day, locations)
        count = len(locations)
        for attempt in range(self.settings.retries + 1):
            self._wait_for_turn()
            wait_s = self.settings.backoff_s * 2**attempt
            try:
                return _split_response(self.settings.transport(url), count)
            except HTTPError as error:
                last_error = str(error)
                if error.code == HTTPStatus.BAD_REQUEST and count > 1:
                    halves = locations.iloc[: count // 2], locations.iloc[count // 2 :]
                    return [
                        body
                        for half in halves
                        for body in self._bodies(endpoint, day, half)
                    ]
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    break
                retry_after = error.headers.get("Retry-After", "")
                wait_s = (
                    max(wait_s, int(retry_after)) if retry_after.isdecimal() else wait_s
                )
            except (OSError, HTTPException, ValueError) as error:
                last_error = str(error)
            self._next_call = max(self._next_call, time.monotonic() + wait_s)
        return [json.dumps({"error": True, "reason": last_error})] * count

    def _wait_for_turn(self) -> None:
        time.sleep(max(0.0, self._next_call - time.monotonic()))
        self._next_call = (
            time.monotonic()
            + self.settings.connections / self.settings.calls_per_second
        )


def _split_response(text: str, expected_count: int) -> list[str]:
    """Split a response into one body per location. Results are identified only by position, so the count must match."""
    response = json.loads(text)
    results = response if isinstance(response, list) else [response]
    if len(results) != expected_count:
        raise ValueError(
            f"Asked for {expected_count} locations, got {len(results)} answers"
        )
    return [json.dumps(_with_time_axis(result)) for result in results]


def _with_time_axis(result: object) -> object:
    """Add the time axis as start, end and interval. Unevenly spaced timestamps get no axis and fail validation."""
    match result:
        case {"hourly": {"time": [int(first), int(second), *_] as times}} if (
            second > first
        ):
            interval = second - first
            end = first + interval * len(times)
            if times == list(range(first, end, interval)):
                return {
                    **result,
                    "start_s": first,
                    "end_s": end,
                    "interval_s": interval,
                }
    return result
