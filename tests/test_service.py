"""Test the weather service client with fake URLs and responses. No network connections are opened."""

import json
from datetime import date
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pandas as pd
import pytest
from skyledger.plans.ingest import ingest, land_forecast, read_pending_payloads
from skyledger.rules import MEASURES
from skyledger.sources import http_client
from skyledger.sources.http_client import Connection, ServiceSettings
from skyledger.sources.service import WeatherService
from tests.samples import (
    utc_timestamp,
    count_by_column,
    january_date,
    make_locations_df,
    values,
)

URLS = {
    "forecast": "https://forecast.invalid/v1?plan=free",
    "archive": "https://archive.invalid/v1",
}


@pytest.fixture
def echo():
    """Return a fake transport that sets every measure to the requested latitude, negated for archive requests."""

    def respond(url):
        query = dict(parse_qsl(urlsplit(url).query))
        start_s = (
            date.fromisoformat(query["start_date"]) - date(1970, 1, 1)
        ).days * 86_400
        if any(float(latitude) > 90 for latitude in query["latitude"].split(",")):
            raise HTTPError(url, 400, "no such latitude", {}, None)
        sign = -1 if "archive" in url else 1
        responses = [
            {
                "hourly": {
                    "time": list(range(start_s, start_s + 86_400, 3600)),
                    **dict.fromkeys(MEASURES, [value] * 24),
                }
            }
            for value in (
                sign * float(latitude) for latitude in query["latitude"].split(",")
            )
        ]
        return json.dumps(responses if len(responses) > 1 else responses[0])

    return respond


class FakeClock:
    """A clock that advances only when `sleep` is called."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def download(monkeypatch, echo):
    """Return a function that downloads locations over one connection and returns the bodies and call times.

    Any injected responses or exceptions are consumed before the transport falls back to `echo`.
    """
    clock = FakeClock()
    monkeypatch.setattr(http_client, "time", clock)

    def run_download(num_locations, injected_outcomes=(), slot=0, **settings):
        call_times = []
        pending_outcomes = list(injected_outcomes)

        def transport(url):
            call_times.append(round(clock.now, 6))
            outcome = pending_outcomes.pop(0) if pending_outcomes else echo(url)
            if isinstance(outcome, Exception):
                raise outcome
            return outcome

        requests_pdf = pd.DataFrame({"latitude": range(num_locations)}).assign(
            longitude=0, endpoint="forecast", target_day=january_date(1)
        )
        connection = Connection(
            ServiceSettings(URLS, transport=transport, **settings), slot
        )
        return [
            json.loads(body)
            for body in pd.concat(connection.download(requests_pdf))["body"]
        ], call_times

    return run_download


def test_connections_stagger_requests_to_respect_rate_limit(download):
    bodies, call_times = download(
        5, slot=1, locations_per_call=2, calls_per_second=0.5, connections=3
    )
    assert [body["hourly"]["rain"][0] for body in bodies] == [0, 1, 2, 3, 4]
    assert call_times == [2, 8, 14]


def test_transient_failures_are_retried_with_backoff(download):
    failures = [
        URLError("down"),
        "<html>",
        "[]",
        HTTPError("", 429, "busy", {"Retry-After": "30"}, None),
    ]
    bodies, call_times = download(2, failures, calls_per_second=1000, connections=1)
    assert call_times == [0, 0.2, 0.6, 1.4, 31.4]
    assert [body["interval_s"] for body in bodies] == [3600, 3600]


@pytest.mark.parametrize(("status", "tries"), [(503, 6), (403, 1)])
def test_persistent_failure_affects_only_locations_in_failed_request(
    download, status, tries
):
    bodies, call_times = download(
        3, [HTTPError("", status, "no", {}, None)] * tries, locations_per_call=2
    )
    assert [body.get("error") for body in bodies] == [True, True, None]
    assert len(call_times) == tries + 1


def test_invalid_location_is_isolated_from_its_batch(download):
    bodies, call_times = download(92)
    assert [body.get("error") for body in bodies] == [None] * 91 + [True]
    assert [body["hourly"]["rain"][0] for body in bodies[:91]] == list(range(91))
    assert len(call_times) == 15


def test_time_axis_is_omitted_for_irregular_timestamps(download):
    bodies, _ = download(1, [json.dumps({"hourly": {"time": [0, 3600, 9000]}})])
    assert "start_s" not in bodies[0]


def test_forecast_is_landed_and_ingested_with_correct_cities(spark, warehouse, echo):
    coords_by_city = {f"city {i}": (float(i), 0.0) for i in range(11)}
    locations_df = make_locations_df(spark, coords_by_city)
    service = WeatherService(
        ServiceSettings(
            URLS, calls_per_second=1000, locations_per_call=2, transport=echo
        )
    )
    land_forecast(warehouse, service, locations_df, utc_timestamp(3, 17))
    assert ingest(warehouse, read_pending_payloads(warehouse), locations_df) == [
        january_date(4)
    ]
    assert set(values(warehouse.bronze.read(), "city", "rain")) == {
        (city, coords[0]) for city, coords in coords_by_city.items()
    }
    assert count_by_column(warehouse.bronze.read(), "date") == {
        utc_timestamp(3, hour): 11 for hour in range(24)
    }
    assert read_pending_payloads(warehouse).isEmpty()
