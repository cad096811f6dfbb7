"""Tests that distributed operators match simple reference implementations."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby, product

import pytest

from skyledger.operators import audit_log, climate, coverage, events, reports
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.summary import summarise_days
from skyledger.queries import weather
from skyledger.queries.definitions import load_sql
from skyledger.sources.export import TABLES
from tests.compare import data_folder, run_sql
from tests.samples import (
    utc_timestamp,
    make_bronze_df,
    make_current_readings_df,
    make_df,
    make_locations_df,
    make_reading,
    make_silver_df,
    values,
)


def find_connected_components(nodes, get_neighbours):
    """Yield the connected components of ``nodes`` using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component.extend(neighbours)
        yield component


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def generate_city_coordinates():
    """Generate cities worldwide, including a dense cluster, duplicate points, distance ties, a pole and the date line."""
    rng = random.Random(2)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(120)]
    points += [(10 + rng.gauss(0, 1e-5), 20 + rng.gauss(0, 1e-5)) for _ in range(80)]
    points += (
        [(-40.0, 5.0)] * 4
        + [(-40.1, 5.0)]
        + [(0.0, 0.25), (0.0, 0.0), (0.0, -0.25), (0.25, 0.0)]
    )
    points += [
        (90.0, 0.0),
        (90.0, 77.0),
        (30.0, 180.0),
        (30.0, -180.0),
        (-5.0, 179.99),
        (-5.0, -179.99),
    ]
    rng.shuffle(points)
    return {f"city {idx}": point for idx, point in enumerate(points)}


@pytest.mark.parametrize(
    "places",
    [
        generate_city_coordinates(),
        {"here": (0.0, 0.0), "opposite": (0.0, 180.0)},
        {"a": (1.0, 1.0), "b": (1.0, 1.0)},
    ],
    ids=["scattered", "antipodes", "twins"],
)
def test_nearest_neighbours_match_brute_force_search(spark, places):
    actual = values(nearest_neighbours(make_locations_df(spark, places)))
    assert [city for city, _, _ in actual] == sorted(places)
    for city, neighbour, distance in actual:
        nearest = min(
            (round(haversine_km(places[city], places[other]), 8), other)
            for other in places.keys() - {city}
        )
        assert (distance, neighbour) == (
            pytest.approx(nearest[0], abs=1e-7),
            nearest[1],
        )


def test_single_city_has_no_neighbour(spark):
    assert values(
        nearest_neighbours(make_locations_df(spark, {"Alba": (3.0, 4.0)}))
    ) == [("Alba", None, None)]


@pytest.mark.parametrize("widths", [(3, 2), (1000, 2)])
def test_connected_components_are_independent_of_block_size(spark, widths):
    rng = random.Random(3)
    edges = [(step * 10, step * 10 + 10) for step in range(-20, 20)]
    edges += [
        (node, node // 10 * 10 + rng.randrange(20))
        for node in range(-200, 200)
        if rng.random() < 0.7
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    rows = [{"step": src // 10, "src": src, "dst": dst} for src, dst in edges]
    labels_df = connected_components(
        make_df(spark, dict.fromkeys(rows[0], "BIGINT"), rows), *widths
    )
    assert values(labels_df, "node", "component") == sorted(
        (node, min(component))
        for component in find_connected_components(adjacency, adjacency.get)
        for node in component
    )


def test_storm_systems_match_flood_fill(spark):
    data_dir = data_folder("sf0.01")
    rows_by_cell = defaultdict(list)
    for row in run_sql(load_sql("storm_sightings"), data_dir).to_pylist():
        rows_by_cell[row["hour"], row["lat_cell"], row["lon_cell"]].append(row)

    def get_adjacent_cells(cell):
        return [
            (cell[0] + d_hour, cell[1] + d_lat, (cell[2] + d_lon) % 180)
            for d_hour, d_lat, d_lon in product((-1, 0, 1), repeat=3)
        ]

    expected = []
    for system in find_connected_components(rows_by_cell, get_adjacent_cells):
        rows = [row for cell in system for row in rows_by_cell[cell]]
        started_at, ended_at = (
            datetime.fromtimestamp(agg_fn(system)[0] * 3600, UTC)
            for agg_fn in (min, max)
        )
        max_gust = max(
            (
                row["wind_gusts_10m"]
                for row in rows
                if row["wind_gusts_10m"] is not None
            ),
            default=None,
        )
        expected.append(
            (
                started_at,
                *min(system)[1:],
                ended_at,
                len(system),
                len({r["city"] for r in rows}),
                len(rows),
                max_gust,
            )
        )
    assert values(weather.storm_systems(spark, data_dir)) == sorted(expected)


def test_storm_system_spans_date_line_and_multiple_weeks(spark):
    locations_df = make_locations_df(
        spark, {"east": (-0.5, 179.0), "west": (0.5, -179.0), "far": (4.0, 179.0)}
    )
    rows = [
        make_reading(
            ("east", "west")[hour % 2], utc_timestamp(1, hour), weather_code=95
        )
        for hour in range(500)
    ]
    rows += [
        make_reading("far", weather_code=95, wind_gusts_10m=None),
        make_reading("unlisted", weather_code=95),
    ]
    assert values(
        events.find_storm_systems(make_current_readings_df(spark, rows), locations_df)
    ) == [
        (utc_timestamp(1), -1, 89, utc_timestamp(1, 499), 500, 2, 500, 0.0),
        (utc_timestamp(1), 2, 89, utc_timestamp(1), 1, 1, 1, None),
    ]


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_failure_streaks_are_independent_of_partition_count(spark, slices):
    rng = random.Random(4)
    failure_rates = {"flaky": 0.5, "mostly broken": 0.97, "always broken": 1.0}
    entries = [
        {
            "stage": stage,
            "run_at": utc_timestamp(1, rng.randrange(9)),
            "status": "FAIL" if rng.random() < failure_rate else "PASS",
        }
        for stage, failure_rate in failure_rates.items()
        for _ in range(150)
    ]
    entries = [{"id": entry_id, **entry} for entry_id, entry in enumerate(entries)]
    expected = []
    for stage in failure_rates:
        sorted_entries = sorted(
            (e for e in entries if e["stage"] == stage),
            key=lambda e: (e["run_at"], e["id"]),
        )
        streaks = [
            list(streak)
            for _, streak in groupby(sorted_entries, key=lambda entry: entry["status"])
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], [{"run_at": None}]]):
            if streak[0]["status"] == "FAIL":
                time_range = streak[0]["run_at"], streak[-1]["run_at"]
                expected.append(
                    (
                        stage,
                        streak[0]["id"],
                        *time_range,
                        len(streak),
                        next_streak[0]["run_at"],
                    )
                )
    invalid_entries = [
        {
            "id": -1,
            "run_at": utc_timestamp(1, 4),
            "stage": "always broken",
            "status": "pass",
        }
    ]
    log_df = make_df(spark, TABLES["check_log"], entries + invalid_entries)
    assert values(audit_log.find_failure_streaks(log_df, slices)) == sorted(expected)


def test_finds_leading_trailing_and_cross_midnight_gaps(spark, locations):
    rows = [
        make_reading(date=utc_timestamp(1, hour)) for hour in (2, 2.5, 3, 23, 24, 50)
    ] + [make_reading(None), make_reading("x", utc_timestamp(1, 52))]
    assert values(
        coverage.find_hourly_gaps(make_bronze_df(spark, rows), locations)
    ) == [
        ("Alba", utc_timestamp(1, 0), utc_timestamp(1, 2), 2),
        ("Alba", utc_timestamp(1, 4), utc_timestamp(1, 23), 19),
        ("Alba", utc_timestamp(1, 25), utc_timestamp(1, 50), 25),
        ("Alba", utc_timestamp(1, 51), utc_timestamp(1, 53), 2),
        ("Brix", utc_timestamp(1, 0), utc_timestamp(1, 53), 53),
    ]
    assert coverage.find_hourly_gaps(
        make_bronze_df(spark, [make_reading(date=None)]), locations
    ).isEmpty()


def test_episodes_split_on_gaps_over_one_hour(spark):
    timestamps = [
        utc_timestamp(1, 0.5),
        utc_timestamp(1, 0.75),
        utc_timestamp(1, 1.75),
        utc_timestamp(1, 2.75) + timedelta(microseconds=1),
    ]
    rows = [
        make_reading(date=timestamp, weather_code=95, precipitation=0.1)
        for timestamp in timestamps
    ] + [make_reading(date=utc_timestamp(1, 1))]
    episodes_df = events.find_extreme_episodes(make_current_readings_df(spark, rows))
    assert values(episodes_df, "started_at", "ended_at", "total_precipitation") == [
        (timestamps[0], timestamps[2], 0.3),
        (timestamps[3], timestamps[3], 0.1),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    temps_by_city = {
        "edge": [20.1] * 17 + [20.0, 20.2],
        "beyond": [20.1] * 10 + [20.11],
        "flat": [20.1] * 30,
        "lone": [5],
    }
    rows = [
        make_reading(city, utc_timestamp(day), temperature_2m=temp)
        for city, temps in temps_by_city.items()
        for day, temp in enumerate(temps)
    ]
    anomalies_df = climate.find_temperature_anomalies(
        make_current_readings_df(spark, rows)
    )
    assert values(anomalies_df, "city", "z_score") == [
        ("beyond", pytest.approx(10 / math.sqrt(11)))
    ]


def test_interpolates_only_short_gaps(spark):
    temps_by_hour = {0: 10, 1: None, 1.5: 50, 2: 99, 3: 11, 8: 0}
    rows = [
        make_reading(date=utc_timestamp(1, hour), temperature_2m=temp)
        for hour, temp in temps_by_hour.items()
    ]
    assert values(
        climate.interpolate_short_gaps(make_current_readings_df(spark, rows))
    ) == [
        ("Alba", utc_timestamp(1, 1), 10.3333, 2),
        ("Alba", utc_timestamp(1, 2), 10.6667, 2),
    ]


def test_wind_sector_lower_bounds_are_inclusive(spark):
    sectors = {0: "N", 22.49: "N", 22.5: "NE", 337.49: "NW", 337.5: "N", 360: "N"}
    rows = [
        make_reading(str(direction), wind_direction_10m=direction)
        for direction in (*sectors, -1, 361)
    ]
    actual = dict(
        values(
            climate.wind_rose(make_current_readings_df(spark, rows)), "city", "sector"
        )
    )
    assert actual == {str(direction): sector for direction, sector in sectors.items()}


def test_reports_on_empty_layers(spark):
    silver_df = make_silver_df(spark, [])
    gold_df = summarise_days(silver_df)
    assert values(reports.headline_metrics(silver_df)) == [(None, None, None)]
    assert reports.monthly_summary(gold_df).isEmpty()
