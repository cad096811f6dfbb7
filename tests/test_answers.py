"""Tests for parsing, validating and exploding API responses."""

import json

from skyledger import schemas
from skyledger.operators.answers import (
    block_answers,
    get_first_fetch_per_day,
    payload_answers,
    count_rows_per_location,
    to_readings,
)
from skyledger.operators.payloads import describe_payloads
from tests.samples import (
    NAN,
    make_response_block,
    utc_timestamp,
    make_recorded_block,
    count_by_column,
    make_daily_payloads,
    make_df,
    january_date,
    make_payload,
    values,
)

# Synthetic response bodies and their expected states. Most are deliberately malformed.
RESPONSE_BODY_CASES = {
    "{}": "block",
    ' {\n"hourly": null, "extra": [1, {"a": 2}], "malformed": 1, "START_S": "x"}\n': "block",
    '{"error": false}': "block",
    '{"error": "true"}': "block",
    '{"error": true, "reason": "busy"}': "refused",
    '{"error": true, "start_s": "soon"}': "unreadable",
    None: "unreadable",
    "": "unreadable",
    "null": "unreadable",
    "7": "unreadable",
    "[{}]": "unreadable",
    "{} trailing": "unreadable",
    "{},{}": "unreadable",
    "{}]}": "unreadable",
    '{"start_s":1}],"x":[1': "unreadable",
    '{"start_s":1}],"closed":true} junk': "unreadable",
    '{}],"items":[{},{"start_s":1}': "unreadable",
    "{},{}]}": "unreadable",
    "{'start_s': 1}": "unreadable",
    "<html>busy</html>": "unreadable",
    '{"start_s": 1.5}': "unreadable",
    '{"hourly": []}': "unreadable",
    '{"hourly": {"rain": 3}}': "unreadable",
    '{"hourly": {"rain": [1, "n/a"]}}': "unreadable",
    '{"hourly": {"rain": ["NaN"]}}': "unreadable",
    '{"hourly": {"rain": [NaN]}}': "unreadable",
    '{"start_s": ' + "9" * 5000 + "}": "unreadable",
    '{"error": ' + "[" * 100_000: "unreadable",
    json.dumps(make_response_block(1))[:-1]: "unreadable",
}


def classify_blocks(spark, locations, blocks):
    return block_answers(make_df(spark, schemas.RECORDED_BLOCKS, blocks), locations)


def test_classifies_response_bodies(spark, locations):
    summary_df = describe_payloads(
        make_df(spark, schemas.PAYLOADS, map(make_payload, RESPONSE_BODY_CASES)),
        locations,
    )
    assert (
        dict(
            zip(
                RESPONSE_BODY_CASES,
                (state for _, state in values(summary_df, "payload_id", "state")),
            )
        )
        == RESPONSE_BODY_CASES
    )


def test_deduplicates_payloads_and_reports_stats_only_for_blocks(spark, locations):
    partial_payload = make_payload(
        {"end_s": 9, "hourly": {"rain": [1, None, 2.5], "uv_index": []}},
        location_idx=99,
    )
    error_payload = make_payload({"error": True, "end_s": 9})
    summary_df = describe_payloads(
        make_df(
            spark, schemas.PAYLOADS, [partial_payload, partial_payload, error_payload]
        ),
        locations,
    )
    assert values(
        summary_df, "city", "start_s", "end_s", "measures_found", "values_found"
    ) == [
        ("Alba", None, None, None, None),
        (None, None, 9, 2, 2),
    ]


def test_invalid_blocks_get_first_matching_rejection_reason(spark, locations):
    start_s = make_response_block(1)["start_s"]
    cases = [
        (make_recorded_block(1), None),
        (make_recorded_block(1, **make_response_block(1, rain=[None, NAN] * 12)), None),
        (make_recorded_block(1, end_s=start_s + 23 * 3600 + 1), None),
        (make_recorded_block(1, location_idx=99, start_s=None), "unknown_location"),
        (make_recorded_block(1, start_s=None, hourly=None), "bad_axis"),
        (make_recorded_block(1, interval_s=0), "bad_axis"),
        (make_recorded_block(1, interval_s=-3600), "bad_axis"),
        (make_recorded_block(1, end_s=start_s), "bad_axis"),
        (make_recorded_block(1, start_s=2**62, end_s=2**62 + 86_400), "bad_axis"),
        (make_recorded_block(1, hourly=None), "missing_measure"),
        (
            make_recorded_block(1, **make_response_block(1, rain=None, uv_index=[])),
            "missing_measure",
        ),
        (
            make_recorded_block(1, **make_response_block(1, rain=[0.0] * 23)),
            "wrong_length",
        ),
        (
            make_recorded_block(1, **make_response_block(1, rain=[0.0] * 25)),
            "wrong_length",
        ),
        (make_recorded_block(1, start_s=-(2**63), end_s=2**63 - 1), "wrong_length"),
    ]
    responses_df = classify_blocks(spark, locations, [row for row, _ in cases])
    assert [reason for _, reason in values(responses_df, "answer_id", "reason")] == [
        reason for _, reason in cases
    ]
    assert count_by_column(to_readings(responses_df), "answer_id") == {
        row["block_id"]: 24 for row, reason in cases if not reason
    }


def test_block_is_exploded_along_its_time_axis_and_backdated(spark, locations):
    quarter_hour_block = make_recorded_block(
        5,
        location_idx=1,
        **make_response_block(5, steps=3, interval_s=900, rain=[0.123, NAN, None]),
    )
    readings_df = to_readings(
        classify_blocks(spark, locations, [quarter_hour_block, quarter_hour_block])
    )
    assert values(readings_df, "date", "rain") == [
        (utc_timestamp(5), 0.123),
        (utc_timestamp(5, 0.25), None),
        (utc_timestamp(5, 0.5), None),
    ]
    assert set(values(readings_df, "city", "ingested_at", "ingest_day")) == {
        ("Brix", utc_timestamp(4, 16), january_date(5))
    }
    assert len(set(values(readings_df, "id"))) == 3


def test_selects_first_non_empty_fetch_per_day(spark, locations):
    payloads = [
        make_payload({"error": True}, utc_timestamp(1)),
        *make_daily_payloads(1, hour=1),
        *make_daily_payloads(1, hour=15.9),
        *make_daily_payloads(1, hour=16),
    ]
    first_fetches_df = get_first_fetch_per_day(
        payload_answers(make_df(spark, schemas.PAYLOADS, payloads), locations)
    )
    assert count_by_column(first_fetches_df, "ingested_at") == {
        utc_timestamp(1, 1): 2,
        utc_timestamp(1, 16): 2,
    }


def test_row_counts_include_empty_locations_and_grand_total(spark, locations):
    daily_df = payload_answers(
        make_df(
            spark,
            schemas.PAYLOADS,
            [make_payload(make_response_block(1, steps=5)), make_payload("")],
        ),
        locations,
    )
    history_df = classify_blocks(
        spark,
        locations,
        [
            make_recorded_block(1),
            make_recorded_block(1),
            make_recorded_block(1, location_idx=99),
        ],
    )
    assert values(count_rows_per_location(daily_df, history_df, locations)) == [
        ("Alba", 5, 48, 53),
        ("Brix", 0, 0, 0),
        (None, 5, 48, 53),
    ]
