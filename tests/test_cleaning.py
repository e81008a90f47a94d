"""Tests for response validation and value cleaning."""

from __future__ import annotations

import json
from datetime import date

import pytest

from skyledger.operators import backfill, cleaning_trace, payload_audit
from skyledger.operators.feeds import CURRENT, HISTORY
from skyledger.schema import TRACKED_LOCATION_SCHEMA
from tests.builders import (
    HOUR,
    NOON,
    at,
    make_dataframe,
    observations,
    make_response,
    collect_sorted_tuples,
)

NOON_EPOCH_SECONDS = int(NOON.timestamp())


def landed(spark, feed, bodies):
    return make_dataframe(
        spark,
        feed.columns,
        (make_response(seq, body) for seq, body in enumerate(bodies)),
    )


def get_cleaned_values(spark, column, bodies, **options):
    records_df = CURRENT.records(landed(spark, CURRENT, bodies), **options)
    return [value for _, value in collect_sorted_tuples(records_df, "seq", column)]


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "temp_c",
            {
                "-90": -90,
                "65": 65,
                '" 12\\u00a0"': 12,
                '"1e1"': 10,
                '"+.5"': 0.5,
                "true": 1,
                "false": 0,
            },
        ),
        ("temp_c", dict.fromkeys(["65.01", "1e999", "[1]", "null"])),
        (
            "temp_c",
            dict.fromkeys(['"25F"', '"1d"', '"0x1p3"', '"NaN"', '"true"', '""']),
        ),
        (
            "humidity",
            {
                "72.9": 72,
                '"72"': 72,
                '"+7"': 7,
                "100.9": 100,
                "-0.5": 0,
                "1e1": 10,
                "true": 1,
            },
        ),
        (
            "humidity",
            dict.fromkeys(
                [
                    '"72.9"',
                    '"1e1"',
                    "101",
                    "-1",
                    "1e30",
                    f'"{"9" * 30}"',
                    '"\\u0667"',
                    "{}",
                ]
            ),
        ),
        ("is_day", {'"0"': 0, "1.9": 1, "2": None}),
    ],
)
def test_numbers_are_coerced_by_json_type_and_nulled_when_out_of_range(
    spark, field, cases
):
    assert get_cleaned_values(
        spark, field, [f'{{"current": {{"{field}": {text}}}}}' for text in cases]
    ) == list(cases.values())


def test_strings_are_trimmed_and_missing_names_use_default(spark):
    default_name = "St John's ${home} \\"
    names = {"\t New  Town\u3000\x1f": "New  Town", "\u200bx": "\u200bx"}
    names |= {0: "0", 30.0: "30.0", True: "true", "[1]": "[1]"}
    bodies = [
        {"location": {"name": name}} for name in [*names, " ", None, [1], {"a": 1}]
    ] + [{}]
    assert (
        get_cleaned_values(spark, "location_name", bodies, default_name=default_name)
        == [*names.values()] + [default_name] * 5
    )


def test_observed_at_falls_back_to_localtime_epoch(spark):
    epochs = [
        0,
        NOON_EPOCH_SECONDS + 3600.75,
        "x",
        "1.5",
        None,
        NOON_EPOCH_SECONDS * 1000,
        10**40,
    ]
    bodies = [
        {
            "location": {"localtime_epoch": NOON_EPOCH_SECONDS},
            "current": {"last_updated_epoch": e},
        }
        for e in epochs
    ]
    assert get_cleaned_values(spark, "observed_at", [*bodies, {}]) == [
        at("1970-01-01"),
        NOON + HOUR,
        *[NOON] * 5,
        None,
    ]


def test_triage_classifies_current_responses(spark):
    # The invalid response bodies are synthetic.
    expected = {
        " {}\n": "ok",
        '{"location": 0.0, "current": {"condition": [ ]}}': "ok",
        '{"location": "x", "location": {}}': "ok",
        '{"Location": "x"}': "ok",
        '{"location": {}, "location": "x"}': "bad_section",
        '{"location": "{}"}': "bad_section",
        '{"current": {"condition": true}}': "bad_section",
        **dict.fromkeys(
            [None, "", "{", "{} x", "{}{}", "{}, {}", "{}]", "{},0]", "[{}]", "null"],
            "malformed",
        ),
        **dict.fromkeys(['{"a": NaN}', '{"a": 1,}', "{'a': 1}", "<html>"], "malformed"),
    }
    actual = collect_sorted_tuples(
        CURRENT.triage(landed(spark, CURRENT, expected)), "body", "verdict"
    )
    assert dict(actual) == expected


def test_history_keeps_only_first_day_hours_with_valid_timestamps(spark):
    hours = [
        {"time_epoch": NOON_EPOCH_SECONDS, "temp_c": 26},
        {"time_epoch": "x"},
        {"time_epoch": "0", "temp_c": 99},
    ]
    days = [{"hour": hours}, {"hour": [{"time_epoch": 5}, None]}]
    body = {
        "location": {"localtime_epoch": NOON_EPOCH_SECONDS},
        "forecast": {"forecastday": days},
    }
    records_df = HISTORY.records(
        make_dataframe(
            spark, HISTORY.columns, [make_response(1, body, fetched_at=NOON + HOUR)] * 2
        )
    )
    epoch = at("1970-01-01")
    actual = collect_sorted_tuples(
        records_df, "pos", "observed_at", "fetched_at", "temp_c"
    )
    assert actual == [(0, NOON, NOON, 26), (2, epoch, epoch, None)]


def test_json_field_profile_recurses_into_objects_but_not_arrays(spark):
    bodies = [
        {"a.b": 1, "a": {"b": 2.5}, "list": [{"x": 1}]},
        {"a": {"b": {"(1,2)": {"`": {"": None}}}}},
    ]
    bodies += [{"a": {"b": {"(3,4)": {"`": {"": None}}}}}, {"A": "1"}, {}, "[1]"]
    profile_df = payload_audit.profile_json_fields(
        CURRENT, landed(spark, CURRENT, bodies)
    )
    assert collect_sorted_tuples(
        profile_df.filter("path NOT LIKE '%(3,4).%'"),
        "path",
        "json_type",
        "responses",
        "share",
    ) == [
        ("A", "string", 1, 0.2),
        ("a", "object", 3, 0.6),
        ("a.b", "number", 1, 0.2),
        ("a.b", "object", 2, 0.4),
        ("a.b.(1,2)", "object", 1, 0.2),
        ("a.b.(1,2).`", "object", 1, 0.2),
        ("a.b.(1,2).`.", "null", 1, 0.2),
        ("a.b.(3,4)", "object", 1, 0.2),
        ("list", "array", 1, 0.2),
    ]


def test_promoted_fields_are_constrained_only_by_data_type(spark):
    weather = {"uv": "1e999", "gust_kph": -5e300, "cloud": 3e9, "wind_degree": -7.9}
    raw_json = json.dumps({"location": {"tz_id": 7}, "current": weather})
    promoted_df = payload_audit.promote_fields(
        observations(spark, [{"fetched_at": NOON, "raw": raw_json}])
    )
    assert collect_sorted_tuples(promoted_df, *payload_audit.PROMOTED_FIELDS) == [
        (None, None, -5e300, -7, None, None)
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("double", [("lat", '"1d"', None, 2), ("temp_c", '" 99 "', 99.0, 2)]),
        ("int", [("humidity", "72.9", 72, 2)]),
        ("string", [("location_name", '" A "', "A", 2)]),
    ],
)
def test_cleaning_trace_reports_raw_and_coerced_values(spark, data_type, expected):
    body = {
        "location": {"name": " A ", "lat": "1d", "lon": None},
        "current": {"temp_c": " 99 ", "humidity": 72.9},
    }
    coercions_df = cleaning_trace.spellings(
        CURRENT, landed(spark, CURRENT, [body, body]), data_type
    )
    assert collect_sorted_tuples(coercions_df.drop("feed")) == expected


def test_backfill_starts_today_when_start_date_is_future_or_invalid(spark):
    start_dates = [
        None,
        "2026-03-02",
        "2026-04-01",
        "2026-02-30",
        "0000-01-01",
        "20260302",
        "",
    ]
    locations_df = make_dataframe(
        spark,
        TRACKED_LOCATION_SCHEMA,
        ({"location_id": n, "history_start": s} for n, s in enumerate(start_dates)),
    )
    request_counts_df = (
        backfill.plan_requests(locations_df, date(2026, 3, 3))
        .groupBy("location_id", "start_rule")
        .count()
    )
    assert [row[1:] for row in collect_sorted_tuples(request_counts_df)] == [
        ("default", 3),
        ("given", 2),
        ("future", 1),
        *[("invalid", 1)] * 4,
    ]


def test_raw_payload_preserves_numbers_of_any_magnitude(spark):
    extra_fields = (
        '"uv": 1e999, "serial": %s, "tiny": [-2.5E-999], "note": "1e999 \\" 1e999"'
        % ("1234567890" * 5)
    )
    hour_json = '{"time_epoch": 1e3, "temp_c": 1e1, "condition": {%s}}' % extra_fields
    bodies = {
        CURRENT: '{"location": {%s}, "current": %s}' % (extra_fields, hour_json),
        HISTORY: '{"location": {%s}, "forecast": {"forecastday": [{"hour": [{}, %s]}]}}'
        % (extra_fields, hour_json),
    }
    expected = json.loads(f"{{{extra_fields}}}", parse_float=str)
    for feed, body in bodies.items():
        [(raw_json,)] = collect_sorted_tuples(
            feed.records(landed(spark, feed, [body])), "raw"
        )
        payload = json.loads(raw_json, parse_float=str)
        assert (
            payload["location"].items() >= expected.items()
            and payload["current"]["condition"].items() >= expected.items()
        )
        assert float(payload["current"]["temp_c"]) == 10


def test_numeric_names_use_shortest_string_representation(spark):
    bodies = ['{"location": {"name": %s}}' % number for number in ("12.50", "1e2", "7")]
    assert get_cleaned_values(spark, "location_name", bodies) == ["12.5", "100.0", "7"]
