"""Tests for message encoding and parsing. The corrupted payloads are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgauge.analytics.table_health import profile_fields
from newsgauge.functions.message_json import encode_message
from newsgauge.operators.messages import validate_records, parse_records
from newsgauge.plans import steps
from newsgauge.schemas import MESSAGE, RECORD
from tests.builders import make_df, make_raw_record, values

CREATED_UTC_JSON = b'"created_utc": 1704067200'

REJECT_REASONS_BY_PAYLOAD = {
    b'{"id": "a", %s}' % CREATED_UTC_JSON: None,
    b' \n{%s,\t"id":"a"}\r\n' % CREATED_UTC_JSON: None,
    b'{"id": 7, %s}' % CREATED_UTC_JSON: None,
    b'{"id": "", "created_utc": 0}': None,
    b'{"id": "a", "created_utc": 253402300799.9}': None,
    b'{"id": "a", %s, "upvotes": "many", "flair": {"id": null}}'
    % CREATED_UTC_JSON: None,
    b'{"id": "a", "created_utc": 5, "upvotes": {"x": 1, "x": 2}}': None,
    b'{"id": "a", "created_utc": 5, "is_self": [{"x": 1, "x": 2}, NaN]}': None,
    b'{"id": 01, "created_utc": 5}': "malformed",
    b'{"id": "a", 7: 1, "created_utc": "5"}': "malformed",
    b'{"id": "a", "created_utc": truefalse}': "malformed",
    None: "malformed",
    b"": "malformed",
    b'""': "malformed",
    b"null": "malformed",
    b"plain text": "malformed",
    b'[{"id": "a", %s}]' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s,}' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s} trailing' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s}{"id": "b"}' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s},{"id": "b"}' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", %s}],"seal":0}' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a\xff", %s}' % CREATED_UTC_JSON: "malformed",
    b'{"id": "a", "title": "\\q, %s}' % CREATED_UTC_JSON: "malformed",
    b"{'id': 'a', 'created_utc': 1}": "malformed",
    b"{}": "missing_id",
    b'{"id": null, %s}' % CREATED_UTC_JSON: "missing_id",
    b'{"ID": "a", "post": {"id": "a"}, %s}' % CREATED_UTC_JSON: "missing_id",
    b'{"id": "a"}': "bad_time",
    b'{"id": "a", "created_utc": "1704067200"}': "bad_time",
    b'{"id": "a", "created_utc": NaN}': "bad_time",
    b'{"id": "a", "created_utc": true}': "bad_time",
    b'{"id": "a", "created_utc": -0.5}': "bad_time",
    b'{"id": "a", "created_utc": 253402300800}': "bad_time",
    b'{"id": "a", "created_utc": 1e400}': "bad_time",
}

EXPECTED_FIELDS_BY_PAYLOAD = {
    b'{"upvotes": 2147483647, %s}'
    % CREATED_UTC_JSON: {"upvotes": 2**31 - 1, "created_utc": 1704067200.0},
    b'{"upvotes": 2147483648, %s}' % CREATED_UTC_JSON: {"created_utc": 1704067200.0},
    b'{"upvotes": 3.0, "is_self": "true", "title": " kept "}': {"title": " kept "},
    b'{"upvotes": [1], "is_self": 1, "created_utc": "NaN"}': {},
    b'{"upvotes": 1, "upvotes": "x", "id": "a", "id": "b"}': {"id": "b"},
    b'{"id": 12, "url": true}': {"id": "12", "url": "true"},
    b'{"id": NaN, "url": 1.50, "created_utc": 5}': {
        "id": "NaN",
        "url": "1.50",
        "created_utc": 5.0,
    },
    b'{"id": 12345678901234567890.5, "created_utc": 5}': {
        "id": "12345678901234567890.5",
        "created_utc": 5.0,
    },
    b'{"id": -0, "text": [1e3, "2", {"b": -Infinity}], "created_utc": 5e-1}': {
        "id": "-0",
        "text": '[1e3,"2",{"b":-Infinity}]',
        "created_utc": 0.5,
    },
    b'{"title": "\\"1.50\\" true \\\\", "upvotes": -3, "is_self": true, "created_utc": -Infinity}': {
        "title": '"1.50" true \\',
        "upvotes": -3,
        "is_self": True,
        "created_utc": -math.inf,
    },
    b'{"id": 1.0, "text": "%s"}'
    % (b"7 \\n" * 50_000): {"id": "1.0", "text": "7 \n" * 50_000},
    b'{"text": {"a":[1,null]}}': {"text": '{"a":[1,null]}'},
    b'{"\\u0069d": "\\u00e9\\ud83d\\udd25\\n", "is_self": false}': {
        "id": "é🔥\n",
        "is_self": False,
    },
}


def make_records_df(spark, payloads):
    return make_df(
        spark,
        [make_raw_record(offset, value) for offset, value in enumerate(payloads)],
        RECORD,
    )


def test_validation_accepts_record_or_reports_first_reject_reason(spark):
    actual = values(
        validate_records(make_records_df(spark, REJECT_REASONS_BY_PAYLOAD)),
        "msg_offset",
        "reason",
    )
    assert (
        dict(
            zip(
                REJECT_REASONS_BY_PAYLOAD, [reason for _, reason in actual], strict=True
            )
        )
        == REJECT_REASONS_BY_PAYLOAD
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    parsed_rows = (
        parse_records(make_records_df(spark, EXPECTED_FIELDS_BY_PAYLOAD))
        .orderBy("msg_offset")
        .collect()
    )
    assert all(row.is_object for row in parsed_rows)
    actual = [
        {name: row[name] for name in MESSAGE.names if row[name] is not None}
        for row in parsed_rows
    ]
    assert actual == list(EXPECTED_FIELDS_BY_PAYLOAD.values())


NULLABLE_TEXT_STRATEGY = st.none() | st.text()
messages = st.fixed_dictionaries(
    {
        **dict.fromkeys(
            ["id", "title", "author", "subreddit", "url", "text"],
            NULLABLE_TEXT_STRATEGY,
        ),
        "upvotes": st.none() | st.integers(-(2**31), 2**31 - 1),
        "created_utc": st.none() | st.floats(allow_nan=False),
        "is_self": st.none() | st.booleans(),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(messages, min_size=8, max_size=30))
def test_encode_parse_round_trip_preserves_messages(spark, sent):
    encoded = make_df(spark, sent, MESSAGE).select(encode_message().alias("value"))
    received = parse_records(encoded).collect()
    assert [json.loads(row.value) for row in received] == sent
    assert [{name: row[name] for name in MESSAGE.names} for row in received] == sent


def test_nan_is_encoded_as_number_without_altering_string_fields(spark):
    message = {"title": ',"created_utc":"NaN"', "created_utc": math.nan}
    [value] = values(
        make_df(spark, [message], MESSAGE).select(encode_message().alias("value")),
        "value",
    )
    assert math.isnan(json.loads(value)["created_utc"])
    assert json.loads(value)["title"] == message["title"]


def test_encoded_listings_contain_exactly_the_message_fields(spark, sample_dir):
    actual = [
        json.loads(row.json) for row in steps.encode_json(spark, sample_dir).collect()
    ]
    assert actual == [
        row.asDict() for row in steps.project_message(spark, sample_dir).collect()
    ]


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (b'{"id": 1, "id": "1"}', [("id", "string", True)]),
        (
            b'{"upvotes": NaN, "url": "NaN"}',
            [("upvotes", "number", True), ("url", "string", True)],
        ),
        (
            b'{"text": "true", "is_self": ""}',
            [("is_self", "string", False), ("text", "string", True)],
        ),
        (
            b'{"a\\" b": {"x": 1, "x": 2}, "": null}',
            [("", "null", False), ('a" b', "object", False)],
        ),
    ],
)
def test_field_profile_distinguishes_json_types(spark, payload, expected):
    profile = profile_fields(make_records_df(spark, [payload]))
    assert values(profile, "field_name", "json_type", "as_declared") == expected
