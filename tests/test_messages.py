"""Tests for decoding and encoding change messages. The corrupt messages are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.tables import make_bar, frame, message, payload
from wickwork.operators import messages
from wickwork.operators.message_shapes import (
    infer_message_schema,
    infer_leaf_types,
    detect_schema_drift,
)
from wickwork.operators.rows import filter_valid
from wickwork.plans import changes
from wickwork.schemas import BAR_COLUMNS, OHLCV_COLUMNS, build_message_schema
from wickwork.sources.dataset import read_table


def topic(spark, values):
    return frame(
        spark, "change_messages", [message(n, value) for n, value in enumerate(values)]
    )


def test_message_decodes_to_normalised_bar(spark):
    value = (
        b'{"payload":{"record_id":1,"time":1677663000000,"open":150.12345,"high":151.00004,'
        b'"low":149.99996,"close":150,"volume":1234.9,"symbol":"","event_time":1677663005123}}'
    )
    bar_time = datetime(2023, 3, 1, 9, 30)
    event_time = datetime(2023, 3, 1, 9, 30, 5, 123_000)
    assert_rows_equal(
        messages.decode_messages(topic(spark, [value])).select(*BAR_COLUMNS),
        [(1, bar_time, 150.1235, 151.0, 150.0, 150.0, 1234, None, event_time)],
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_by_field = {
        "symbol": [12, 1.5],
        "time": ["1", 1.5, 2**63],
        "event_time": ["", 1e3],
        **{name: ["1.5", "NaN", ""] for name in OHLCV_COLUMNS},
    }
    cases = [
        (name, invalid_value)
        for name, invalid_values in invalid_by_field.items()
        for invalid_value in [*invalid_values, True, [1, [2]], {"record_id": 9}]
    ]
    values = [
        make_bar(n, **{name: invalid_value})
        for n, (name, invalid_value) in enumerate(cases)
    ]
    assert_rows_equal(
        messages.decode_messages(topic(spark, values)).select(*BAR_COLUMNS),
        [make_bar(n, **{name: None}).values() for n, (name, _) in enumerate(cases)],
    )


def judged_by_python(value: bytes) -> tuple[str | None, int | None]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(value.decode(), parse_constant=reject_constant)
    except ValueError:
        return "unparsable", None
    if not isinstance(document, dict):
        return "unparsable", None
    if not isinstance(document.get("payload"), dict):
        return "no_payload", None
    key = document["payload"].get("record_id")
    return (
        (None, key)
        if type(key) is int and -(2**63) <= key < 2**63
        else ("no_key", None)
    )


def test_validation_of_fuzzed_messages_matches_strict_json_parser(spark):
    rng = Random(1)
    original = b'{"x":[1,{"y":"z"}],"payload":{"open":1.5,"record_id":12,"symbol":"A\\n"},"e":null}'
    tokens = [
        b"",
        b"\xff",
        b"NaN",
        *(bytes([byte]) for byte in b"{}[]\",:\\ \n\t\x000-.e'/"),
    ]
    values = [original[:length] for length in range(len(original) + 1)]
    for _ in range(20_000):
        value = original
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(value) + 1)
            value = (
                value[:index] + rng.choice(tokens) + value[index + rng.randrange(2) :]
            )
        values.append(value)
    validated_df = messages.validate_messages(topic(spark, values))
    assert_rows_equal(
        validated_df.select("topic_offset", "reason", "record_id"),
        [(n, *judged_by_python(value)) for n, value in enumerate(values)],
    )


def test_every_message_is_accepted_or_quarantined_with_raw_bytes(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "change_messages")
    validated_df = messages.validate_messages(raw_df)
    rejected_df = messages.get_rejected_messages(validated_df)
    assert (
        messages.get_valid_changes(validated_df).count() + rejected_df.count()
        == raw_df.count()
    )
    assert rejected_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()


@pytest.mark.parametrize(
    ("path", "close"), [("payload.after", 2.0), ("payload.before", 1.0)]
)
def test_envelope_path_selects_before_or_after_image(spark, path, close):
    row_images = {
        "before": payload(make_bar(1, close=1.0)),
        "after": payload(make_bar(1, close=2.0)),
    }
    value = json.dumps({"payload": {**row_images, "op": "u"}}).encode()
    validated_df = messages.validate_envelopes(topic(spark, [value]), path)
    assert_rows_equal(filter_valid(validated_df).select("op", "close"), [("u", close)])


def test_inferred_schema_keeps_standard_types_and_adds_extra_fields(spark):
    sample = {
        "schema": {"name": "bars"},
        "payload": payload(make_bar(1, open=150, venue="X")),
    }
    expected_schema = build_message_schema()
    expected_schema["payload"].dataType.add("venue", "string")
    assert infer_message_schema(spark, json.dumps(sample)) == expected_schema


def test_validation_and_drift_detection_accept_same_messages(spark):
    valid = [
        b'{"a":1,"a":2,"payload":{"record_id":5,"open":"1"}}',
        b'{"a":1,"a":2,"payload":{"record_id":5,"open":1}}',
        b'{"payload":{"record_id":"4","record_id":5}}',
    ]
    json_injections = [
        b'{"payload":{"record_id":2}}],"x":[1',
        b'{"payload":{"record_id":1}}],"closed":true} junk',
        b'{}],"values":[{},{"payload":{"record_id":1}}',
        b'{"payload":{"record_id":1}},{}]} junk',
    ]
    raw_df = topic(spark, [*valid, *json_injections])
    validated_df = messages.validate_messages(raw_df).select("reason", "record_id")
    assert_rows_equal(validated_df, map(judged_by_python, [*valid, *json_injections]))
    drift_df = detect_schema_drift(raw_df, '{"payload":{"record_id":1}}').filter(
        "field_name = 'record_id'"
    )
    assert_rows_equal(drift_df.select("kind", "n_messages"), [("number", len(valid))])


def test_infer_leaf_types_uses_literal_syntax_and_allows_duplicate_keys(spark):
    digits = "1234567890" * 2
    body = f'{{"a":"","a":{digits},"b":-{digits * 3},"c":{digits}.0,"d":0.{digits},"{digits}":1e2}}'
    samples_df = spark.createDataFrame(
        [("s", body), ("s", '{"e":1},2] junk')], ["name", "body"]
    )
    assert_rows_equal(
        infer_leaf_types(samples_df, "name", samples_df.body).drop("name"),
        [
            ("a", "bigint"),
            ("b", "bigint"),
            ("c", "double"),
            ("d", "double"),
            (digits, "double"),
        ],
    )


def test_envelopes_without_row_image_are_quarantined(spark, odd_dir, query_workspace):
    n_decoded = changes.decode_change_envelopes(spark, odd_dir).count()
    n_quarantined = spark.read.parquet(query_workspace.path("quarantine")).count()
    assert (
        n_decoded + n_quarantined
        == read_table(spark, odd_dir, "change_envelopes").count()
    )


@pytest.mark.parametrize(
    "sample", ['{"payload":{"record_id":1}}', '{"payload":null}', "{}"]
)
def test_schema_inference_rejects_incomplete_sample(spark, sample):
    with pytest.raises(ValueError, match="lacks"):
        infer_message_schema(spark, sample)


doubles = st.floats(allow_nan=False, allow_infinity=False)
landing_rows = st.fixed_dictionaries(
    {
        "record_id": st.integers(-(2**63), 2**63 - 1),
        "time": st.datetimes(),
        **dict.fromkeys(OHLCV_COLUMNS, doubles),
        "symbol": st.none() | st.text(max_size=40),
        "event_time": st.none() | st.datetimes(),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(landing_rows, min_size=10, max_size=30))
def test_encoding_is_lossless_except_for_microseconds(spark, rows):
    encoded = (
        frame(spark, "landing_bars", rows)
        .select(messages.encode_change_message())
        .collect()
    )
    assert [json.loads(text) for (text,) in encoded] == [
        {"payload": payload(row)} for row in rows
    ]


def test_published_snapshot_round_trips_to_landing_rows(spark, data_dir):
    landing_bars = read_table(spark, data_dir, "landing_bars").collect()
    expected = {row.record_id: payload(row.asDict()) for row in landing_bars}
    published = changes.encode_change_messages(spark, data_dir).collect()
    assert sorted(row.record_id for row in published) == sorted(expected)
    for row in published:
        fields = expected[row.record_id]
        assert json.loads(row.message) == {"payload": fields}
        assert (row.time_ms, row.event_time_ms) == (
            fields["time"],
            fields["event_time"],
        )
