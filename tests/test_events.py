"""Tests for event processing. All payloads are synthetic; many are intentionally malformed."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from footfall.jobs.quarantine import quarantine_events
from footfall.operators import metrics
from footfall.operators.events import decode_events, filter_timestamped_events
from footfall.plans.landing import event_decode
from footfall.plans.metrics import hourly_metrics_backfill
from footfall.sources.schemas import EVENT_FIELDS, TOPIC_RECORDS_SCHEMA
from tests.helpers import (
    AppendableTopic,
    assert_same_rows,
    make_event,
    make_df,
    make_topic_rows,
)

TIMESTAMP_MICROS = 1_709_251_200_000_000


def decode_payloads(spark, payloads, **options):
    return decode_events(
        make_df(spark, make_topic_rows(payloads, **options), TOPIC_RECORDS_SCHEMA)
    )


def reference_parse_fields(text):
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        parsed = None
    return [
        parsed.get(name) if isinstance(parsed, dict) else None for name in EVENT_FIELDS
    ]


JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,4})?([eE][+-]?[0-9])?", fullmatch=True
)
JSON_STRINGS = st.builds(
    json.dumps, st.text('a0.-: ,"\\{}[]\né'), ensure_ascii=st.booleans()
)
JSON_MEMBERS = st.tuples(
    st.sampled_from([*EVENT_FIELDS, "UID", "extra"]).map(json.dumps),
    st.sampled_from([":", " : "]),
    JSON_NUMBERS | JSON_STRINGS | st.just("null"),
).map("".join)
JSON_OBJECTS = st.lists(
    JSON_MEMBERS | st.just('"device": {"uid": 1.50, "tags": [2.0]}'), max_size=7
).map(lambda members: "{" + ", ".join(members) + "}")
MALFORMED_JSON = st.builds(
    lambda text, length, suffix: text[:length] + suffix,
    JSON_OBJECTS,
    st.integers(0, 200),
    st.sampled_from(["", " ", "}", " x", ",{}", "{}", "]"]),
)


@settings(max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(JSON_OBJECTS | MALFORMED_JSON, min_size=30, max_size=30))
def test_decoding_matches_strict_json_parser(spark, payloads):
    expected = [
        (offset, *reference_parse_fields(text)) for offset, text in enumerate(payloads)
    ]
    assert_same_rows(
        decode_payloads(spark, payloads).select("msg_offset", *EVENT_FIELDS), expected
    )


def test_decoding_preserves_number_formatting(spark):
    prices = ["12.50", "1e3", "-0", "12345678.5", "100000000000000000000"]
    padding = json.dumps(['a\\":1.0'] * 5000)
    payloads = [f'{{"trace": {padding}, "item_price": {price}}}' for price in prices]
    actual_df = decode_payloads(spark, payloads).select("item_price", "price")
    assert_same_rows(actual_df, [(price, float(price)) for price in prices])


def test_fields_are_null_unless_payload_is_single_valid_object(spark):
    valid_json = '{"uid":"u"}'
    payloads = [
        None,
        b"",
        b"\xff",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
    ]
    payloads += [
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json}]}}",
        "{'uid':'u'}",
    ]
    payloads += [valid_json + ",null]}junk", valid_json + ',null],"seal":0}']
    payloads += ['{"uid":"u","item_price":NaN}', r'{"uid":"u","item_id":"\x}']
    actual_df = decode_payloads(spark, payloads).select(*EVENT_FIELDS)
    assert_same_rows(actual_df, [(None,) * 6] * len(payloads))


def test_quarantine_records_raw_bytes_and_first_failure_reason(spark, tmp_path):
    reason_by_payload = {
        "": "no_value",
        '{"uid"': "not_an_object",
        "{}": "other_type",
        make_event("buy ", None): "other_type",
        make_event("buy", None, item=None): "no_time",
        make_event("buy", 5, item=None): "no_item",
        make_event("buy", 5, price="n/a"): "no_price",
        make_event("buy", 5, price="1e999"): "no_price",
    }
    valid_payloads = [make_event("view", 0, uid=None), make_event("buy", 5, price="-3")]
    valid_payloads += [make_event("view", TIMESTAMP_MICROS), make_event("view", 10**30)]
    topic = AppendableTopic(tmp_path / "topic").add(
        None, *reason_by_payload, *valid_payloads
    )
    actual_df = quarantine_events(spark, topic, str(tmp_path / "out")).select(
        "value", "reason"
    )
    expected = [(text.encode(), reason) for text, reason in reason_by_payload.items()]
    assert_same_rows(actual_df, [(None, "no_value"), *expected])


def test_keeps_far_future_timestamps_and_nulls_infinite_prices(spark, tmp_path):
    payloads = make_event("buy", TIMESTAMP_MICROS, price="1e999"), make_event(
        "view", 10**16
    )
    AppendableTopic(tmp_path / "shop_topic.parquet").add(*payloads)
    actual_df = event_decode(spark, tmp_path).selectExpr(
        "price", "unix_millis(event_ts)", "event_day"
    )
    assert_same_rows(actual_df, [(None, TIMESTAMP_MICROS, None), (None, None, None)])
    hourly_df = hourly_metrics_backfill(spark, tmp_path).select(
        "start_ts", "revenue", "purchases"
    )
    assert_same_rows(hourly_df, [(TIMESTAMP_MICROS // 1000, None, 1)])


def test_hourly_metrics_as_json_messages(spark):
    hour_ms = 3_600_000
    payloads = [
        make_event("buy", 0, price=100),
        make_event("buy", 1, uid=None, price="50"),
        make_event("view", hour_ms - 1, price=70),
        make_event("view", hour_ms),
        make_event("buy", 2 * hour_ms, price="n/a"),
        make_event("buy", None, price=9),
    ]
    hourly_df = metrics.compute_hourly_metrics(
        filter_timestamped_events(decode_payloads(spark, payloads))
    )
    messages = (
        hourly_df.orderBy("start_ts")
        .select(metrics.to_json_message(hourly_df))
        .collect()
    )
    assert [json.loads(row[0]) for row in messages] == [
        {
            "start_ts": 0,
            "end_ts": 3600,
            "revenue": 150,
            "visitors": 2,
            "purchases": 2,
            "aov": 75,
        },
        {"start_ts": 3600, "end_ts": 7200, "revenue": 0, "visitors": 1, "purchases": 0},
        {"start_ts": 7200, "end_ts": 10800, "visitors": 1, "purchases": 1},
    ]


def test_lateness_is_measured_across_offset_gaps(spark):
    payloads = [
        make_event("view", "2024-03-01 12:00"),
        make_event("buy", "2024-03-01 11:59", price=1),
        make_event("buy", "2024-03-01 10:30", price=10),
        make_event("buy", "2024-03-01 12:00", price=100),
    ]
    events_df = decode_payloads(
        spark, payloads, offsets=[3, 4, 5_000_000, 9_000_000_000]
    )
    expected = [(0, 0, 4, 2, 11.0), (0, 60, 4, 1, 10.0), (0, 61, 4, 0, 0.0)]
    assert_same_rows(metrics.compute_lateness_profile(events_df, (0, 60, 61)), expected)
