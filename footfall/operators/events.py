"""Decode and validate shop events from topic records, in batch or streaming jobs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.text import number, slug
from footfall.operators.filters import (
    filter_not_null,
    filter_event_types,
    with_column_no_pushdown,
)
from footfall.operators.ordering import with_previous_row
from footfall.sources.schemas import (
    BUY,
    EVENT_PAYLOAD_SCHEMA,
    EVENT_FIELDS,
    LANDED_EVENT_TYPES,
    RECORD_KEY,
)

_OFFSETS_PER_SLICE = 1 << 16

_ENVELOPE = f"items array<struct<{EVENT_PAYLOAD_SCHEMA}>>, seal bigint, damage string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Captures the next numeric field value and the text before it, skipping over string literals.
_NUMBER_VALUE = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def with_payload(records: DataFrame) -> DataFrame:
    """Add `payload`, a struct of the six event fields as strings, preserving number formatting.

    The payload is null unless `value` is exactly one valid JSON object. Spark's parser normalizes
    some numbers (12.50 to 12.5, -0 to 0), so the few payloads that may be affected are reparsed
    with their numbers quoted.
    """
    raw_json = F.col("value").cast("string")
    items = F.col("_envelope.items")
    payload = F.get(items, 0)
    is_valid_envelope = F.col("_envelope.damage").isNull() & (
        F.col("_envelope.seal") == F.xxhash64(raw_json)
    )
    is_single_object = (
        is_valid_envelope & (F.size(items) == 2) & F.get(items, 1).isNull()
    )

    fields = [payload[name] for name in EVENT_FIELDS]
    needs_reparse = reduce(
        or_, [field.contains(".") | (field == "0") for field in fields]
    )
    reparsed = _parse_in_envelope(F.regexp_replace(raw_json, _NUMBER_VALUE, '$1"$2"'))
    exact_payload = F.when(needs_reparse, F.get(reparsed["items"], 0)).otherwise(
        payload
    )

    parsed_records = records.withColumn("_envelope", _parse_in_envelope(raw_json))
    return with_column_no_pushdown(
        parsed_records, "payload", F.when(is_single_object, exact_payload)
    ).drop("_envelope")


def _parse_in_envelope(raw_json: Column) -> Column:
    """Parse the input wrapped as `{"items": [raw_json, null], "seal": checksum}`.

    Without the envelope, Spark ignores trailing content after an object. The checksum detects
    input that closes the envelope early, since that input would have to contain its own hash.
    """
    checksum = F.xxhash64(raw_json).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), raw_json, F.lit(',null],"seal":'), checksum, F.lit("}")
    )
    return F.from_json(wrapped, _ENVELOPE, _STRICT_JSON)


def decode_events(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode each record into its key, the six string fields, and numeric `price` and `event_ms`.

    `extra_columns` lists additional record columns to pass through.
    """
    events = with_payload(records).select(*RECORD_KEY, *extra_columns, "payload.*")
    return events.select(
        "*",
        number(F.col("item_price")).alias("price"),
        times.epoch_ms(F.col("timestamp")).alias("event_ms"),
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid timestamp."""
    return filter_not_null(
        with_column_no_pushdown(events, "event_ms", F.col("event_ms")), "event_ms"
    )


def filter_item_events(events: DataFrame) -> DataFrame:
    """Keep buys and views with a non-null uid and item_id, adding the normalized ID as `item`."""
    valid_events = filter_not_null(
        filter_event_types(events, *LANDED_EVENT_TYPES), "uid", "item_id"
    )
    return valid_events.withColumn("item", slug(F.col("item_id")))


def is_item_event() -> Column:
    """Return the `filter_item_events` predicate, for queries that also need non-matching rows."""
    has_ids = F.col("uid").isNotNull() & F.col("item_id").isNotNull()
    return F.col("event_type").isin(*LANDED_EVENT_TYPES) & has_ids


def build_landing_rows(events: DataFrame) -> DataFrame:
    """Project buys and views to the lake schema: record key, string fields, `date` and `p_date`."""
    day = times.day_label(F.col("event_ms"))
    return filter_event_types(events, *LANDED_EVENT_TYPES).select(
        *RECORD_KEY, *EVENT_FIELDS, day.alias("date"), day.alias("p_date")
    )


def build_landing_datasets(records: DataFrame) -> dict[str, DataFrame]:
    """Build landing rows per type, parsing only payloads that contain it or a Unicode escape."""
    raw_json = F.col("value").cast("string")

    def build_dataset(event_type: str) -> DataFrame:
        candidates = records.filter(
            raw_json.contains(f'"{event_type}"') | raw_json.contains("\\u00")
        )
        return filter_event_types(
            build_landing_rows(decode_events(candidates)), event_type
        )

    return {event_type: build_dataset(event_type) for event_type in LANDED_EVENT_TYPES}


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records other jobs would drop or misprice, with the first failure `reason`."""
    payload = F.col("payload")
    event_type = F.coalesce(payload["event_type"], F.lit(""))
    reason = (
        F.when(F.zeroifnull(F.length("value")) == 0, "no_value")
        .when(payload.isNull(), "not_an_object")
        .when(~event_type.isin(*LANDED_EVENT_TYPES), "other_type")
        .when(number(payload["timestamp"]).isNull(), "no_time")
        .when(payload["item_id"].isNull(), "no_item")
        .when((event_type == BUY) & number(payload["item_price"]).isNull(), "no_price")
    )
    checked_records = with_payload(records).select(
        *records.columns, reason.alias("reason")
    )
    return filter_not_null(checked_records, "reason")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the broker timestamps around each gap.

    The columns are msg_partition, first_missing, missing, broker_ts_before and broker_ts_after.
    """
    offset = F.col("msg_offset")
    order_columns = ["msg_offset", "broker_ts"]
    lagged_records = with_previous_row(
        records.select("msg_partition", *order_columns),
        ["msg_partition"],
        order_columns,
        slice_by=offset_slice(),
    )
    first_missing = (F.col("previous.msg_offset") + 1).alias("first_missing")
    return lagged_records.filter(first_missing < offset).select(
        "msg_partition",
        first_missing,
        (offset - first_missing).alias("missing"),
        F.col("previous.broker_ts").alias("broker_ts_before"),
        F.col("broker_ts").alias("broker_ts_after"),
    )


def offset_slice() -> Column:
    """Bucket offsets into ranges so that no single task has to sort an entire topic partition."""
    return F.floor(F.col("msg_offset") / _OFFSETS_PER_SLICE)
