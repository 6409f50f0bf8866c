"""Explicit input schemas, which avoid the full scan required for schema inference."""

RATINGS_SCHEMA = "user_id string, film_id string, rating string, ts string"
RAW_LOGS_SCHEMA = "uid string, ts string, url string"
SEGMENT_SCHEMA = "autousers array<string>"
WEB_LOGS_SCHEMA = "uid string, visits array<struct<timestamp: bigint, url: string>>"
TOPIC_RECORDS_SCHEMA = (
    "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary"
)
CLIENTS_SCHEMA = "uid string, gender string, age int"
DOMAIN_CATEGORIES_SCHEMA = "domain string, category string"
SHOP_VISITS_SCHEMA = (
    "uid string, event_type string, category string, item_id string, "
    "item_price bigint, ts_ms bigint"
)

# Schemas of the tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "raw_logs": RAW_LOGS_SCHEMA,
    "segment_docs": SEGMENT_SCHEMA,
    "web_logs": WEB_LOGS_SCHEMA,
    "client_profiles": CLIENTS_SCHEMA,
    "domain_cats": DOMAIN_CATEGORIES_SCHEMA,
    "shop_visits": SHOP_VISITS_SCHEMA,
    "shop_topic": TOPIC_RECORDS_SCHEMA,
    "film_ratings": RATINGS_SCHEMA,
}

# The unique key of a topic record, and the fields of its shop event payload.
RECORD_KEY = ("msg_partition", "msg_offset")
EVENT_FIELDS = ("event_type", "category", "item_id", "item_price", "uid", "timestamp")

EVENT_PAYLOAD_SCHEMA = ", ".join(f"{field} string" for field in EVENT_FIELDS)
LANDED_EVENTS_SCHEMA = f"msg_partition int, msg_offset bigint, {EVENT_PAYLOAD_SCHEMA}, date string, p_date string"

# The event types that are ingested and counted.
BUY = "buy"
VIEW = "view"
LANDED_EVENT_TYPES = (BUY, VIEW)
