"""DuckDB expressions and CTEs shared by the report SQL queries."""

from footfall.sources.schemas import EVENT_FIELDS


def slug(expr: str) -> str:
    """Return SQL that lowercases a string and replaces spaces and hyphens with underscores."""
    return f"replace(replace(lower({expr}), ' ', '_'), '-', '_')"


def to_finite_double(expr: str) -> str:
    """Return SQL that casts a string to a double, or to null if it is invalid or not finite."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def day(ts_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"epoch_ms({ts_ms})::DATE"


def week(ts_ms: str) -> str:
    """Return SQL that truncates epoch milliseconds to the Monday of the UTC week."""
    return f"date_trunc('week', epoch_ms({ts_ms}))::DATE"


def epoch_ms(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp literal to epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{timestamp}')"


def _url_parts(url: str) -> str:
    return rf"""
        regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1) AS scheme,
        regexp_replace(regexp_extract({url}, '://([^/?#]*)', 1), '(?s)^.*@', '') AS address,
        regexp_extract(address, '^(\[[^\]]*\]|[^:]*)', 1) AS host,
        regexp_full_match(substr(address, length(host) + 1), '(:[0-9]*)?') AS port_is_valid,
        CASE WHEN starts_with(host, 'www.') THEN substr(host, 5) ELSE host END AS site,
        contains(regexp_replace(url, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') AS has_bad_escape"""


LOG_VISITS = f"""
log_lines AS (
    SELECT uid, ts, try(url_decode(replace(url, '+', ' '))) AS decoded, {_url_parts("decoded")},
        CASE WHEN coalesce(uid, '') = '' THEN 'no_uid'
             WHEN coalesce(url, '') = '' THEN 'no_url'
             WHEN has_bad_escape THEN 'bad_escape'
             WHEN scheme NOT IN ('http', 'https') THEN 'not_http'
             WHEN NOT port_is_valid THEN 'bad_port'
             ELSE 'kept' END AS outcome
    FROM raw_logs
),
log_visits AS (SELECT uid, ts, site AS domain FROM log_lines WHERE outcome = 'kept')"""

SEGMENT_LISTINGS = """
listed AS (SELECT * FROM (SELECT unnest(autousers) AS uid FROM segment_docs) WHERE uid NOT NULL)"""

WEB_VISITS = rf"""
web_visits AS (
    SELECT uid, visit.timestamp AS ts_ms, visit.url AS url, {_url_parts("url")},
        CASE WHEN lower(scheme) IN ('http', 'https', 'ftp', 'file') AND port_is_valid
             THEN site ELSE url END AS mart_domain,
        CASE WHEN scheme <> '' AND port_is_valid AND NOT has_bad_escape AND NOT contains(url, ' ')
                  AND regexp_full_match(host, '[A-Za-z0-9.-]+|\[[0-9A-Fa-f:.]+\]')
             THEN regexp_replace(lower(host), 'www.', '', 'g') END AS feature_domain
    FROM (SELECT uid, unnest(visits) AS visit FROM web_logs)
)"""

SITE_CATEGORIES = """
site_categories AS (SELECT DISTINCT domain, category FROM domain_cats WHERE category NOT NULL)"""

CLIENTS = """
clients AS (
    SELECT uid, gender,
        CASE WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
             WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age >= 55 THEN '>=55'
        END AS age_cat
    FROM client_profiles
)"""

PURCHASES = f"""
buys AS (
    SELECT row_number() OVER () AS buy_id, uid, ts_ms, coalesce(item_price, 0) AS price,
        {slug("category")} AS shop_category, {slug("item_id")} AS item
    FROM shop_visits WHERE event_type = 'buy'
)"""

FIELDS = ", ".join(f'"{field}"' for field in EVENT_FIELDS)
_EXTRACTED_FIELDS = ", ".join(
    f"payload ->> '$.{field}' AS \"{field}\"" for field in EVENT_FIELDS
)

TOPIC_EVENTS = f"""
topic_events AS (
    SELECT msg_partition, msg_offset, value, epoch_us(broker_ts) // 1000 AS broker_ms,
        try(decode(value)) AS body,
        CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{{') THEN body END AS payload,
        {_EXTRACTED_FIELDS},
        {to_finite_double("item_price")} AS price,
        floor({to_finite_double('"timestamp"')})::BIGINT AS event_ms,
        floor(event_ms / 3600000)::BIGINT * 3600 AS start_ts,
        strftime(epoch_ms(event_ms), '%Y%m%d') AS event_day,
        {slug("item_id")} AS item
    FROM shop_topic
),
timed_events AS (SELECT * FROM topic_events WHERE event_ms NOT NULL),
landed_events AS (SELECT * FROM topic_events WHERE event_type IN ('buy', 'view')),
item_events AS (
    SELECT *, event_type || '_' || item AS column_name
    FROM landed_events WHERE uid NOT NULL AND item NOT NULL
)"""
