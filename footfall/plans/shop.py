"""Reports on the shop's sales, customers and items."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import baskets, shop
from footfall.operators.events import filter_item_events
from footfall.operators.history import build_price_history
from footfall.plans import inputs, sql
from footfall.sources.tables import read_table

_USER_ITEMS = f"""{sql.TOPIC_EVENTS},
user_items AS (
    SELECT event_type, uid, item, count(*) OVER (PARTITION BY event_type, item) AS users
    FROM item_events GROUP BY event_type, uid, item
),
item_pairs AS (
    SELECT event_type, a.item AS item_a, b.item AS item_b, count(*) AS shared_users,
        shared_users / sqrt(any_value(a.users * b.users)) AS cosine
    FROM user_items a JOIN user_items b USING (event_type, uid) GROUP BY event_type, item_a, item_b
)"""


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shop metrics per day and category, including cumulative revenue."""
    return shop.compute_daily_revenue(read_table(spark, data_dir, "shop_visits"))


DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT {sql.day("ts_ms")} AS event_day, coalesce({sql.slug("category")}, '(none)') AS shop_category,
    count(*) FILTER (event_type = 'view') AS views, count(*) - views AS purchases,
    count(DISTINCT uid) FILTER (event_type = 'buy') AS buyers,
    coalesce(sum(item_price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue,
    revenue / nullif(purchases, 0) AS aov,
    (sum(revenue) OVER (PARTITION BY shop_category ORDER BY event_day))::BIGINT AS revenue_to_date
FROM shop_visits WHERE ts_ms NOT NULL AND event_type IN ('buy', 'view')
GROUP BY event_day, shop_category"""


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each funnel stage: first view, purchase and repeat purchase."""
    return shop.compute_conversion_funnel(read_table(spark, data_dir, "shop_visits"))


ITEM_CONVERSION_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT *, {sql.slug("item_id")} AS item,
        min(ts_ms) FILTER (event_type = 'view') OVER (PARTITION BY uid, item) AS viewed_ms
    FROM shop_visits
    WHERE uid NOT NULL AND item_id NOT NULL AND ts_ms NOT NULL AND event_type IN ('buy', 'view')
),
bought AS (
    SELECT *, min(ts_ms) FILTER (event_type = 'buy' AND ts_ms >= viewed_ms)
        OVER (PARTITION BY uid, item) AS bought_ms
    FROM viewed
)
SELECT item, count(DISTINCT uid) FILTER (viewed_ms NOT NULL) AS viewers,
    count(DISTINCT uid) FILTER (bought_ms NOT NULL) AS converted,
    count(DISTINCT uid) FILTER (event_type = 'buy' AND {sql.day("ts_ms")} > {sql.day("bought_ms")})
        AS returned,
    converted / nullif(viewers, 0) AS conversion
FROM bought GROUP BY item"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for each weekly cohort of new shop users."""
    return shop.compute_cohort_retention(read_table(spark, data_dir, "shop_visits"))


WEEKLY_RETENTION_SQL = f"""
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT uid) AS users,
    count(DISTINCT uid) FILTER (event_type = 'buy') AS buyers,
    users / first(users) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS retention
FROM (
    SELECT *, {sql.week("ts_ms")} AS week, min(week) OVER (PARTITION BY uid) AS cohort_week
    FROM shop_visits WHERE uid NOT NULL AND ts_ms NOT NULL
)
GROUP BY cohort_week, weeks_since"""


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return shop.compute_rfm_scores(read_table(spark, data_dir, "shop_visits"))


BUYER_RFM_SQL = f"""
WITH {sql.PURCHASES}
SELECT uid, max(ts_ms) AS last_buy_ms, count(*) AS purchases, sum(price)::BIGINT AS spent,
    (1 + 5 * (rank() OVER (ORDER BY last_buy_ms) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buys WHERE uid NOT NULL AND ts_ms NOT NULL GROUP BY uid"""


def hourly_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly revenue with the same hour over the previous 14 days and flag outliers."""
    return shop.detect_revenue_anomalies(read_table(spark, data_dir, "shop_visits"))


HOURLY_REVENUE_ANOMALIES_SQL = f"""
WITH {sql.PURCHASES},
days AS (SELECT DISTINCT floor(ts_ms / 86400000)::BIGINT AS d FROM shop_visits WHERE d NOT NULL),
hours AS (
    SELECT h, coalesce(sum(price), 0)::BIGINT AS revenue
    FROM (SELECT d * 24 + unnest(range(24)) AS h FROM days)
    LEFT JOIN buys ON floor(ts_ms / 3600000) = h GROUP BY h
)
SELECT this.h * 3600 AS start_ts, this.revenue,
    CASE WHEN count(past.h) >= 7 THEN avg(past.revenue) END AS usual,
    CASE WHEN count(past.h) >= 7 THEN stddev_samp(past.revenue) END AS spread,
    coalesce(abs(this.revenue - usual) > 3 * spread, false) AS unusual
FROM hours this LEFT JOIN hours past
    ON (this.h - past.h) % 24 = 0 AND this.h - past.h BETWEEN 24 AND 14 * 24
GROUP BY this.h, this.revenue"""


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-item cosine similarity from shared users, separately for views and purchases."""
    return baskets.compute_item_cosine_similarity(
        filter_item_events(inputs.load_topic_events(spark, data_dir))
    )


ITEM_SIMILARITY_SQL = (
    f"WITH {_USER_ITEMS} SELECT * FROM item_pairs WHERE item_a < item_b"
)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten items per buyer based on co-purchase counts."""
    return baskets.recommend_also_bought(
        baskets.get_purchased_items(inputs.load_topic_events(spark, data_dir))
    )


ITEM_RECOMMENDATIONS_SQL = f"""
WITH {_USER_ITEMS},
scores AS (
    SELECT event_type, uid, item_b AS item, sum(shared_users)::BIGINT AS score
    FROM user_items JOIN item_pairs USING (event_type)
    WHERE event_type = 'buy' AND user_items.item = item_a GROUP BY event_type, uid, item_b
)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY score DESC, item))::INT AS place,
    item, score
FROM scores ANTI JOIN user_items USING (event_type, uid, item) QUALIFY place <= 10"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three purchased items as bundle candidates."""
    return baskets.find_frequent_itemsets(
        baskets.get_purchased_items(read_table(spark, data_dir, "shop_visits"))
    )


FREQUENT_ITEM_SETS_SQL = f"""
WITH {sql.PURCHASES},
owned AS (SELECT DISTINCT uid, item FROM buys WHERE uid NOT NULL AND item NOT NULL),
subsets AS (
    SELECT [item] AS item_set FROM owned
    UNION ALL SELECT [a.item, b.item] FROM owned a JOIN owned b USING (uid) WHERE a.item < b.item
    UNION ALL SELECT [a.item, b.item, c.item]
    FROM owned a JOIN owned b USING (uid) JOIN owned c USING (uid)
    WHERE a.item < b.item AND b.item < c.item
)
SELECT * FROM (
    SELECT item_set, count(*) AS baskets,
        count(*) / (SELECT count(DISTINCT uid) FROM owned) AS support
    FROM subsets GROUP BY item_set
)
WHERE baskets >= 2 AND support >= 0.002"""


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's SCD Type 2 price history, with views and purchases per validity period."""
    return build_price_history(read_table(spark, data_dir, "shop_visits"))


ITEM_PRICE_HISTORY_SQL = f"""
WITH events AS (
    SELECT *, {sql.slug("item_id")} AS item, {sql.day("ts_ms")} AS day FROM shop_visits
    WHERE item_id NOT NULL AND ts_ms NOT NULL
),
days AS (
    SELECT item, day, item_price AS price FROM events WHERE price > 0 GROUP BY item, day, price
    QUALIFY row_number() OVER (PARTITION BY item, day ORDER BY count(*) DESC, price) = 1
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY item ORDER BY day) AS previous_price FROM days
    QUALIFY price IS DISTINCT FROM previous_price
),
periods AS (
    SELECT item, day AS valid_from, lead(day) OVER (PARTITION BY item ORDER BY day) AS valid_to,
        price, previous_price
    FROM changes
)
SELECT p.*, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'buy') AS purchases
FROM periods p JOIN events e ON e.item = p.item
WHERE day >= valid_from AND coalesce(day < valid_to, true) GROUP BY ALL"""
