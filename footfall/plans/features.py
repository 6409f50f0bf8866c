"""Reports for the per-user feature table and its feature groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_ms
from footfall.jobs.chain import run_cycle
from footfall.jobs.features import (
    save_vocabulary,
    vectorise_with_saved_vocabulary,
    build_web_features,
)
from footfall.jobs.matrix import FULL, UPDATE
from footfall.operators import features
from footfall.operators.events import filter_item_events, filter_timestamped_events
from footfall.operators.history import build_point_in_time_features
from footfall.operators.matrix import with_item_counts
from footfall.plans import inputs, sql
from footfall.scratch import materialize, create_scratch_path
from footfall.sources.topics import offset_spans

_CUT = sql.epoch_ms(inputs.DEFAULT_CUT)

_COUNT_WHERE = "count(*) FILTER ({}(epoch_ms(ts_ms)) = {}) AS {}"
_TIME_COUNTS = ", ".join(
    [_COUNT_WHERE.format("hour", *hour) for hour in enumerate(features.HOUR_COLUMNS)]
    + [
        _COUNT_WHERE.format("isodow", *day)
        for day in enumerate(features.DAY_COLUMNS, 1)
    ]
)

_TIME_FEATURES = f"""
time_features AS (
    SELECT uid, {_TIME_COUNTS},
        count(*) FILTER (hour(epoch_ms(ts_ms)) BETWEEN 9 AND 17) / count(*)
            AS web_fraction_work_hours,
        count(*) FILTER (hour(epoch_ms(ts_ms)) >= 18) / count(*) AS web_fraction_evening_hours
    FROM web_visits WHERE uid NOT NULL GROUP BY uid
)"""


def _domain_vectors_sql(
    vocabulary_filter: str = "true", vector_filter: str = "true"
) -> str:
    return f"""{sql.WEB_VISITS},
vocabulary AS (
    SELECT feature_domain AS domain, count(*) AS visits FROM web_visits
    WHERE domain NOT NULL AND {vocabulary_filter} GROUP BY domain ORDER BY visits DESC, domain LIMIT 1000
),
vectors AS (
    SELECT uid,
        list_transform(domains, lambda d: coalesce(counts[d], 0)::INT) AS domain_features,
        (visits - coalesce(list_sum(domain_features), 0))::BIGINT AS other_visits
    FROM (
        SELECT uid, histogram(feature_domain) AS counts, count(*) AS visits,
            (SELECT coalesce(list(domain ORDER BY domain), []) FROM vocabulary) AS domains
        FROM web_visits WHERE uid NOT NULL AND {vector_filter} GROUP BY uid
    )
)"""


def user_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each web user's visits by hour and weekday, plus work-hour and evening fractions."""
    return features.time_features(inputs.load_web_visits(spark, data_dir))


USER_TIME_FEATURES_SQL = (
    f"WITH {sql.WEB_VISITS}, {_TIME_FEATURES} SELECT * FROM time_features"
)


def domain_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most visited domains and their indices in the domain vectors."""
    return features.build_vocabulary(inputs.load_feature_visits(spark, data_dir))


DOMAIN_VOCABULARY_SQL = f"""
WITH {_domain_vectors_sql()}
SELECT (row_number() OVER (ORDER BY domain) - 1)::INT AS position, * FROM vocabulary"""


def user_domain_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each web user's vector of visit counts over the 1000 most visited domains."""
    visits = materialize(
        inputs.load_feature_visits(spark, data_dir).drop("ts_ms"), "visits"
    )
    vocabulary = materialize(features.build_vocabulary(visits), "vocabulary")
    return features.domain_vectors(visits, vocabulary).drop("other_visits")


USER_DOMAIN_VECTORS_SQL = (
    f"WITH {_domain_vectors_sql()} SELECT uid, domain_features FROM vectors"
)


def domain_vectors_saved_vocabulary(
    spark: SparkSession, data_dir: str, cut: str = inputs.DEFAULT_CUT
) -> DataFrame:
    """Vectorise visits at or after `cut` using a saved vocabulary fitted on earlier visits."""
    visits = inputs.load_feature_visits(spark, data_dir)
    is_before_cutoff = F.col("ts_ms") < utc_ms(cut)
    vocabulary_path = create_scratch_path(spark, "vocabulary")
    save_vocabulary(visits.filter(is_before_cutoff), vocabulary_path)
    return vectorise_with_saved_vocabulary(
        visits.filter(~is_before_cutoff), vocabulary_path
    )


DOMAIN_VECTORS_SAVED_VOCABULARY_SQL = f"""
WITH {_domain_vectors_sql(f"ts_ms < {_CUT}", f"ts_ms >= {_CUT}")} SELECT * FROM vectors"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature job's output with its matrix columns packed into an item_counts array."""
    paths = inputs.prepare_pipeline_paths(spark, data_dir)
    run_cycle(spark, inputs.topic(data_dir), paths, FULL)
    table = with_item_counts(spark.read.parquet(paths.features))
    return table.select("uid", "item_counts", *features.TIME_COLUMNS, "domain_features")


USER_FEATURES_SQL = f"""
WITH {_domain_vectors_sql()}, {_TIME_FEATURES}, {sql.TOPIC_EVENTS},
matrix AS (
    SELECT uid, list({{'name': column_name, 'n': n}} ORDER BY column_name) AS item_counts
    FROM (SELECT uid, column_name, count(*) AS n FROM item_events GROUP BY ALL) GROUP BY uid
)
SELECT * EXCLUDE (other_visits) FROM matrix JOIN time_features USING (uid) JOIN vectors USING (uid)
"""


def topic_to_features(
    spark: SparkSession, data_dir: str, cut: str = inputs.DEFAULT_CUT
) -> DataFrame:
    """Return per-user feature totals after a full load up to `cut` and an incremental update."""
    paths = inputs.prepare_pipeline_paths(spark, data_dir)
    initial_source, update_source = inputs.split_archived_topic(data_dir, cut)
    web_features = build_web_features(spark, paths.web_logs)
    run_cycle(spark, initial_source, paths, FULL, web=web_features)
    initial_totals = materialize(
        _compute_feature_totals(spark.read.parquet(paths.features), 1), "first-cycle"
    )
    # Resume from saved offsets, unless broker timestamps are out of offset order at the cutoff.
    consumed, pending = (
        offset_spans(source.read(spark)) for source in (initial_source, update_source)
    )
    can_resume = all(
        consumed[partition].last_offset < pending[partition].first_offset
        for partition in consumed.keys() & pending
    )
    run_cycle(
        spark,
        inputs.topic(data_dir) if can_resume else update_source,
        paths,
        UPDATE,
        resume=can_resume,
        web=web_features,
    )
    return initial_totals.unionByName(
        _compute_feature_totals(spark.read.parquet(paths.features), 2)
    )


def _compute_feature_totals(table: DataFrame, cycle: int) -> DataFrame:
    def sum_array(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n)

    def sum_item_counts(prefix: str) -> Column:
        return sum_array(
            F.filter("item_counts", lambda entry: entry["name"].startswith(prefix))["n"]
        )

    return with_item_counts(table).select(
        F.lit(cycle).alias("cycle"),
        "uid",
        sum_item_counts("buy_").alias("buys"),
        sum_item_counts("view_").alias("views"),
        features.timed_visits().alias("timed_visits"),
        sum_array(F.col("domain_features")).alias("vocabulary_visits"),
    )


TOPIC_TO_FEATURES_SQL = f"""
WITH {_domain_vectors_sql()}, {sql.TOPIC_EVENTS},
shopping AS (
    SELECT cycle, uid, count(*) FILTER (event_type = 'buy') AS buys,
        count(*) FILTER (event_type = 'view') AS views
    FROM (SELECT *, unnest([1, 2]) AS cycle FROM item_events)
    WHERE cycle = 2 OR broker_ms < {_CUT} GROUP BY ALL
),
browsing AS (
    SELECT uid, count(ts_ms) AS timed_visits, count(domain) AS vocabulary_visits
    FROM web_visits LEFT JOIN vocabulary ON feature_domain = domain GROUP BY uid
)
SELECT * FROM shopping JOIN browsing USING (uid)"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view and purchase with the user's features as of just before the event."""
    events = filter_item_events(
        filter_timestamped_events(inputs.load_topic_events(spark, data_dir))
    )
    return build_point_in_time_features(events, inputs.load_web_visits(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WEB_VISITS},
shop AS (
    SELECT e.msg_partition, e.msg_offset, e.uid, e.event_type, e.event_ms, e.item,
        count(*) FILTER (past.event_type = 'view') AS views,
        count(*) FILTER (past.event_type = 'buy') AS buys,
        count(*) FILTER (past.event_type = 'view' AND past.item = e.item) AS item_views,
        count(*) FILTER (past.event_type = 'buy' AND past.item = e.item) AS item_buys
    FROM item_events e LEFT JOIN item_events past ON past.uid = e.uid AND past.event_ms < e.event_ms
    WHERE e.event_ms NOT NULL GROUP BY ALL
)
SELECT shop.*, count(ts_ms) AS web_visits,
    count(*) FILTER (event_ms - ts_ms <= 604800000) AS web_visits_7d,
    avg((hour(epoch_ms(ts_ms)) BETWEEN 9 AND 17)::INT) AS web_fraction_work_hours,
    avg((hour(epoch_ms(ts_ms)) >= 18)::INT) AS web_fraction_evening_hours
FROM shop LEFT JOIN web_visits v ON v.uid = shop.uid AND ts_ms < event_ms GROUP BY ALL"""
