"""Query plans for erasing user data from all stores written by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.chain import run_cycle
from footfall.jobs.erasure import WHOLE_TABLE, UserStores, erase_users
from footfall.jobs.mart import load_client_mart
from footfall.jobs.matrix import FULL
from footfall.plans import inputs, sql
from footfall.scratch import create_scratch_path
from footfall.sources.stores import ParquetTable
from footfall.sources.tables import read_table

ADULT_AGE = 18


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, matrix, features and mart, erase minors and return the erasure report."""
    paths = inputs.prepare_pipeline_paths(spark, data_dir)
    mart = ParquetTable(create_scratch_path(spark, "mart"))
    run_cycle(spark, inputs.topic(data_dir), paths, FULL)
    load_client_mart(spark, inputs.build_mart_sources(data_dir, paths.web_logs), mart)

    minors = read_table(spark, data_dir, "client_profiles").filter(
        F.col("age") < ADULT_AGE
    )
    stores = UserStores(paths.events, paths.matrix, paths.features, mart.path)
    partition_label = F.when(F.col("store") == "matrix", WHOLE_TABLE).otherwise(
        F.col("folder")
    )
    return erase_users(spark, minors, stores).withColumn("folder", partition_label)


USER_ERASURE_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WEB_VISITS},
stored AS (
    SELECT event_type AS store, coalesce(event_day, 'none') AS folder, uid FROM landed_events
    UNION ALL (SELECT DISTINCT 'matrix', 'all', uid FROM item_events)
    UNION ALL (
        SELECT DISTINCT 'features', 'all', uid FROM item_events SEMI JOIN web_visits USING (uid)
    )
    UNION ALL SELECT 'mart', 'all', uid FROM client_profiles
)
SELECT store, folder, count(*) AS rows_before, rows_before - count(minors.uid) AS rows_after,
    count(DISTINCT minors.uid) AS users_erased
FROM stored LEFT JOIN (FROM client_profiles WHERE age < 18) minors ON stored.uid = minors.uid
GROUP BY store, folder"""
