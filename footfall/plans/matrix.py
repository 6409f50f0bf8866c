"""Query plans for full builds and incremental updates of user-item matrix snapshots."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.landing import land_events
from footfall.jobs.matrix import FULL, UPDATE, save_matrix
from footfall.operators.joins import shuffle_join
from footfall.operators.matrix import unpivot_matrix
from footfall.plans import inputs, sql
from footfall.scratch import materialize, create_workspace
from footfall.sources.snapshots import SnapshotStore
from footfall.sources.topics import Topic


def snapshot_cells_sql(*cuts: str) -> str:
    """Build CTEs for each batch's snapshot cells, assuming non-decreasing snapshot dates."""
    batch_expr = " + ".join(
        ["1", *[f"(broker_ms >= {sql.epoch_ms(cut)})::INT" for cut in cuts]]
    )
    return f"""{sql.TOPIC_EVENTS},
snapshots AS (
    SELECT {batch_expr} AS delivery,
        coalesce(max(event_day) FILTER (event_type = 'view'), max(event_day)) AS snapshot
    FROM landed_events GROUP BY delivery HAVING snapshot NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY snapshot)
),
cells AS (
    SELECT delivery, snapshot, uid, column_name,
        count(*) FILTER ({batch_expr} < delivery) AS n_before, count(*) AS n
    FROM item_events JOIN snapshots ON {batch_expr} <= delivery GROUP BY ALL
)"""


def land_batch(spark: SparkSession, records: Topic) -> str:
    """Land a batch of records in a new lake directory and return its path."""
    lake_path = create_workspace(spark, "lake")
    land_events(spark, records, lake_path)
    return lake_path


def read_snapshot_cells(
    spark: SparkSession, path: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """Return non-zero cells as (snapshot, uid, column_name, n) rows.

    Reads the snapshots for `dates`, or all complete snapshots if `dates` is None.
    """
    store = SnapshotStore(path)
    snapshot_dfs = [
        unpivot_matrix(store.read(spark, date).rows).select(
            F.lit(date).alias("snapshot"), "*"
        )
        for date in (store.dates(spark) if dates is None else dates)
    ]
    if not snapshot_dfs:
        return spark.createDataFrame(
            [], "snapshot string, uid string, column_name string, n long"
        )
    return reduce(DataFrame.unionByName, snapshot_dfs)


def user_item_matrix_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot from the full landed topic and return its non-zero cells."""
    matrix_path = create_workspace(spark, "matrix")
    save_matrix(spark, FULL, land_batch(spark, inputs.topic(data_dir)), matrix_path)
    return read_snapshot_cells(spark, matrix_path)


USER_ITEM_MATRIX_FULL_SQL = f"""
WITH {snapshot_cells_sql()} SELECT snapshot, uid, column_name, n FROM cells"""


def user_item_matrix_update(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2024-02-19", inputs.DEFAULT_CUT),
) -> DataFrame:
    """Load the topic in batches split at `cuts` and return the non-zero cells of all snapshots."""
    matrix_path = create_workspace(spark, "matrix")
    initial_batch, *update_batches = inputs.split_archived_topic(data_dir, *cuts)
    save_matrix(spark, FULL, land_batch(spark, initial_batch), matrix_path)
    for batch in update_batches:
        save_matrix(spark, UPDATE, land_batch(spark, batch), matrix_path)
    return read_snapshot_cells(spark, matrix_path)


USER_ITEM_MATRIX_UPDATE_SQL = f"""
WITH {snapshot_cells_sql("2024-02-19", inputs.DEFAULT_CUT)}
SELECT snapshot, uid, column_name, n FROM cells"""


def user_item_matrix_same_day(
    spark: SparkSession, data_dir: str, cut: str = "2024-03-10 12:00"
) -> DataFrame:
    """Compare cells before and after an intraday update that overwrites its source snapshot."""
    matrix_path = create_workspace(spark, "matrix")
    join_keys = ["uid", "column_name"]
    initial_batch, update_batch = inputs.split_archived_topic(data_dir, cut)
    save_matrix(spark, FULL, land_batch(spark, initial_batch), matrix_path)
    before_df = read_snapshot_cells(spark, matrix_path).select(
        *join_keys, F.col("n").alias("n_before")
    )
    before_df = materialize(before_df, "cells-before")
    snapshot_date = save_matrix(
        spark, UPDATE, land_batch(spark, update_batch), matrix_path
    )
    after_df = read_snapshot_cells(
        spark, matrix_path, [snapshot_date] if snapshot_date else []
    )
    joined_df = shuffle_join(after_df, before_df, join_keys, "left")
    return joined_df.select(
        "snapshot", *join_keys, F.zeroifnull("n_before").alias("n_before"), "n"
    )


USER_ITEM_MATRIX_SAME_DAY_SQL = f"""
WITH {snapshot_cells_sql("2024-03-10 12:00:00")}
SELECT snapshot, uid, column_name, n_before, n FROM cells WHERE delivery = 2"""
