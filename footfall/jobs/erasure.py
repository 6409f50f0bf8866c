"""User data erasure for the stored events and per-user tables.

Retained rows are written to a staging directory before overwriting the original data, so an
interrupted erasure causes no data loss. Rerun it before any other job writes to the stores: the
rerun first restores the staged data, then reuses the same staging directory.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import quote_name
from footfall.jobs.landing import UNDATED
from footfall.jobs.mart import case_sensitive_columns
from footfall.operators.joins import fits_broadcast, lookup_join
from footfall.scratch import materialize, scratch_scope
from footfall.sources.files import SUCCESS_OPTION, replace_parquet
from footfall.sources.folders import SUCCESS_MARKER, Folder
from footfall.sources.lake import NULL_PARTITION_FOLDER, EventLake
from footfall.sources.schemas import LANDED_EVENT_TYPES
from footfall.sources.snapshots import SnapshotStore

WHOLE_TABLE = "all"

_STAGING_SUFFIX = ".erasing"
_LINES = "value string, p_date string"
_REPORT = pa.schema(
    dict.fromkeys(("store", "folder"), pa.string())
    | dict.fromkeys(("rows_before", "rows_after", "users_erased"), pa.int64())
)

# The (store, folder) key of a row in the erasure report.
_StoreLocation = tuple[str, str]


@dataclass(frozen=True)
class UserStores:
    """Paths of the event lake, the matrix snapshots, the feature table and the Parquet mart.

    A store that is None, or that has never been written, is skipped.
    """

    events: str | None = None
    matrix: str | None = None
    features: str | None = None
    mart: str | None = None


@scratch_scope()
def erase_users(spark: SparkSession, users: DataFrame, stores: UserStores) -> DataFrame:
    """Delete all rows for the uids in `users`, leaving other rows and directories unchanged.

    Returns store, folder, rows_before, rows_after and users_erased for each folder that had rows.
    The folder column holds an event partition date, a snapshot date, or 'all'.
    """
    users = materialize(users.select("uid").distinct(), "erased-users")
    flagged_users = users.withColumn("listed", F.lit(True))
    can_broadcast = fits_broadcast(flagged_users)
    datasets, tables = _dataset_paths(spark, stores), _table_paths(spark, stores)
    with case_sensitive_columns(spark):
        datasets = {
            event_type: path
            for event_type, path in datasets.items()
            if _recover_events(spark, path)
        }
        tables = {
            location: path
            for location, path in tables.items()
            if _recover_table(spark, path)
        }
        lines = _read_datasets(spark, datasets)
        before = _count_rows_and_users(
            _read_stored_uids(spark, lines, tables), flagged_users, can_broadcast
        )
        affected_locations = [
            location for location, (_, users_erased) in before.items() if users_erased
        ]
        for event_type, path in datasets.items():
            days = [
                folder for store, folder in affected_locations if store == event_type
            ]
            _erase_events(lines[event_type], users, path, days, can_broadcast)
        for location, path in tables.items():
            _erase_table(spark, users, path, location in affected_locations)
        report = _build_report(
            before, _read_stored_uids(spark, _read_datasets(spark, datasets), tables)
        )
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT))


def _dataset_paths(spark: SparkSession, stores: UserStores) -> dict[str, str]:
    if not stores.events:
        return {}
    lake = EventLake(stores.events)
    if lake.is_streamed(spark):
        raise ValueError(
            "A stream's log lists this lake's files, so none can be replaced."
        )
    return {
        event_type: lake.dataset_path(event_type) for event_type in LANDED_EVENT_TYPES
    }


def _table_paths(spark: SparkSession, stores: UserStores) -> dict[_StoreLocation, str]:
    paths = {
        ("features", WHOLE_TABLE): stores.features,
        ("mart", WHOLE_TABLE): stores.mart,
    }
    if stores.matrix:
        SnapshotStore(stores.matrix).recover(spark)
        folders = Folder(spark, stores.matrix).subfolders()
        names = {folder.name.removesuffix(_STAGING_SUFFIX) for folder in folders}
        snapshots = filter(SnapshotStore.is_snapshot_name, sorted(names))
        paths |= {("matrix", name): f"{stores.matrix}/{name}" for name in snapshots}
    return {location: path for location, path in paths.items() if path}


def _recover_events(spark: SparkSession, path: str) -> bool:
    """Restore data staged by an interrupted erasure and return whether the dataset exists."""
    dataset, staging = _get_target_and_staging(spark, path)
    if dataset.exists() and staging.is_complete():
        _restore_staged_partitions(spark, staging, dataset)
    return dataset.exists()


def _erase_events(
    lines: DataFrame, users: DataFrame, path: str, days: list[str], can_broadcast: bool
) -> None:
    """Rewrite the date partitions containing users to erase, copying retained lines verbatim."""
    spark = lines.sparkSession
    dataset, staging = _get_target_and_staging(spark, path)
    if days or staging.exists():
        retained = lookup_join(
            lines.filter(_partition_date().isin(days)),
            users,
            "uid",
            "left_anti",
            stored=True,
        )
        # A broadcast join keeps rows clustered by date as stored; a shuffle join needs a rebalance.
        _write_lines(
            retained if can_broadcast else retained.hint("rebalance", "p_date"),
            staging,
            "static",
        )
        for day in days:
            staging.child(
                f"p_date={NULL_PARTITION_FOLDER if day == UNDATED else day}"
            ).create()
        _restore_staged_partitions(spark, staging, dataset)
        _discard_staging(staging)


def _restore_staged_partitions(
    spark: SparkSession, staging: Folder, dataset: Folder
) -> None:
    """Overwrite partitions from staging. Dynamic overwrite skips empty ones, so clear those directly."""
    staged_lines = _read_lines(spark, staging)
    _write_lines(staged_lines, dataset, "dynamic")
    for partition in filter(Folder.is_empty, staging.subfolders()):
        staged_lines.select("value").limit(0).write.mode("overwrite").text(
            dataset.child(partition.name).path
        )


def _read_datasets(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {
        event_type: _read_lines(spark, Folder(spark, path))
        for event_type, path in paths.items()
    }


def _read_lines(spark: SparkSession, dataset: Folder) -> DataFrame:
    lines = spark.read.schema(_LINES).text(dataset.path)
    # With no input files, the reader cannot discover p_date as a partition column.
    lines = lines if lines.inputFiles() else spark.createDataFrame([], _LINES)
    return lines.withColumn("uid", F.from_json("value", "uid string")["uid"])


def _write_lines(lines: DataFrame, dataset: Folder, overwrite_mode: str) -> None:
    options = {SUCCESS_OPTION: "true", "partitionOverwriteMode": overwrite_mode}
    writer = lines.drop("uid").write.options(**options).partitionBy("p_date")
    writer.mode("overwrite").text(dataset.path)


def _partition_date() -> Column:
    return F.coalesce("p_date", F.lit(UNDATED))


def _recover_table(spark: SparkSession, path: str) -> bool:
    """Restore data staged by an interrupted erasure and return whether a complete table exists."""
    table, staging = _get_target_and_staging(spark, path)
    if staging.is_complete():
        if not table.is_complete() or table.completed_at() <= staging.completed_at():
            replace_parquet(spark.read.parquet(staging.path), table.path)
    return table.is_complete()


def _erase_table(
    spark: SparkSession, users: DataFrame, path: str, is_touched: bool
) -> None:
    table, staging = _get_target_and_staging(spark, path)
    if is_touched or staging.exists():
        df = spark.read.parquet(table.path)
        retained = lookup_join(df, users, "uid", "left_anti", stored=True)
        replace_parquet(retained.select(*map(quote_name, df.columns)), staging.path)
        replace_parquet(spark.read.parquet(staging.path), table.path)
        _discard_staging(staging)


def _discard_staging(staging: Folder) -> None:
    """Delete the staging directory, success marker first so a partial delete never looks complete."""
    staging.child(SUCCESS_MARKER).remove()
    staging.remove()


def _get_target_and_staging(spark: SparkSession, path: str) -> tuple[Folder, Folder]:
    target = Folder(spark, path)
    return target, Folder(spark, target.path + _STAGING_SUFFIX)


def _read_stored_uids(
    spark: SparkSession, lines: dict[str, DataFrame], tables: dict[_StoreLocation, str]
) -> DataFrame:
    """Union (store, folder, uid) for every stored row, so that one query can count all stores."""
    uid_dfs = [
        df.select(F.lit(event_type), _partition_date(), "uid")
        for event_type, df in lines.items()
    ]
    uid_dfs += [
        spark.read.schema("uid string")
        .parquet(path)
        .select(F.lit(store), F.lit(folder), "uid")
        for (store, folder), path in tables.items()
    ]
    if not uid_dfs:
        return spark.createDataFrame([], "store string, folder string, uid string")
    return reduce(DataFrame.union, uid_dfs).toDF("store", "folder", "uid")


def _count_rows_and_users(
    uids: DataFrame, flagged_users: DataFrame, can_broadcast: bool
) -> dict[_StoreLocation, tuple[int, int]]:
    """Count total rows and distinct users to erase per (store, folder).

    If the user list can be broadcast, join before aggregating so that only its uids are shuffled.
    """
    if can_broadcast:
        counts = uids.withColumn("count", F.lit(1))
    else:
        counts = uids.groupBy("store", "folder", "uid").count()
    totals = (
        lookup_join(counts, flagged_users, "uid", "left")
        .groupBy("store", "folder")
        .agg(F.sum("count"), F.count_distinct(F.when(F.col("listed"), F.col("uid"))))
    )
    return {
        (store, folder): (row_count, user_count)
        for store, folder, row_count, user_count in totals.collect()
    }


def _build_report(
    before: dict[_StoreLocation, tuple[int, int]], uids: DataFrame
) -> list[dict]:
    counts = uids.groupBy("store", "folder").count().collect()
    after = {(store, folder): row_count for store, folder, row_count in counts}
    return [
        dict(
            zip(
                _REPORT.names,
                (*location, rows_before, after.get(location, 0), users_erased),
            )
        )
        for location, (rows_before, users_erased) in sorted(before.items())
    ]
