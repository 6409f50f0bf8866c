"""Scratch tables in the cluster's shared checkpoint directory.

Intermediate results used by several steps are materialized there once. Unlike caching, this
survives executor loss and truncates the lineage of iterative jobs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[Folder]] = ContextVar("scope_folders")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so iterative estimators can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory that is deleted on application exit."""
    folder = Folder(spark, checkpoint_root(spark)).child(
        f"footfall-{label}-{uuid.uuid4().hex}"
    )
    folder.create_until_exit()
    _scope_folders.get([]).append(folder)
    return folder.path


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new workspace, for writers that fail if the path exists."""
    return f"{create_workspace(spark, label)}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, instead of on application exit.

    Intended for code that runs repeatedly, such as a micro-batch, and whose DataFrames are not
    used after the block. Can also be used as a decorator.
    """
    created_folders: list[Folder] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads it back."""
    return _write_and_read_back(rows, create_workspace(rows.sparkSession, label))


class IterationState:
    """The checkpointed state of an iterative job.

    Each save deletes the previous iteration's table, so storage use stays constant.
    """

    def __init__(self, label: str):
        self._label = label
        self._own_folder: Folder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next iteration's state and return a DataFrame that reads it back."""
        spark = rows.sparkSession
        folder = Folder(spark, create_workspace(spark, self._label))
        saved_df = _write_and_read_back(rows, folder.path)
        if self._own_folder:
            self._own_folder.remove()
        self._own_folder = folder
        return saved_df


def _write_and_read_back(rows: DataFrame, empty_dir: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
