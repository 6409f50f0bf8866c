"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def child(self, name: str) -> Folder:
        """Return the subdirectory `name`, whether or not it exists."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def subfolders(self) -> list[Folder]:
        """Return the subdirectories sorted by name, or an empty list if the path doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        names = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [self.child(name) for name in names]

    def is_empty(self) -> bool:
        """Return whether the directory is empty or missing."""
        return not self.exists() or not len(
            self._file_system.listStatus(self._location)
        )

    def is_complete(self) -> bool:
        """Return whether the directory has the _SUCCESS marker of a completed Spark write."""
        return self.child(SUCCESS_MARKER).exists()

    def completed_at(self) -> int:
        """Return the _SUCCESS marker's modification time in epoch milliseconds. It must exist."""
        marker_path = self.child(SUCCESS_MARKER)._location
        return self._file_system.getFileStatus(marker_path).getModificationTime()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._location)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._location)

    def rename(self, target: Folder) -> None:
        """Rename the directory to `target`, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"Cannot rename {self.path} to {target.path}.")

    def take_place_of(self, target: Folder) -> None:
        """Rename the directory to `target`, failing unless `target` is empty or missing."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        sc = self._spark.sparkContext
        rename_options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_conf = sc._jsc.hadoopConfiguration()
        file_context = hadoop_fs.FileContext.getFileContext(
            self._file_system.getUri(), hadoop_conf
        )
        file_context.rename(self._location, target._location, rename_options)

    def remove(self) -> None:
        """Recursively delete a working directory that the caller created earlier in this run."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    @cached_property
    def _location(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )
