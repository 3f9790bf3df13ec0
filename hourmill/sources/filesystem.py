"""File utilities for any filesystem supported by the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def partition_folder(spark: SparkSession, column: str, value: str | None) -> str:
    """Return the escaped directory name that Spark uses for a partition value."""
    utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return utils.getPartitionPathString(column, value)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, keyed by qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return {status.getPath().toString(): status.getLen() for status in statuses}


def folder_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


class WorkFolder:
    """A new, uniquely named working directory under ``parent``.

    These are the only directories that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self._storage, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{self.name}"
        )
        self._storage.mkdirs(self._location)
        self.path = self._storage.makeQualified(self._location).toString()

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file ``first`` if given."""
        if first:
            self._storage.delete(self._location.suffix(f"/{first}"), False)
        self._storage.cancelDeleteOnExit(self._location)
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._storage.deleteOnExit(self._location)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
