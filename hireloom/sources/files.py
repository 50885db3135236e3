"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def default_work_folder(spark: SparkSession) -> str:
    """Return this library's directory under ``hadoop.tmp.dir`` on the default file system."""
    return qualify_path(
        spark, f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/hireloom"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    return get_path_fingerprint(spark, path)[1]


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a path's file count, total size in bytes and modification time."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    content = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return content.getFileCount(), content.getLength(), modified_at


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move_file(spark: SparkSession, path: str, destination: str) -> None:
    """Move a single file, failing if the destination exists.

    The file appears at its destination atomically, even on stores that implement rename as a copy.
    """
    file_system, source_path = _resolve_hadoop_path(spark, path)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {path} to {destination}")


class TempFolder:
    """A directory with a unique random name. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = posixpath.join(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self, part: str | None = None) -> None:
        """Recursively delete the directory, or only the path ``part`` within it."""
        if part is not None and not part.startswith(f"{self.path}/"):
            raise ValueError(f"{part} lies outside {self.path}")
        self._file_system.delete(
            _resolve_hadoop_path(self._spark, part or self.path)[1], True
        )

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)
