"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory of small text files, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._to_path(path))

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI."""
        return self._path.toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """Return the file and subdirectory names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, or raise `FileExistsError`. With concurrent writers, exactly one succeeds.

        This needs an operation that fails if the target exists: a hard link on local disks and NFS, where rename would
        overwrite, and a rename on HDFS and on Azure storage with a hierarchical namespace. S3 has no such rename.
        """
        temp_path = self._to_path(self._path, f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._to_path(self._path, name)
        try:
            temp_uri = self._files.resolvePath(temp_path).toUri()
            if temp_uri.getScheme() == "file":
                os.link(
                    temp_uri.getPath(),
                    os.path.join(os.path.dirname(temp_uri.getPath()), name),
                )
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(target_path.toString())
        finally:
            self._files.delete(temp_path, False)
