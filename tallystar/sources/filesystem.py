"""Helpers for managing small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API. All paths are relative to the root directory."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(root_dir)
        self._client = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._gateway = spark.sparkContext._gateway
        self.root: str = self._client.makeQualified(path).toString()

    def matches(self, pattern: str) -> list[str]:
        return [self._relative(status) for status in self._glob(pattern)]

    def has_match(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def exists(self, path: str) -> bool:
        return self._client.exists(self._absolute(path))

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._absolute(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_file = posixpath.join(
            posixpath.dirname(path), f"pending-{uuid.uuid4().hex}"
        )
        self.write_text(temp_file, text)
        temp_path = self._absolute(temp_file)
        target_path = self._absolute(path)
        if not self._client.exists(target_path) and self._client.rename(
            temp_path, target_path
        ):
            return True
        self._client.delete(temp_path, False)
        if not self._client.exists(target_path):
            raise OSError(f"could not create {self.root}/{path}")
        return False

    def write_text(self, path: str, text: str) -> None:
        stream = self._client.create(self._absolute(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def install(self, source: str, target: str) -> None:
        """Rename `source` to `target`, overwriting any existing file."""
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        self._client.mkdirs(self._absolute(target).getParent())
        context = hadoop_fs.FileContext.getFileContext(
            self._client.getUri(), self._client.getConf()
        )
        context.rename(self._absolute(source), self._absolute(target), options)

    def discard(self) -> None:
        """Recursively delete the root directory. Use only on directories created by the current job."""
        self._client.delete(self._path_class(self.root), True)

    def _glob(self, pattern: str):
        return self._client.globStatus(self._absolute(pattern)) or []

    def _absolute(self, path: str):
        return self._path_class(f"{self.root}/{path}")

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")
