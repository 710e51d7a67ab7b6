"""Read and write small text files on Spark's configured file system. Files are never deleted or overwritten."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._new_path(self.path(name)))

    def latest(self, name_fn: Callable[[int], str]) -> int:
        """Find the highest file number by exponential search, or 0 if none. Numbers must be contiguous from 1."""
        upper_bound = 1
        while self.exists(name_fn(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda number: not self.exists(name_fn(number))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self.path(name)))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> str:
        """Create a file atomically and return its path."""
        temp_path = self._new_path(self.path(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._new_path(self.path(name))
        ):
            raise FileExistsError(f"{self.path(name)} was written by another job.")
        return self.path(name)
