"""Numbered versions of a small JSON document beside the data it describes.

A job writes its files first and the next version last. A version exists as a whole or not at
all, and none is ever changed, so readers see either the state before a job or the one after
it. The number makes two jobs that started from the same state collide instead of
overwriting each other.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class VersionConflict(RuntimeError):
    """Another job has written the version; start again from the latest state."""


@dataclass(frozen=True)
class VersionLog:
    folder: str

    def _open(self, spark: SparkSession, name: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/{name}")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

    def _exists(self, spark: SparkSession, version: int) -> bool:
        store, path = self._open(spark, f"{version:012d}.json")
        return store.exists(path)

    def latest(self, spark: SparkSession) -> tuple[int, dict]:
        """Number and content of the newest version; 0 and nothing before the first.

        Versions have no gaps, so a few look-ups find the newest without listing the folder.
        """
        low, high = 0, 1
        while self._exists(spark, high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._exists(spark, middle) else (low, middle)
        if not low:
            return 0, {}
        store, path = self._open(spark, f"{low:012d}.json")
        stream = store.open(path)
        try:
            return low, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, spark: SparkSession, version: int, state: dict) -> None:
        """Write ``state`` as ``version``, the one after that it was derived from."""
        store, draft = self._open(spark, f"_draft-{uuid.uuid4().hex}")
        stream = store.create(draft, False)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        _, final = self._open(spark, f"{version:012d}.json")
        if store.exists(final) or not store.rename(draft, final):
            raise VersionConflict(f"{final} was written by another job")
