"""Tables kept as versions, so that several of them change in one step.

A folder holds the files of every version, and per version a small list that says where
each table's files are. A change writes whole tables to new folders first and its list
last. Until then readers see the old version of all tables, and after that the new
version of all of them; a job that fails in between leaves nothing a reader could meet.
Tables that a change doesn't write are carried over, so their files are not copied.

If two changes start from the same version, the first to finish wins and the other one
raises. Files of older versions stay; whoever owns the folder decides how long.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTables:
    """The tables of one folder, which every executor can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._lists = self._hadoop.Path(os.path.join(folder, "versions"))
        self._fs = self._lists.getFileSystem(self._conf)

    def version(self) -> int:
        """The number of the newest version, 0 before the first change."""
        if not self._fs.exists(self._lists):
            return 0
        names = [status.getPath().getName() for status in self._fs.listStatus(self._lists)]
        return max([int(name.removesuffix(".json")) for name in names if name[0].isdigit()], default=0)

    def locations(self, version: int | None = None) -> dict[str, str]:
        """Where the files of each table of a version are (default: the newest)."""
        version = self.version() if version is None else version
        if not version:
            return {}
        stream = self._fs.open(self._list(version))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """One table as it was in a version (default: the newest)."""
        return self.spark.read.parquet(self.locations(version)[table])

    def change(self) -> Change:
        """A change of the newest version."""
        return Change(self, self.version())

    def _list(self, version: int):
        return self._hadoop.Path(self._lists, f"{version:010d}.json")

    def _publish(self, version: int, locations: dict[str, str]) -> None:
        written = self._hadoop.Path(self._lists, f"_{uuid.uuid4().hex}")
        stream = self._fs.create(written)
        stream.write(json.dumps(locations).encode())
        stream.close()
        # Unlike a plain rename, this one fails on every file system if the target exists.
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        context.rename(written, self._list(version), options)


class Change:
    """Tables written for the next version, which ``commit`` makes visible together."""

    def __init__(self, tables: VersionedTables, base: int):
        self._tables, self.base = tables, base
        self._locations = tables.locations(base)
        self._folder = os.path.join(tables.folder, "data", f"{base + 1:010d}-{uuid.uuid4().hex}")

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Writes a whole table and returns it as written; readers don't see it yet."""
        path = os.path.join(self._folder, table)
        rows.write.parquet(path)
        self._locations[table] = path
        return self._tables.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> int:
        """Switches readers to the written tables and returns the new version's number."""
        self._tables._publish(self.base + 1, self._locations)
        return self.base + 1
