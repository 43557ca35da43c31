"""Sets of tables that readers see change all at once.

A set is a folder with data files that are never changed, and one small file per
version that names the data files of every table.  A version is published by
putting that file in place under the next number, after all of its data is
written.  Readers take the version with the highest number, so they see the old
set or the new one, never a mix, and a job that fails before the switch leaves
nothing visible.  A reader that began with an older version can finish with it.

Tables consist of parts, such as one per load or per month.  A new version lists
the parts it takes over, so that only changed parts are written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


class VersionConflict(RuntimeError):
    """Another job has published since this one read the set."""


@dataclass
class Table:
    """A table of a version: its schema as JSON and the folder or file of every part."""

    schema: str
    parts: dict[str, str] = field(default_factory=dict)


def _read(spark: SparkSession, table: Table, parts: Iterable[str] | None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(table.schema))
    wanted = table.parts.values() if parts is None else [table.parts[p] for p in parts if p in table.parts]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(wanted))


class PublishedTables:
    """The set of tables in folder ``root``, seen as it stood when this object was made."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.version = max(self._versions(), default=0)
        self.tables = self._read_version(self.version) if self.version else {}

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _versions(self) -> list[int]:
        folder = self._path(f"{self.root}/versions")
        if not self._fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return [int(name[:-5]) for name in names if name.endswith(".json")]

    def _read_version(self, version: int) -> dict[str, Table]:
        text = self.spark.read.option("wholetext", "true").text(f"{self.root}/versions/{version:012d}.json").first()[0]
        return {name: Table(**table) for name, table in json.loads(text).items()}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or only some of its ``parts``; parts that do not exist hold no rows."""
        return _read(self.spark, self.tables[name], parts)

    def parts(self, name: str) -> list[str]:
        """Names of a table's parts; none when there is no such table."""
        return sorted(self.tables[name].parts) if name in self.tables else []

    def change(self) -> "Change":
        """Begin the next version, which starts out with all present tables."""
        return Change(self)


class Change:
    """The next version of a set in the making; nothing of it is visible before ``publish``."""

    def __init__(self, base: PublishedTables):
        self.base = base
        self.tables = {name: Table(t.schema, dict(t.parts)) for name, t in base.tables.items()}
        self.folder = f"{base.root}/data/{base.version + 1:012d}-{uuid.uuid4().hex[:12]}"

    def new_folder(self, name: str) -> str:
        """An unused folder of this version, for data that a job writes itself."""
        return f"{self.folder}/{name}/{uuid.uuid4().hex[:12]}"

    def _table(self, name: str, schema: T.StructType) -> Table:
        """The table, created with ``schema`` if it is new; its columns must be among those of ``schema``."""
        kinds = {f.name: f.dataType for f in schema}
        if name not in self.tables:
            # Files written by Spark may lack values in any column.
            self.tables[name] = Table(T.StructType([T.StructField(*f) for f in kinds.items()]).json())
        table = self.tables[name]
        lacking = [f.name for f in T.StructType.fromJson(json.loads(table.schema)) if kinds.get(f.name) != f.dataType]
        if lacking:
            raise ValueError(f"new rows of {name} lack columns of the table: {lacking}")
        return table

    def _write(self, name: str, df: DataFrame, *keys: str) -> str:
        folder = self.new_folder(name)
        df.write.option("compression", "zstd").partitionBy(*keys).parquet(folder)
        return folder

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the whole table."""
        self.tables.pop(name, None)
        self.append(name, df, "all")

    def append(self, name: str, df: DataFrame, part: str) -> None:
        """Write ``df`` as one part, beside the others of the table."""
        self._table(name, df.schema).parts[part] = self._write(name, df)

    def adopt(self, name: str, path: str, part: str) -> None:
        """Take over stored Parquet files as one part without copying them; nobody may change them afterwards."""
        self._table(name, self.base.spark.read.parquet(path).schema).parts[part] = path

    def replace_parts(self, name: str, df: DataFrame, part: Column) -> list[str]:
        """Write rows to the parts that ``part`` names, in letters, digits and hyphens, replacing parts of those names.

        Returns the names.
        """
        table = self._table(name, df.schema)
        folder = self._write(name, df.withColumn("_part", part), "_part")
        names = []
        for status in self.base._fs.listStatus(self.base._path(folder)):
            place = status.getPath().getName()
            if place.startswith("_part="):
                names.append(place[len("_part=") :])
                table.parts[names[-1]] = f"{folder}/{place}"
        return sorted(names)

    def drop_parts(self, name: str, parts: Iterable[str]) -> None:
        """Leave parts out of the table from this version on; parts that do not exist are ignored."""
        for part in parts:
            self.tables[name].parts.pop(part, None)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its parts, as this change would publish it."""
        return _read(self.base.spark, self.tables[name], parts)

    def publish(self) -> PublishedTables:
        """Make this version the one that readers see; fails if another job has published meanwhile."""
        base, number = self.base, self.base.version + 1
        text = json.dumps({name: vars(table) for name, table in self.tables.items()})
        ready = base._path(f"{self.folder}/version.json")
        stream = base._fs.create(ready, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        place = base._path(f"{base.root}/versions/{number:012d}.json")
        base._fs.mkdirs(place.getParent())
        if base._fs.exists(place) or not base._fs.rename(ready, place):
            raise VersionConflict(f"version {number} of {base.root} exists")
        return PublishedTables(base.spark, base.root)


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> PublishedTables:
    """Replace several tables of a set at once."""
    change = PublishedTables(spark, root).change()
    for name, df in tables.items():
        change.replace(name, df)
    return change.publish()
