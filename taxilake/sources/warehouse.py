"""A lasting warehouse whose tables change together, in one step, or not at all.

A table is made of parts, each a folder of Parquet files. A run stages new parts, and its
last act is a commit: a small numbered file that names every table's current folders. Readers
follow the newest commit, so a run that stops anywhere leaves the tables as they were, and
running it again stages the same parts over what the stopped run left.

A replaced part alternates between two folders. Readers that started before a commit can
finish on the older one, which the next replacement overwrites, so no further copies pile up.
One run at a time may write to a warehouse.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE = "all"  # the part of a table that is only ever replaced as a whole


class Warehouse:
    """Tables below ``root``, as of the newest commit and with what this run has staged."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        path = self._path("commits")
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []
        self.version = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        self._tables: dict[str, dict] = {}
        if self.version:
            rows = spark.read.text(f"{self.root}/commits/{self.version:08d}.json", wholetext=True).first()
            self._tables = json.loads(rows["value"])
        self._committed = json.loads(json.dumps(self._tables))

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def exists(self, table: str) -> bool:
        return table in self._tables

    def folder(self, table: str) -> str | None:
        """Where the rows of a table that was stored as a whole are now; None if there is no such table."""
        parts = self._tables.get(table, {"parts": {}})["parts"]
        return f"{self.root}/{table}/{parts[WHOLE]}" if WHOLE in parts else None

    def read(self, table: str, *parts: str) -> DataFrame:
        """A table's rows, or those of some parts; what this run staged counts already."""
        known = self._tables[table]
        schema = StructType.fromJson(known["schema"])
        folders = [f for part, f in known["parts"].items() if not parts or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        found = (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                 .parquet(*(f"{self.root}/{table}/{f}" for f in folders)))
        return found.select(*schema.names)

    def added(self, table: str) -> DataFrame:
        """The rows that this run appended to a table."""
        return self.read(table, self._addition)

    @property
    def _addition(self) -> str:
        return f"run{self.version + 1}"

    def stage(self, df: DataFrame, table: str, part: str = WHOLE, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as a part of ``table``, new or in place of the one so named; return the table."""
        folder = f"part={part}-a"
        if folder == self._committed.get(table, {"parts": {}})["parts"].get(part):
            folder = f"part={part}-b"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{table}/{folder}")
        known = self._tables.setdefault(table, {"parts": {}})
        known["schema"] = df.schema.jsonValue()
        known["parts"][part] = folder
        return self.read(table)

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as this run's addition to ``table``; return the table."""
        return self.stage(df, table, self._addition, partition_by)

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as the whole of ``table``, in place of all its parts; return the table."""
        self.stage(df, table, WHOLE, partition_by)
        parts = self._tables[table]["parts"]
        self._tables[table]["parts"] = {WHOLE: parts[WHOLE]}
        return self.read(table)

    def commit(self) -> None:
        """Make everything staged the warehouse's current state."""
        version = self.version + 1
        name = f"commits/{version:08d}.json"
        out = self._fs.create(self._path(f"{name}.new"), True)
        out.write(bytearray(json.dumps(self._tables).encode()))
        out.close()
        if self._fs.exists(self._path(name)) or not self._fs.rename(self._path(f"{name}.new"), self._path(name)):
            raise RuntimeError(f"{self.root}: another run committed version {version}")
        self.version = version
        self._committed = json.loads(json.dumps(self._tables))
