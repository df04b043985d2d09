"""Layered table storage: ``<layer>.<table>`` in the session catalog.

Tables are external tables at ``<root>/<layer>/<table>``, written in a
columnar format (Parquet by default) and registered in the session catalog
so SQL can reach them as ``bronze.bronze_v2``, ``gold.fact_trips`` and so on.

A plain Parquet overwrite is not atomic: readers that list the folder while a
write commits can see a mix of old and new files, and a failed overwrite can
leave the folder empty. ``LastingLakehouse`` is for tables that later runs
replace: an overwrite there takes effect once all of its files are stored.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from taxilake.session import state_root
from taxilake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Lakehouse:
    """Where the layers live and how tables are written to them."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def in_state_root(cls, spark: SparkSession, name: str = "taxilake",
                      fresh: bool = True, fmt: str = "parquet") -> "Lakehouse":
        """A lakehouse under the session's shared checkpoint folder.

        ``fresh`` gives each call its own sub-folder, so concurrent jobs of
        one session never share tables.
        """
        base = f"{state_root(spark)}/{name}"
        if fresh:
            base = f"{base}/{uuid.uuid4().hex}"
        return cls(spark, base, fmt)

    # names and paths -----------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"`{layer}`.`{table}`"

    def ensure_namespace(self, layer: str) -> None:
        """Create the layer's namespace if missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def exists(self, layer: str, table: str) -> bool:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(jvm_path))

    # reads --------------------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, table))

    # writes -------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None,
              dynamic_partitions: bool = False) -> DataFrame:
        """Write ``df`` as ``layer.table`` and register it; return the stored table.

        ``mode`` is ``overwrite`` (reruns replace the contents) or ``append``.
        With ``dynamic_partitions`` an overwrite replaces only the partitions
        present in ``df`` and leaves the files of the others untouched.
        """
        self.ensure_namespace(layer)
        w = df.write.format(self.fmt).mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if dynamic_partitions:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.save(self.path(layer, table))
        self.register(layer, table, partitioned=bool(partition_by))
        return self.read(layer, table)

    def register(self, layer: str, table: str, partitioned: bool = False) -> None:
        """Point the catalog entry ``layer.table`` at the stored files.

        Jobs read and write tables by path, so the catalog entry is a
        convenience for SQL users; if jobs of one session re-register the same
        name at once, the last one wins and the others only log it.
        """
        self.ensure_namespace(layer)
        name = self.name(layer, table)
        try:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} USING {self.fmt} "
                           f"LOCATION '{self.path(layer, table)}'")
            if partitioned:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        except AnalysisException as exc:
            log.warning("catalog entry %s not updated: %s", name, exc)


class LastingLakehouse(Lakehouse):
    """Tables that outlive the job: an overwrite replaces the last one whole, or not at all.

    Each table has two folders. An overwrite fills the one not in use and then commits the
    change, so a run that stops leaves the table as it was, and readers can finish on the old
    rows until the next overwrite. Appends and partition overwrites go to the folder in use.
    One job at a time may overwrite a table.
    """

    @classmethod
    def of_source(cls, spark: SparkSession, source_dir: str) -> "LastingLakehouse":
        """The tables built from one source folder, below the session's shared checkpoint folder."""
        key = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{state_root(spark)}/warehouses/tables-{key}")

    def _versions(self, layer: str, table: str) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/{layer}.{table}")

    def path(self, layer: str, table: str) -> str:
        return self._versions(layer, table).folder("rows") or super().path(layer, table)

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None,
              dynamic_partitions: bool = False) -> DataFrame:
        if mode != "overwrite" or dynamic_partitions:
            return super().write(df, layer, table, mode, partition_by, dynamic_partitions)
        versions = self._versions(layer, table)
        versions.replace(df, "rows", partition_by or ())
        versions.commit()
        self.register(layer, table, partitioned=bool(partition_by))
        return self.read(layer, table)
