"""Table access by layer and name.

A lake root holds one folder per layer (`bronze`, `silver`, `gold`, ...) and one Parquet
dataset per table inside it, named `<table>.parquet`. A folder of source tables laid out
as `<dir>/<table>.parquet` is read the same way with `read_source`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


def table_path(root: str, layer: str | None, table: str, folder: str | None = None) -> str:
    """Path of a table: `<root>/<layer>/<folder>/<table>.parquet`, without the parts not given."""
    return "/".join([root.rstrip("/"), *filter(None, [layer, folder]), f"{table}.parquet"])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table stored as `<source_dir>/<table>.parquet`."""
    return spark.read.parquet(table_path(source_dir, None, table))


def layer_scan(spark: SparkSession, root: str, layer: str, table: str,
               fmt: str = DEFAULT_FORMAT, folder: str | None = None) -> DataFrame:
    """Read a whole table of a layer, or of a folder within it."""
    return spark.read.format(fmt).load(table_path(root, layer, table, folder))


def layer_sink(df: DataFrame, root: str, layer: str, table: str,
               fmt: str = DEFAULT_FORMAT, mode: str = "overwrite", folder: str | None = None) -> str:
    """Write a table to a layer, or a folder within it, replacing the previous copy; returns its path.

    Never overwrite a table that the same plan reads: Spark deletes the old files before
    the new ones are complete.
    """
    path = table_path(root, layer, table, folder)
    df.write.format(fmt).mode(mode).save(path)
    return path


class Sources:
    """Lazy accessor for the source tables of one folder: `Sources(spark, d).installments`."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_source(self.spark, self.source_dir, table)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)


class VersionedTable:
    """A table kept as immutable versions under `root`, made current by a commit log.

    `commit(df)` writes the rows to `root/v=<n>` and then appends (n, path, mark) to
    `root/_log`; readers follow the newest logged version, so a write that stops part way
    is never seen. A new version never overwrites the folder it was computed from.

    One job writes a given table; the instance remembers the newest log entry after its
    first read and after each of its commits, so a streaming sink does not re-read the log
    on every micro-batch.
    """

    LOG_SCHEMA = "version bigint, path string, mark string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest = None
        self._known = False

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG_SCHEMA).parquet(f"{self.root}/_log")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self.LOG_SCHEMA)
            raise

    def _latest(self):
        if not self._known:
            # The log has one row per version: small by construction.
            rows = self.log().orderBy("version", ascending=False).limit(1).collect()
            self._newest, self._known = (rows[0] if rows else None), True
        return self._newest

    def current(self) -> DataFrame | None:
        latest = self._latest()
        return self.spark.read.parquet(latest.path) if latest else None

    def mark(self) -> str | None:
        """The mark stored with the current version (e.g. a high-water mark)."""
        latest = self._latest()
        return latest.mark if latest else None

    def commit(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        latest = self._latest()
        version = (latest.version + 1) if latest else 1
        path = f"{self.root}/v={version}"
        df.write.mode("overwrite").parquet(path)
        self._record(version, path, mark)
        return self.spark.read.parquet(path)

    def _record(self, version: int, path: str, mark: str | None) -> None:
        entry = self.spark.createDataFrame([(version, path, mark)], self.LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._newest, self._known = entry.first(), True


class UpsertedTable(VersionedTable):
    """A versioned table with one row per key, whose commits write only the rows that they add or replace.

    Each version adds two parts: the rows that came, and, for keys that the table had already, the
    row that counts from now on. The keys of the second part are also written to `replaced`: rows
    of earlier parts with such a key no longer belong to the table.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        super().__init__(spark, root)
        self.key = key

    def _parts(self, folder: str, before: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}").where(F.col("part") < before)

    def _rows(self, before: int) -> DataFrame:
        rows = self._parts("rows", before)
        gone = self._parts("replaced", before).select(F.col(self.key).alias("_key"), F.col("part").alias("_part"))
        return rows.join(gone, F.col(self.key).eqNullSafe(F.col("_key")) & (F.col("part") < F.col("_part")), "left_anti").drop("part")

    def current(self) -> DataFrame | None:
        latest = self._latest()
        return self._rows(2 * latest.version + 2) if latest else None

    def upsert(self, rows: DataFrame, choose: Callable[[DataFrame], DataFrame], mark: str | None = None) -> None:
        """Add rows with distinct keys; of a known and a new row with the same key, `choose` keeps one."""
        known = self.current()
        version = self._latest().version + 1 if known is not None else 1
        came, merged, replaced = (f"{self.root}/{part}" for part in (
            f"rows/part={2 * version}", f"rows/part={2 * version + 1}", f"replaced/part={2 * version + 1}"))
        rows.write.mode("overwrite").parquet(came)
        new = self.spark.read.schema(rows.schema).parquet(came)
        keys = new.select(F.col(self.key).alias("_key"))
        if known is None:
            new.select(self.key).limit(0).write.mode("overwrite").parquet(replaced)
        else:
            # Only keys are compared with the whole table; few of them are in both.
            had = self._parts("rows", 2 * version).select(self.key)
            had.join(keys, F.col(self.key).eqNullSafe(F.col("_key")), "left_semi").distinct().write.mode("overwrite").parquet(replaced)
            both = self.spark.read.schema(had.schema).parquet(replaced).withColumnRenamed(self.key, "_key")
            choose(known.unionByName(new).join(both, F.col(self.key).eqNullSafe(F.col("_key")), "left_semi")).write.mode("overwrite").parquet(merged)
        self._record(version, self.root, mark)
