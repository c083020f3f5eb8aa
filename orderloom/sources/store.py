"""Durable outputs: atomically replaced tables and keyed changelogs.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local folder.

``VersionedTable`` gives "replace the stored table" its atomic meaning: every write lands in a staging folder and is then
renamed to the next version ``v=<n>``; readers always open the highest
committed version, so they see the old table or the new one, never a mix.

``KeyedChangelog`` is the upsert sink of the streaming jobs: each
micro-batch appends its changed rows tagged with the batch id, and the
current table keeps, per key, the row from the highest batch. A batch that
is replayed after a failure writes identical rows under the same id, so a
restart never applies a change twice.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v="
BATCH_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting is required. A local-mode session without it
    (a notebook or a unit test) gets a fresh scratch folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/orderloom/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class VersionedTable:
    """A Parquet table replaced as a whole, atomically, by new versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._stored_here: set[int] = set()

    def versions(self) -> list[int]:
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:012d}"

    def read(self) -> DataFrame:
        """The latest committed version; empty with the schema if none."""
        versions = self.versions()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(versions[-1]))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next (or the given) version and return a scan of it."""
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        if version is not None:
            if not self._commit(staging, version):
                raise RuntimeError(f"version {version} of {self.path} exists already")
            return self.read()
        while not self._commit(staging, max(self.versions(), default=0) + 1):
            pass  # another writer took the number: take the next one
        return self.read()

    def _commit(self, staging: str, version: int) -> bool:
        """Give the staged files their version number; False if it is taken."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(staging), hadoop.Path(self.version_path(version))
        files = hadoop.FileContext.getFileContext(source.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            files.rename(source, target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError:
            if path_exists(self.spark, self.version_path(version)):
                return False
            raise
        self._stored_here.add(version)
        return True

    def prune(self) -> list[int]:
        """Delete the superseded versions that this object has stored; returns their numbers.

        The current version stays readable throughout. Versions of other writers and
        of earlier runs are left alone.
        """
        current = max(self.versions(), default=0)
        superseded = sorted(v for v in self._stored_here if v < current)
        for version in superseded:
            fs, hpath = _fs(self.spark, self.version_path(version))
            fs.delete(hpath, True)
            self._stored_here.discard(version)
        return superseded


class KeyedChangelog:
    """Append-only upsert log; ``current()`` is one row per key.

    Layout: ``<path>/log`` holds every batch's changed rows, partitioned by
    batch id; ``<path>/base`` holds compacted snapshots, version ``n``
    being the live rows through batch ``n - 1``. Reads start from the
    newest usable snapshot and prune the log to the batches after it, so
    their cost follows the number of live keys, not the number of batches.

    A key's row is that of its latest batch. ``decided_by`` names, for columns that
    are merged one by one instead, the column whose highest value decides.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 decided_by: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.decided_by = decided_by or {}
        self.base = VersionedTable(spark, self.path + "/base", self._stored_schema())

    @property
    def log_path(self) -> str:
        return self.path + "/log"

    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField(DELETED_COLUMN, T.BooleanType()), T.StructField(BATCH_COLUMN, T.LongType())]
        )

    def exists(self) -> bool:
        return path_exists(self.spark, self.log_path) or bool(self.base.versions())

    def tagged(self, changes: DataFrame, batch_id: int, deleted=None) -> DataFrame:
        """Changed rows as the log stores them."""
        flag = F.lit(False) if deleted is None else deleted
        return changes.withColumn(DELETED_COLUMN, flag.cast("boolean")).select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields], DELETED_COLUMN,
            F.lit(int(batch_id)).cast("long").alias(BATCH_COLUMN))

    def append(self, changes: DataFrame, batch_id: int, deleted=None) -> None:
        """Record this batch's changed rows; ``deleted`` marks removed keys."""
        rows = self.tagged(changes, batch_id, deleted)
        rows.write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.log_path)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas``, one row per key, to the stored counts of their keys; keys with zeros only are removed."""
        counts = [f.name for f in self.schema.fields if f.name not in self.keys]
        before = self.current(before_batch=batch_id).join(deltas.select(*self.keys), self.keys, "left_semi")
        merged = before.unionByName(deltas).groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        self.append(merged, batch_id, deleted=reduce(and_, [F.col(c) == 0 for c in counts]))

    def history(self, before_batch: int | None = None) -> DataFrame:
        """Changelog rows, from the newest snapshot usable for reads before ``before_batch``."""
        usable = [v for v in self.base.versions() if before_batch is None or v - 1 < before_batch]
        through = usable[-1] - 1 if usable else None
        if path_exists(self.spark, self.log_path):
            log = self.spark.read.schema(self._stored_schema()).parquet(self.log_path)
        else:
            log = self.spark.createDataFrame([], self._stored_schema())
        if through is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(through))
        if before_batch is not None:
            log = log.where(F.col(BATCH_COLUMN) < F.lit(int(before_batch)))
        if through is None:
            return log
        snapshot = self.spark.read.schema(self._stored_schema()).parquet(self.base.version_path(usable[-1]))
        return snapshot.unionByName(log)

    def current(self, before_batch: int | None = None) -> DataFrame:
        """One row per key from its latest batch (only batches below ``before_batch``)."""
        return self.latest(self.history(before_batch))

    def _live(self, history: DataFrame) -> DataFrame:
        """One stored row per key that is not deleted."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        whole = [c for c in values if c not in self.decided_by] + [DELETED_COLUMN, BATCH_COLUMN]
        merged = history.groupBy(*self.keys).agg(
            F.max_by(F.struct(*whole), BATCH_COLUMN).alias("_row"),
            *[F.max_by(c, by).alias(c) for c, by in self.decided_by.items()])
        return merged.select(*self.keys, "_row.*", *self.decided_by).where(~F.col(DELETED_COLUMN)).select(
            *self._stored_schema().fieldNames())

    def compact(self, through_batch: int) -> None:
        """Snapshot the live rows through ``through_batch``; a repeated call is a no-op."""
        version = int(through_batch) + 1
        if version not in self.base.versions():
            self.base.replace(self._live(self.history(before_batch=version)), version=version)

    def latest(self, history: DataFrame) -> DataFrame:
        """Reduce changelog rows to the live row of each key."""
        return self._live(history).select(*self.schema.fieldNames())


def compact_due(tables, batch_id: int, every: int) -> None:
    """Compact the changelogs through the previous batch every ``every`` batches.

    Compacting through ``batch_id - 1`` keeps reads "as of before this
    batch" exact if the batch is replayed after a failure.
    """
    if every and batch_id > 0 and batch_id % every == 0:
        for table in tables:
            if table.exists():
                table.compact(batch_id - 1)
