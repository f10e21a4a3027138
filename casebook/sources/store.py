"""Versioned tables on a shared file system.

A stored table is a folder of immutable versions plus a commit log::

    <root>/v-<stamp>-<id>/        one complete version (Parquet or JSON)
    <root>/_commits/<n>.json      commit n: which version is current, and why

A job writes a whole new version, then adds the next commit file (written
aside and renamed into place, so readers never see half a commit). Readers
take the highest commit. A job that dies before committing leaves an
uncommitted version that no reader sees; rerunning it writes a fresh one.
That gives all-or-nothing replacement and restart without partial results.

Stores live under a shared folder: the session setting ``casebook.warehouse``
when given, else ``<spark.checkpoint.dir>/casebook``, then a layout version. No machine-local
default is used, so every executor sees the same files.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Version of the folder layout below the shared folder; changed whenever a
# stored table's layout changes, so old and new layouts never mix.
LAYOUT = "layout-4"


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, from the session settings."""
    root = spark.conf.get("casebook.warehouse", None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            raise RuntimeError(
                "No shared folder configured: set casebook.warehouse or spark.checkpoint.dir"
            )
        root = ckpt.rstrip("/") + "/casebook"
    return f"{root.rstrip('/')}/{LAYOUT}"


def source_tag(source: str) -> str:
    """Short stable tag for an input location, to keep stores of different inputs apart."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def store_for(spark: SparkSession, name: str, source: str) -> "TableStore":
    """The store of table `name` derived from the input at `source`."""
    return TableStore(spark, f"{warehouse_root(spark)}/{name}/{source_tag(source)}")


class TableStore:
    """A folder of immutable table versions with an atomic commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.root).getFileSystem(self._conf)

    def _read_text(self, p: str) -> str:
        stream = self._fs().open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text_atomic(self, final: str, text: str) -> bool:
        fs = self._fs()
        tmp = f"{self.root}/_commits/.tmp-{uuid.uuid4().hex}"
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(fs.rename(self._path(tmp), self._path(final)))

    def _commit_numbers(self) -> list[int]:
        fs = self._fs()
        log = self._path(f"{self.root}/_commits")
        if not fs.exists(log):
            return []
        out = []
        for st in fs.listStatus(log):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    # -- public API ----------------------------------------------------------
    def exists(self, path: str) -> bool:
        return bool(self._fs().exists(self._path(path)))

    def latest_commit(self) -> dict | None:
        """The newest commit record, or None for an empty store."""
        nums = self._commit_numbers()
        if not nums:
            return None
        rec = json.loads(self._read_text(f"{self.root}/_commits/{nums[-1]:012d}.json"))
        rec["commit"] = nums[-1]
        return rec

    def current(self) -> str | None:
        """Path of the current version, or None for an empty store."""
        rec = self.latest_commit()
        return rec["version"] if rec else None

    def new_version(self) -> str:
        """A fresh, unused folder for the next version."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def commit(self, version: str, **meta) -> int:
        """Make `version` current. Concurrent committers get distinct numbers."""
        while True:
            nums = self._commit_numbers()
            n = (nums[-1] + 1) if nums else 0
            rec = dict(meta, version=version, committed_at=time.time())
            if self._write_text_atomic(f"{self.root}/_commits/{n:012d}.json", json.dumps(rec, sort_keys=True)):
                return n

    def write(self, df: DataFrame, fmt: str = "parquet", partition_by=None, **meta) -> str:
        """Write df as a new version and commit it; returns the version path."""
        version = self.new_version()
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version)
        self.commit(version, format=fmt, **meta)
        return version

    def read(self, fmt: str | None = None, schema=None) -> DataFrame | None:
        """The current version as a DataFrame, or None for an empty store."""
        rec = self.latest_commit()
        if rec is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt or rec.get("format", "parquet")).load(rec["version"])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path on the cluster file system is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir)."""
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError("No checkpoint folder configured: set spark.checkpoint.dir")
    return ckpt.rstrip("/")


class RoundTables:
    """Intermediate results of an iterative job, each written as a table under
    the checkpoint folder and read back, which cuts the plan's lineage after
    every round with a single computation of the round. A round's table is
    removed once the next round is written; the last one backs the result.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/casebook-rounds/{job}-{uuid.uuid4().hex}"
        self.count = 0
        self.previous: str | None = None

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count:04d}"
        self.count += 1
        df.write.parquet(path)
        if self.previous is not None:
            self._remove(self.previous)
        self.previous = path
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        # Only folders this object wrote in this run are ever removed.
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
