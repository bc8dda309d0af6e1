"""Warehouse sinks: Parquet tables, snapshot publishing, insert-if-absent and upserts.

There are no transactions on plain Parquet, so every write goes to a new folder
that only becomes visible when complete:

* a *snapshot table* (summary tables, KPI table) is a folder of versions; each
  refresh writes a new version, and readers take the newest version whose job
  committed (`_SUCCESS` present). A reader sees the old or the new result,
  never a mix.
* an *append table* (warehouse tables) is a folder of committed batch folders;
  the table is the union of those batches. A failed batch leaves no `_SUCCESS`
  and is ignored, and rerunning it inserts only what is still missing.
* a *release* is a folder with new versions of several tables. It counts once it
  holds a marker file, which is created last, so readers never see tables of two
  releases mixed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Complete tables in a folder, sorted by name; unfinished writes and staging folders are left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")):
            child = st.getPath()
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
    return sorted(out)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a whole table as Parquet to a new folder (an existing folder is an error)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def check_unique(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*key).count().where(F.col("count") > 1)


def publish_snapshot(spark: SparkSession, df: DataFrame, table_dir: str, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Write a new version of a snapshot table, check its key, and return what readers now see.

    The result is written to its own version folder first; the key check runs on
    the written rows (so the plan is computed once); a duplicate key fails the
    refresh before readers can pick the version up, because its commit marker is
    only moved into place after the check.
    """
    staging = f"{table_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    written = spark.read.parquet(staging)
    dup = check_unique(written, key).limit(1).collect()
    if dup:
        raise ValueError(f"key {list(key)} is not unique in the new result: {dup[0].asDict()}")
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, f"{table_dir.rstrip('/')}/{_version_name()}")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging}")
    return read_snapshot(spark, table_dir)


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a snapshot table."""
    versions = [v for v in committed_folders(spark, table_dir) if v.rstrip("/").split("/")[-1].startswith("v")]
    if not versions:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(versions[-1])


def snapshot_exists(spark: SparkSession, table_dir: str) -> bool:
    return any(v.rstrip("/").split("/")[-1].startswith("v") for v in committed_folders(spark, table_dir))


RELEASED = "_RELEASED"


def release_folder(base: str) -> str:
    """A new folder for the tables of a release; readers ignore it until it is published."""
    return f"{base.rstrip('/')}/release-{_version_name()}"


def publish_release(spark: SparkSession, folder: str) -> None:
    """Let readers see a release whose tables are all written."""
    fs, marker = _fs(spark, f"{folder}/{RELEASED}")
    fs.create(marker, False).close()


def newest_release(spark: SparkSession, base: str) -> str | None:
    """The folder of the release published last, or None."""
    fs, path = _fs(spark, base)
    if not fs.exists(path):
        return None
    folders = sorted(st.getPath().toString() for st in fs.listStatus(path) if st.getPath().getName().startswith("release-"))
    return next((f for f in reversed(folders) if fs.exists(_fs(spark, f"{f}/{RELEASED}")[1])), None)


def append_batch(df: DataFrame, table_dir: str) -> None:
    """Append one committed batch folder to an append table."""
    df.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/batch-{_version_name()}")


def read_appended(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """Union of the committed batches of an append table, or None if there are none."""
    batches = committed_folders(spark, table_dir)
    if not batches:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*batches)


def insert_if_absent(spark: SparkSession, batch: DataFrame, table_dir: str, key: list[str], schema=None) -> int:
    """Insert the batch rows whose key is not stored yet (stored rows never change).
    Returns the inserted row count."""
    existing = read_appended(spark, table_dir, schema)
    new = batch if existing is None else batch.join(existing.select(*key), list(key), "left_anti")
    staged = f"{table_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    new.write.mode("errorifexists").parquet(staged)
    inserted = spark.read.parquet(staged).count()
    fs, src = _fs(spark, staged)
    if inserted:
        _, dst = _fs(spark, f"{table_dir.rstrip('/')}/batch-{_version_name()}")
        if not fs.rename(src, dst):
            raise OSError(f"could not commit batch {staged}")
    else:
        fs.delete(src, True)
    return inserted


def upsert_snapshot(spark: SparkSession, updates: DataFrame, table_dir: str, key: list[str]) -> DataFrame:
    """Replace rows whose key is in `updates`, keep the others, insert the rest;
    published as a new snapshot version."""
    if snapshot_exists(spark, table_dir):
        current = read_snapshot(spark, table_dir)
        merged = current.join(updates.select(*key), key, "left_anti").unionByName(updates)
    else:
        merged = updates
    return publish_snapshot(spark, merged, table_dir, key)
