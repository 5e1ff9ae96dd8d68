"""Snapshots of small derived tables: each is written whole, and readers take the newest complete one.

A snapshot is written below a staging folder that Spark's readers pass over and
renamed to ``<table>/batch=b<id>`` in one step. Ids sort by age. A replay finds
its snapshot in place and keeps it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshot_exists(spark: SparkSession, table_path: str, snapshot_id: str) -> bool:
    fs, path = _fs(spark, f"{table_path.rstrip('/')}/batch=b{snapshot_id}")
    return fs.exists(path)


def write_snapshot(spark: SparkSession, rows: DataFrame, table_path: str, snapshot_id: str) -> None:
    """Write ``rows`` as the snapshot of this id, unless it exists."""
    if snapshot_exists(spark, table_path, snapshot_id):
        return
    staging = f"{table_path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    fs, final = _fs(spark, f"{table_path.rstrip('/')}/batch=b{snapshot_id}")
    if not fs.rename(_fs(spark, staging)[1], final):
        raise OSError(f"could not move a snapshot to {final}")


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest snapshot, or None."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    newest = max((n for n in names if n.startswith("batch=b")), default=None)
    return newest and f"{table_path.rstrip('/')}/{newest}"
