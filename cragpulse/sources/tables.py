"""Explicit schemas and readers for the landed tables.

Every table is read with a fixed schema, never inferred, so a malformed file
fails loudly instead of silently changing column types. Timestamps are
``timestamp_ntz`` holding UTC wall-clock time (``payloads``, ``weather_obs``) or
Berlin wall-clock text (``occupancy_log.time``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GYMS_SCHEMA = T.StructType([
    T.StructField("gym_id", T.LongType()),
    T.StructField("gym_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("scraper", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROUTES_SCHEMA = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("scraper", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("fragment", T.StringType()),
    T.StructField("zone_pos", T.IntegerType()),
    T.StructField("endpoint_url", T.StringType()),
])

ZONE_LAYOUTS_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("zones", T.ArrayType(T.StringType())),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_OBS_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# Time and occupancy stay text: both carry formats that only the parser decides.
OCCUPANCY_LOG_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("gym_name", T.StringType()),
    T.StructField("occupancy", T.StringType()),
    T.StructField("weather_temp", T.IntegerType()),
    T.StructField("weather_status", T.StringType()),
    T.StructField("waiting", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
])

FEATURE_NAMES_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "gyms": GYMS_SCHEMA,
    "routes": ROUTES_SCHEMA,
    "zone_layouts": ZONE_LAYOUTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "weather_obs": WEATHER_OBS_SCHEMA,
    "widget_payloads": PAYLOADS_SCHEMA,
    "occupancy_log": OCCUPANCY_LOG_SCHEMA,
    "feature_names": FEATURE_NAMES_SCHEMA,
}


#: Most rows that a task gets of those it must sort or join.
TASK_ROWS = 100_000


def tasks_for(rows: DataFrame) -> int:
    """Into how many tasks to deal work on ``rows``: the usual number, or more where a task's share would be too large."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // TASK_ROWS))


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt out to all tasks by their content, for work that few files would leave to few tasks."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, F.xxhash64(*rows.columns))


class TableSet:
    """The landed tables of one deployment, stored as Parquet under ``root``.

    Each table lives at ``<root>/<name>.parquet`` (a file or a folder of
    files). Readers are lazy: nothing is scanned until an action runs, so
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def gyms(self) -> DataFrame:
        return self.read("gyms")

    def routes(self) -> DataFrame:
        return self.read("routes")

    def zone_layouts(self) -> DataFrame:
        return self.read("zone_layouts")

    def payloads(self) -> DataFrame:
        """Landed responses as delivered, re-deliveries included."""
        return self.read("payloads")

    def widget_payloads(self) -> DataFrame:
        """Landed responses of gyms that only an added extractor reads."""
        return self.read("widget_payloads")

    def weather_obs(self) -> DataFrame:
        """Weather attempts as delivered, re-deliveries included."""
        return self.read("weather_obs")

    def occupancy_log(self) -> DataFrame:
        return self.read("occupancy_log")

    def feature_names(self) -> DataFrame:
        return self.read("feature_names")


def read_landed_payloads(payloads: DataFrame) -> DataFrame:
    """One row per delivery key: re-delivered copies are identical, keep one."""
    return payloads.dropDuplicates(["payload_id"])
