"""The stored reading history: parse raw rows into typed, per-zone readings.

The history is a flat log of one row per gym and collector run, with Berlin
wall-clock text for time and packed text for the zones of multi-zone gyms.
Loading splits each row into one reading per layout zone and turns failed
weather lookups (stored as ``0`` and ``''`` or as nulls) into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators.layouts import attach_layout, split_packed
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.tables import OCCUPANCY_LOG_SCHEMA


#: Headed CSV with doubled quotes whose text comes back as it was, line breaks in quotes included.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def split_zones(log: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each history row with its layout's zone names and the parsed zone values."""
    with_layout = attach_layout(log, layouts, "gym_name")
    return with_layout.select(
        "time", "gym_name", "run_id", "occupancy",
        F.col("zones").alias("zone_names"),
        split_packed(F.col("occupancy"), F.col("zones")).alias("zone_values"),
        "weather_temp", "weather_status", "waiting",
    )


def typed_rows(zoned: DataFrame) -> DataFrame:
    """Rows of ``split_zones`` with their time, and their weather if the lookup had succeeded."""
    failed_weather = F.col("weather_status").isNull() | (F.col("weather_status") == "")
    return zoned.withColumn("ts", ts_fn.parse_log_time(F.col("time"))).select(
        "*",
        F.when(failed_weather, F.lit(None).cast("double"))
        .otherwise(F.col("weather_temp").cast("double")).alias("_temp"),
        F.when(failed_weather, F.lit(None).cast("string"))
        .otherwise(F.col("weather_status")).alias("_status"),
    )


def one_row_per_zone(rows: DataFrame, *kept: str) -> DataFrame:
    """Typed readings of ``typed_rows``, with the columns ``kept`` behind them."""
    return rows.select(
        F.col("gym_name").alias("site"),
        F.posexplode(F.arrays_zip(F.col("zone_names").alias("zone"),
                                  F.col("zone_values").alias("value"))).alias("_i", "_z"),
        "ts", "waiting", "_temp", "_status", "run_id", *kept,
    ).select(
        "site",
        F.col("_z.zone").alias("zone"),
        "ts",
        F.col("_z.value").alias("occupancy"),
        "waiting",
        F.col("_temp").alias("weather_temp"),
        F.col("_status").alias("weather_status"),
        F.col("run_id").alias("ingest_seq"),
        *kept,
    )


def load_history_with_quarantine(log: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the raw rows whose time does not parse.

    Readings have one row per parsed history row and layout zone; repeated rows
    stay repeated. The quarantine holds the raw rows set aside, with a reason.
    """
    typed = typed_rows(split_zones(log, layouts))
    good = typed.filter(F.col("ts").isNotNull())
    readings = one_row_per_zone(good)
    quarantine = typed.filter(F.col("ts").isNull()).select(
        "time", "gym_name", "occupancy", "weather_temp", "weather_status", "waiting", "run_id",
        F.lit("unparsable_time").alias("reason"),
    )
    return readings, quarantine


def load_history(log: DataFrame, layouts: DataFrame) -> DataFrame:
    """Typed readings of the stored history (see ``load_history_with_quarantine``)."""
    return load_history_with_quarantine(log, layouts)[0]


def parse_format_time(log: DataFrame) -> DataFrame:
    """Each distinct stored time text, its timestamp and its canonical text."""
    times = log.select("time").distinct()
    parsed = times.withColumn("ts", ts_fn.parse_log_time(F.col("time")))
    return parsed.withColumn("formatted", ts_fn.format_log_time(F.col("ts")))


def read_history_csv(spark, path: str) -> DataFrame:
    """Read reading history stored as headed CSV, in either stored layout.

    The current layout has ``time`` first; the repaired layout has
    ``current_time``. Columns are found by their header. Every field is read
    as text, exactly as ``occupancy_log`` stores it, so the same parser handles
    both; numbers are cast afterwards, never inferred.
    """
    rows = spark.read.options(**CSV_TEXT).csv(path)
    if "current_time" in rows.columns:
        rows = rows.withColumnRenamed("current_time", "time")
    numbers = {c: F.col(c).try_cast("double") for c in ("weather_temp", "waiting") if c in rows.columns}
    return rows.withColumns(numbers)


def quarantined(spark, path: str) -> DatedTable:
    """The table of history rows set aside because their time does not parse; they have no date."""
    return DatedTable(spark, path, T.StructType([*OCCUPANCY_LOG_SCHEMA.fields, T.StructField("reason", T.StringType())]))


def write_history_quarantine(spark, log: DataFrame, layouts: DataFrame, quarantine_path: str) -> DataFrame:
    """Typed readings; history rows whose time does not parse go to their own table."""
    readings, quarantine = load_history_with_quarantine(log, layouts)
    quarantined(spark, quarantine_path).append(quarantine, day=F.lit(None))
    return readings
