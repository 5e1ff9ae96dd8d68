"""Periods in which a gym's stored rows held one value for the whole gym, or one for each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.operators.layouts import split_packed
from cragpulse.sources.history import one_row_per_zone, split_zones, typed_rows


def layout_days(rows: DataFrame) -> DataFrame:
    """Per gym and local date of typed history rows: how many values its rows hold, and the period it belongs to.

    A period is a longest run of dates with the same number of values; dates
    without rows don't end it. Only one row per gym and date meets the others
    of its gym.
    """
    width = F.max(F.size(F.split("occupancy", "/")))
    days = rows.groupBy("gym_name", F.to_date("ts").alias("day")).agg(width.alias("width"))
    in_time = Window.partitionBy("gym_name").orderBy("day")
    changed = F.coalesce(F.lag("width").over(in_time) != F.col("width"), F.lit(True))
    numbered = days.withColumn("period", F.sum(changed.cast("int")).over(in_time))
    period = Window.partitionBy("gym_name", "period")
    return numbered.select(
        "gym_name", "day", "width",
        F.min("day").over(period).alias("period_start"), F.max("day").over(period).alias("period_end"),
    )


def by_layout_period(log: DataFrame, layouts: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Readings of all rows with an occupancy, each read by the layout that held in its period.

    In periods of single values every row is one reading of the zone
    ``occupancy``; otherwise it is split by the gym's zone layout.
    """
    rows = rows_with_values(log, layouts).withColumn("day", F.to_date("ts"))
    days = layout_days(rows) if days is None else days
    whole = F.array(F.lit("occupancy"))
    placed = rows.join(days, ["gym_name", "day"]).withColumns({
        "zone_names": F.when(F.col("width") == 1, whole).otherwise(F.col("zone_names")),
        "zone_values": F.when(F.col("width") == 1, split_packed(F.col("occupancy"), whole)).otherwise(F.col("zone_values")),
    })
    return one_row_per_zone(placed, "period_start", "period_end").select(
        "site", "zone", "ts", "occupancy", "ingest_seq", "period_start", "period_end")


def rows_with_values(log: DataFrame, layouts: DataFrame) -> DataFrame:
    """Typed history rows that have an occupancy and a time."""
    return typed_rows(split_zones(log.where("occupancy IS NOT NULL"), layouts)).where("ts IS NOT NULL")
