"""Row-level and per-series operators over typed readings.

Filters keep rows unchanged; per-key picks (dedupe, latest) are aggregations
with ``max_by`` so they combine map-side and never collect a group in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators.positions import number_in_order

MEASURES = ("occupancy", "weather_temp", "weather_status")
_POSITIONS_AT_ONCE = 10_000


def _last_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Last written reading per (site, zone, ts): greatest ingest_seq wins."""
    return _last_by(readings, ["site", "zone", "ts"], ["ingest_seq"])


def latest_reading(readings: DataFrame) -> DataFrame:
    """Newest reading per (site, zone): greatest ts, then greatest ingest_seq."""
    return _last_by(readings, ["site", "zone"], ["ts", "ingest_seq"])


def filter_opening_hours(readings: DataFrame, start: str = "07:00", end: str = "23:00",
                         ts_col: str = "ts") -> DataFrame:
    """Rows whose time of day lies in [start, end], both included; seconds ignored."""
    a, b = ts_fn.check_hours(start, end)
    return readings.filter(ts_fn.minute_of_day(F.col(ts_col)).between(a, b))


def filter_site_day(readings: DataFrame, site: str, day: date) -> DataFrame:
    """One gym's rows on one local date, without the site and weather columns."""
    return readings.filter(
        (F.col("site") == F.lit(site)) & (F.to_date("ts") == F.lit(day))
    ).select("ts", "zone", "occupancy", "waiting", "ingest_seq")


def filter_weekday(readings: DataFrame, weekday: int) -> DataFrame:
    """Rows on one weekday (Monday 0) over all history."""
    if not 0 <= weekday <= 6:
        raise ValueError(f"weekday must be 0..6, got {weekday}")
    return readings.filter(ts_fn.weekday_number(F.col("ts")) == weekday)


def filter_site_weekday(readings: DataFrame, site: str, weekday: int = 0) -> DataFrame:
    """One gym's rows on one absolute weekday (Monday 0) over all history."""
    return filter_weekday(readings.filter(F.col("site") == F.lit(site)), weekday)


def busiest_site_latest_day(readings: DataFrame) -> DataFrame:
    """One row: the site with the most rows (ties: smallest name) and its latest date."""
    per_site = readings.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.to_date("ts")).alias("day")
    )
    best = per_site.agg(
        F.min_by(F.struct("site", "day"), F.struct((-F.col("n")).alias("neg_n"), "site")).alias("b")
    )
    return best.select(F.col("b.site").alias("site"), F.col("b.day").alias("day"))


def filter_recent_days(readings: DataFrame, as_of: date | None = None, days: int = 30) -> DataFrame:
    """Rows whose local date lies in [as_of - days, as_of]; default as_of = latest date."""
    d = F.to_date("ts")
    if as_of is None:
        bound = readings.select(F.max(d)).scalar()
    else:
        bound = F.lit(as_of)
    return readings.filter(d.between(F.date_sub(bound, days), bound))


def drop_incomplete_rows(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """Rows with no null in any of the named measure columns."""
    return readings.dropna(subset=list(measures))


def order_readings(readings: DataFrame) -> DataFrame:
    """All rows numbered from 1 by ts, then site and zone, then ingest_seq."""
    cols = readings.select("site", "zone", "ts", "occupancy", "ingest_seq")
    numbered = number_in_order(cols, ["ts", "site", "zone", "ingest_seq"], "pos")
    return numbered.select("pos", "site", "zone", "ts", "occupancy", "ingest_seq")


def day_series(readings: DataFrame) -> DataFrame:
    """Each gym's curve per local date: HH:MM and occupancy in time order, per zone.

    Repeated rows are counted first, so what a day's window orders is bounded
    by the day's different readings; each is then repeated with its positions.
    """
    keys = ["site", "day", "zone", "ts", "ingest_seq", "occupancy"]
    counted = readings.withColumn("day", F.to_date("ts")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("site", "day", "zone").orderBy("ts", "ingest_seq", "occupancy")
    last = F.sum("_n").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counted.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    # In two steps, so that no list of positions grows with the number of copies.
    step = F.lit(_POSITIONS_AT_ONCE)
    blocks = placed.withColumn("_from", F.explode(F.sequence("_first", "_last", step)))
    upper = F.least(F.col("_from") + step - 1, F.col("_last"))
    return blocks.select(
        "site", "day", ts_fn.hhmm(F.col("ts")).alias("hhmm"), "zone", "occupancy", "ingest_seq",
        F.explode(F.sequence("_from", upper)).alias("pos"),
    ).withColumn("pos", F.col("pos").cast("int"))


def unpivot_series(zoned: DataFrame) -> DataFrame:
    """Long rows of (time, gym, run, zone name, occupancy) from split history rows."""
    return zoned.select(
        "time", "gym_name", "run_id",
        F.posexplode(F.arrays_zip(F.col("zone_names").alias("name"),
                                  F.col("zone_values").alias("occupancy"))).alias("_i", "_z"),
    ).select("time", "gym_name", "run_id", F.col("_z.name").alias("name"),
             F.col("_z.occupancy").alias("occupancy"))


def calendar_features(readings: DataFrame) -> DataFrame:
    """Weekday number and name, HH:MM and decimal hour per distinct reading time."""
    times = readings.select("ts").distinct()
    return times.select(
        "ts",
        ts_fn.weekday_number(F.col("ts")).alias("weekday"),
        ts_fn.weekday_name(F.col("ts")).alias("weekday_name"),
        ts_fn.hhmm(F.col("ts")).alias("hhmm"),
        ts_fn.decimal_hour(F.col("ts")).alias("decimal_hour"),
    )


def next_slot_times(readings: DataFrame, step_minutes: int = ts_fn.SLOT_MINUTES) -> DataFrame:
    """Each distinct reading time and the next slot at or after it."""
    times = readings.select("ts").distinct()
    return times.select("ts", ts_fn.next_slot(F.col("ts"), step_minutes).alias("next_ts"))
