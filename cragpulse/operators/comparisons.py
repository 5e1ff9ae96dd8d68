"""Reports that set a gym's readings against something: its usual day, its zones, its neighbours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators.positions import number_in_order
from cragpulse.operators.profiles import mean_parts, weekday_profile
from cragpulse.operators.series import dedupe_readings


def day_against_usual(readings: DataFrame, day: date | None = None) -> DataFrame:
    """A gym's curve on each date beside its usual curve for that weekday.

    Every time of day of the usual curve has a row, also where the date has no
    reading. ``day`` picks one date; the usual curve rests on all ``readings``.
    """
    dated = readings.withColumn("day", F.to_date("ts"))
    shown = dated if day is None else dated.filter(F.col("day") == F.lit(day))
    days = shown.select("site", "zone", "day", ts_fn.weekday_number(F.col("day")).alias("weekday")).distinct()
    usual = weekday_profile(readings).select("site", "zone", "weekday", "hhmm", F.col("mean_occupancy").alias("usual"))
    read = dedupe_readings(shown.drop("day")).select(
        "site", "zone", F.to_date("ts").alias("day"), ts_fn.hhmm(F.col("ts")).alias("hhmm"), "occupancy")
    beside = days.join(usual, ["site", "zone", "weekday"]).join(read, ["site", "zone", "day", "hhmm"], "left")
    return beside.select("site", "zone", "day", "hhmm", "occupancy", "usual",
                         (F.col("occupancy") - F.col("usual")).alias("difference"))


def zone_share(readings: DataFrame) -> DataFrame:
    """Each zone's share of its gym's summed occupancy at every reading time.

    Null when a zone of that time has no value or all are 0. A window holds
    the zones of one gym at one time, so it stays as small as a zone layout.
    """
    together = Window.partitionBy("site", "ts")
    whole = F.count("occupancy").over(together) == F.count(F.lit(1)).over(together)
    total = F.sum("occupancy").over(together)
    return dedupe_readings(readings).select(
        "site", "zone", "ts", "occupancy",
        F.when(whole, F.try_divide(F.col("occupancy"), total)).alias("share"),
    )


def feed_outages(readings: DataFrame, start: str = "07:00", end: str = "23:00") -> DataFrame:
    """Runs of slots that a gym lacks while other gyms were read, between its first and last reading.

    Slots that some gym has are numbered in time order, so a silent stretch is
    a jump in the numbers of a gym's own slots, over nights and days as well.
    """
    first, last = ts_fn.check_hours(start, end)
    slots = readings.select("site", ts_fn.snap_to_slot(F.col("ts")).alias("slot")).filter(
        ts_fn.minute_of_day(F.col("slot")).between(first, last)).distinct()
    collected = number_in_order(slots.select("slot").distinct(), ["slot"], "n")
    before = F.lag("n").over(Window.partitionBy("site").orderBy("n"))
    jumps = slots.join(collected, "slot").select("site", "n", before.alias("before")).filter("n - before > 1")
    opening = collected.select((F.col("n") - 1).alias("before"), F.col("slot").alias("first_slot"))
    closing = collected.select((F.col("n") + 1).alias("n"), F.col("slot").alias("last_slot"))
    return jumps.join(opening, "before").join(closing, "n").select(
        "site", "first_slot", "last_slot", (F.col("n") - F.col("before") - 1).alias("missed_slots"))


def quietest_gym_in_town(readings: DataFrame, gyms: DataFrame) -> DataFrame:
    """Per town, weekday and time of day, the gym that is usually emptiest.

    A gym's reading is the mean of its zones; readings without a value above 0
    mean closed or unreadable and are left out. Sums are exact, so equal gyms
    tie whatever the order of rows; ties go to the first name.
    """
    per_time = dedupe_readings(readings).groupBy("site", "ts").agg(
        F.avg("occupancy").alias("value"), F.max("occupancy").alias("highest")).filter("highest > 0")
    usual = per_time.groupBy(
        "site", ts_fn.weekday_number(F.col("ts")).alias("weekday"),
        ts_fn.hhmm(ts_fn.snap_to_slot(F.col("ts"))).alias("hhmm"),
    ).agg(*mean_parts(F.col("value")))
    exact = F.when(F.col("n_exact") == F.col("n"), F.col("exact_sum").cast("double") / F.col("n"))
    usual = usual.withColumn("occupancy", F.coalesce(exact, "plain_mean"))
    towns = gyms.select(F.col("gym_name").alias("site"), F.trim("location").alias("town"))
    best = usual.join(towns, "site").groupBy("town", "weekday", "hhmm").agg(
        F.min(F.struct("occupancy", "site")).alias("best"), F.count(F.lit(1)).alias("n_gyms"))
    return best.select("town", "weekday", "hhmm", "best.site", "best.occupancy", "n_gyms")
