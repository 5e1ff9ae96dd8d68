"""Weather attempts to one observation per collector run and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn


def normalize_weather(weather_obs: DataFrame) -> DataFrame:
    """First successful attempt per (run, location); nulls when none succeeded.

    Temperature is rounded half-even to an integer. Re-delivered copies of an
    attempt are identical, so taking the minimum attempt and counting
    distinct attempt numbers already ignores them: one aggregation, no
    separate de-duplication shuffle.
    """
    ok_attempt = F.when(F.col("ok"), F.col("attempt"))
    agg = weather_obs.groupBy("run_id", "location").agg(
        F.min_by(F.struct("temp_c", "status"), ok_attempt).alias("w"),
        F.min(ok_attempt).alias("_first_ok"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
    )
    found = F.col("_first_ok").isNotNull()
    return agg.select(
        "run_id", "location",
        F.when(found, F.bround(F.col("w.temp_c"), 0) + F.lit(0.0)).alias("weather_temp"),
        F.when(found, F.col("w.status")).alias("weather_status"),
        "attempts",
    )


def attach_weather(pairs: DataFrame, weather: DataFrame) -> DataFrame:
    """Each (gym, run) with the normalized weather of the gym's exact location."""
    w = weather.select("run_id", "location", "weather_temp", "weather_status")
    return pairs.join(w, ["run_id", "location"], "left").select(
        "site", "run_id", "location", "weather_temp", "weather_status"
    )


def weather_failures(weather_obs: DataFrame) -> DataFrame:
    """Per location and UTC date: runs, runs that never found weather, attempts.

    Re-delivered attempts share their ``obs_id``, so counting distinct ids per
    run de-duplicates inside the same aggregation.
    """
    per_run = weather_obs.groupBy("location", F.to_date("run_started_at").alias("day"), "run_id").agg(
        F.bool_or("ok").alias("found"), F.count_distinct("obs_id").alias("n")
    )
    return per_run.groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("found")).alias("runs_failed"),
        F.sum("n").alias("attempts"),
    )


def restore_weather(readings: DataFrame, gyms: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Readings with missing weather taken from landed lookups of the gym's place in the same slot.

    Weather counts as missing unless both temperature and state are there, and
    both are then replaced together; ``source`` says where they come from.
    Among several runs in a slot the latest counts.
    """
    starts = weather_obs.groupBy("run_id").agg(F.min("run_started_at").alias("started"))
    found = normalize_weather(weather_obs).dropna(subset=["weather_temp", "weather_status"]).join(starts, "run_id")
    landed = found.groupBy(
        F.trim("location").alias("_place"), ts_fn.snap_to_slot(ts_fn.to_local_time(F.col("started"))).alias("_slot")
    ).agg(F.min_by(F.struct("weather_temp", "weather_status"), F.struct(-F.col("run_id"), "location")).alias("_landed"))
    places = gyms.groupBy(F.col("gym_name").alias("site")).agg(F.trim(F.min_by("location", "gym_id")).alias("_place"))
    rows = readings.join(places, "site", "left").withColumn("_slot", ts_fn.snap_to_slot(F.col("ts")))
    stored = F.col("weather_temp").isNotNull() & F.col("weather_status").isNotNull()
    own = F.struct("weather_temp", "weather_status")
    return rows.join(landed, ["_place", "_slot"], "left").withColumn(
        "_weather", F.when(stored, own).otherwise(F.col("_landed"))
    ).select(
        "site", "zone", "ts", "occupancy", "_weather.weather_temp", "_weather.weather_status", "ingest_seq",
        F.when(stored, "stored").when(F.col("_landed").isNotNull(), "landed").alias("source"),
    )
