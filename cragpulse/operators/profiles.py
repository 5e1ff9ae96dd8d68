"""Aggregates over readings: weekday profiles, quantiles and site listings.

Every aggregate here is a hash aggregation with a map-side partial step, so a
gym that holds a large share of the rows only adds partial sums per task and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators.positions import number_in_order

# Sums are exact decimals, so that a mean, and its half-even rounding, does not
# depend on the order in which rows are added.
_EXACT = "decimal(38,16)"


def mean_parts(value: Column) -> list[Column]:
    """Aggregates from which ``exact_mean`` gives the rounded mean, and ``n``, the non-null values."""
    exact = value.try_cast(_EXACT)
    return [
        F.try_sum(exact).alias("exact_sum"),
        F.count(exact).alias("n_exact"),
        F.avg(value).alias("plain_mean"),
        F.count(value).alias("n"),
    ]


def exact_mean() -> Column:
    """Mean rounded half to even, from ``mean_parts``; null when there is no value.

    Groups with a value or sum too large for an exact decimal use the mean of doubles.
    """
    n = F.col("n").cast("decimal(20,0)")
    rest = F.pmod("exact_sum", n)
    whole = F.round(F.try_divide(F.col("exact_sum") - rest, n), 0).cast("decimal(23,0)")
    up = (rest + rest > n) | ((rest + rest == n) & (F.pmod(whole, F.lit(2)) == 1))
    exact = (whole + up.cast("int")).cast("double")
    fits = (F.col("n_exact") == F.col("n")) & F.col("exact_sum").isNotNull()
    return F.when(F.col("n") > 0, F.when(fits, exact).otherwise(F.bround("plain_mean", 0)))


def with_profile_keys(readings: DataFrame) -> DataFrame:
    return readings.withColumn("weekday", ts_fn.weekday_number(F.col("ts"))).withColumn(
        "hhmm", ts_fn.hhmm(F.col("ts"))
    )


def profile_partials(readings: DataFrame) -> DataFrame:
    """Exact occupancy sums and counts per (site, zone, weekday, hhmm)."""
    keyed = with_profile_keys(readings)
    return keyed.groupBy("site", "zone", "weekday", "hhmm").agg(*mean_parts(F.col("occupancy")))


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Mean occupancy per gym, zone, weekday (Monday 0) and HH:MM, rounded half-even."""
    parts = profile_partials(readings)
    return parts.select(
        "site", "zone", "weekday", "hhmm",
        exact_mean().alias("mean_occupancy"), "n",
    )


def weekday_zone_profile(zoned: DataFrame) -> DataFrame:
    """Per gym, weekday and HH:MM, the rounded mean of each layout zone, in layout order.

    ``zoned`` is the split history (``split_zones``) with a parsed ``ts``.
    """
    keyed = with_profile_keys(zoned.filter(F.col("ts").isNotNull()))
    per_zone = keyed.select(
        F.col("gym_name").alias("site"), "weekday", "hhmm", "zone_names",
        F.posexplode("zone_values").alias("i", "v"),
    )
    sums = per_zone.groupBy("site", "weekday", "hhmm", "zone_names", "i").agg(*mean_parts(F.col("v")))
    means = sums.withColumn("m", exact_mean())
    return means.groupBy("site", "weekday", "hhmm").agg(
        F.first("zone_names").alias("zones"),
        F.array_sort(F.collect_list(F.struct("i", "m"))).alias("_ms"),
    ).select(
        "site", "weekday", "hhmm", "zones",
        F.transform("_ms", lambda s: s["m"]).alias("means"),
    )


def weekday_profile_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per gym, zone, weekday and HH:MM.

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error
    stays within ``n / accuracy`` however large a group grows.
    """
    keyed = with_profile_keys(readings)
    agg = keyed.groupBy("site", "zone", "weekday", "hhmm").agg(
        F.count("occupancy").alias("n"),
        F.percentile_approx("occupancy", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "site", "zone", "weekday", "hhmm", "n",
        F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"),
    )


def list_sites(log: DataFrame, gyms: DataFrame) -> DataFrame:
    """Distinct gyms with history, numbered in binary order, and catalogue membership."""
    names = log.select(F.col("gym_name").alias("site")).filter(F.col("site").isNotNull()).distinct()
    catalog = gyms.select(F.col("gym_name").alias("site"), F.lit(True).alias("in_catalog"))
    n_catalog = gyms.select(F.count(F.lit(1))).scalar()
    flagged = names.join(catalog.dropDuplicates(["site"]), "site", "left").withColumn(
        "in_catalog", F.coalesce("in_catalog", F.lit(False))
    )
    numbered = number_in_order(flagged, ["site"], "pos")
    return numbered.select(
        "site", F.col("pos").cast("int").alias("pos"), "in_catalog", n_catalog.alias("catalog_sites")
    )


def recent_site_days(recent: DataFrame) -> DataFrame:
    """Rows and distinct times per (site, local date) of already-filtered readings."""
    return recent.groupBy("site", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ts").alias("n_times")
    )


def occupancy_by_weather(readings: DataFrame) -> DataFrame:
    """Rounded mean occupancy per gym, zone and weather state, with the reading count."""
    known = readings.filter(F.col("weather_status").isNotNull())
    agg = known.groupBy("site", "zone", "weather_status").agg(*mean_parts(F.col("occupancy")))
    return agg.select("site", "zone", "weather_status", exact_mean().alias("mean_occupancy"), "n")


def busiest_slots(profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` weekday slots with the highest mean occupancy per gym and zone.

    Ranked within each (site, zone) series, whose profile holds at most one
    row per weekday and time of day; ties go to the earlier weekday and time.
    """
    w = Window.partitionBy("site", "zone").orderBy(F.col("mean_occupancy").desc(), "weekday", "hhmm")
    ranked = profile.filter(F.col("mean_occupancy").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "site", "zone", F.col("rank").cast("int").alias("rank"), "weekday", "hhmm", "mean_occupancy", "n")
