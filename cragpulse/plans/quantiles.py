"""Occupancy quantiles of any range of dates, from one small summary per gym zone and date.

A summary is a mergeable quantile sketch with the number of its readings. The
readings themselves are never read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.sources.dated import DatedTable

#: Size of a sketch; a rank is then off by about 0.3 % of the readings.
SKETCH_SIZE = 1000

SUMMARY = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
])


def summaries(spark: SparkSession, path: str) -> DatedTable:
    """The table of daily summaries, with one folder for each month."""
    return DatedTable(spark, path, SUMMARY)


def summarize_days(readings: DataFrame) -> DataFrame:
    """One summary of the occupancy per gym, zone and local date."""
    return readings.where("occupancy IS NOT NULL").groupBy("site", "zone", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("occupancy", F.lit(SKETCH_SIZE)).alias("sketch"))


def write_summaries(readings: DataFrame, table: DatedTable, batch_id: str | None = None) -> None:
    """Add the summaries of readings; several summaries of a date are joined when a range is asked for."""
    table.append(summarize_days(readings), batch_id, day=F.trunc("date", "month"))


def _merged(days: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    ranges = days.groupBy("site", "zone", first_day.alias("first_day"), last_day.alias("last_day")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return ranges.select("site", "zone", "first_day", "last_day", "n", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("p50", 0.5), ("p90", 0.9))))


def quantiles_between(table: DatedTable, first: date, last: date) -> DataFrame:
    """Median and 90th percentile per gym zone over the dates from ``first`` to ``last``, both included."""
    days = table.read(first.replace(day=1), last).where(F.col("date").between(F.lit(first), F.lit(last)))
    return _merged(days, F.lit(first), F.lit(last))


def quantiles_by_month(table: DatedTable) -> DataFrame:
    """The same for every calendar month."""
    return _merged(table.read(), F.trunc("date", "month"), F.last_day("date"))
