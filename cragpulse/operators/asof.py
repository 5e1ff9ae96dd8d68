"""The latest fact known at a moment, for any number of moments at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(rows: DataFrame, facts: DataFrame, key: str, moment: str, at: str, known: str) -> DataFrame:
    """``rows`` with ``known``: the fact of the same key with the greatest ``at`` not after ``moment``, or null.

    ``facts`` has one row per key and time, and the column ``known``. Rows and
    facts are put in order within each key and date; what was known before a
    date enters it as its first fact. So no task gets more than one key's date,
    and a key's dates as one row each.
    """
    kept = F.struct(*rows.columns)
    events = facts.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_kind"), F.col(known).alias("_fact"),
        F.lit(None).cast(rows.select(kept.alias("r")).schema["r"].dataType).alias("_row"),
    ).unionByName(rows.select(
        F.col(key).alias("_key"), F.col(moment).alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(facts.schema[known].dataType).alias("_fact"), kept.alias("_row"),
    )).withColumn("_day", F.to_date("_at"))
    days = events.groupBy("_key", "_day").agg(F.max_by("_fact", F.when(F.col("_kind") == 0, F.col("_at"))).alias("_fact"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "_key", F.col("_day").cast("timestamp_ntz").alias("_at"), F.lit(-1).alias("_kind"),
        F.last("_fact", ignorenulls=True).over(earlier).alias("_fact"),
        F.lit(None).cast(events.schema["_row"].dataType).alias("_row"), "_day")
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.unionByName(carried).withColumn("_fact", F.last("_fact", ignorenulls=True).over(so_far))
    return found.where("_kind = 1").select("_row.*", F.col("_fact").alias(known))
