"""Rebuild the stored history from landed responses, for instance after an extractor was corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.plans.ingest import IngestInputs, ingest_batch
from cragpulse.sources import history
from cragpulse.sources.dated import READINGS, DatedTable
from cragpulse.sources.tables import TableSet

COLUMNS = ["site", "zone", "ts", "occupancy", "waiting", "weather_temp", "weather_status", "ingest_seq", "source"]


def backfill_history(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One whole reading per gym and time: a landed one if there is any, else a stored one.

    Among several the greatest ``ingest_seq`` wins; zones of different readings
    never mix. ``waiting`` is that of the newest stored reading, because
    responses don't carry it. Rows of an earlier rebuild keep their ``source``.
    """
    label = F.col("source") if "source" in stored.columns else F.lit("stored")
    old = stored.withColumn("source", label).select(*COLUMNS, F.lit(0).alias("rank"))
    new = landed.withColumns({"waiting": F.lit(None).cast("double"), "source": F.lit("landed")}).select(
        *COLUMNS, F.lit(1).alias("rank"))
    zones = F.struct("zone", "occupancy", "weather_temp", "weather_status", "source")
    whole = old.unionByName(new).groupBy("site", "ts", "rank", "ingest_seq").agg(
        F.collect_set(zones).alias("zones"), F.max("waiting").alias("waiting"))
    newest = whole.groupBy("site", "ts").agg(
        F.max_by(F.struct("ingest_seq", "zones"), F.struct("rank", "ingest_seq")).alias("r"),
        F.max_by("waiting", F.when(F.col("rank") == 0, F.col("ingest_seq"))).alias("waiting"))
    return newest.select("site", "ts", "waiting", "r.ingest_seq", F.inline("r.zones")).select(*COLUMNS)


def run_backfill(spark: SparkSession, tables_dir: str, history_path: str, start_utc=None, end_utc=None) -> DataFrame:
    """Entry point: rebuild the history table from the runs started in [start_utc, end_utc), by default all.

    The table at ``history_path`` is partitioned by local date and replaced
    whole or not at all; where there is none yet, the stored log is rebuilt.
    """
    tables = TableSet(spark, tables_dir)
    table = DatedTable(spark, history_path, T.StructType([*READINGS.fields, T.StructField("source", T.StringType())]))
    if table.days():
        stored = table.read()
    else:
        stored = history.load_history(tables.occupancy_log(), tables.zone_layouts())
    landed = ingest_batch(IngestInputs.from_tables(tables, start_utc, end_utc))
    rebuilt = backfill_history(stored, landed)
    table.replace(rebuilt)
    return table.read().select(*COLUMNS)
