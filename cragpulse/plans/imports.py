"""Import of what users bring along: a reading history as CSV, a gym catalogue as JSON."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragpulse.sources import history
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.sinks import latest_snapshot, write_snapshot

CATALOG = "site string, url string, location string, extractor string, lat double, lon double"
_ENTRIES = "map<string, struct<url: string, location: string, function: string, lat: double, long: double>>"


def import_history(spark: SparkSession, csv_path: str, layouts: DataFrame, table: DatedTable, quarantine: DatedTable) -> bool:
    """Entry point: add a CSV history, in either stored layout, to the table of readings; False if nothing was new.

    ``csv_path`` names a file, or a folder of files that make up one history.
    It is known by its content, in whatever order the rows come, and added
    once. Rows whose time does not parse go to the quarantine. Text in quotes
    may span lines, so each file is read by one task.
    """
    log = history.read_history_csv(spark, csv_path)
    lines = log.select(F.xxhash64(*sorted(log.columns)).cast("decimal(38,0)").alias("h"))
    rows, total = lines.agg(F.count("h"), F.sum("h")).first()
    batch_id = f"csv{rows}x{abs(total or 0)}{'m' if (total or 0) < 0 else 'p'}"
    if not rows or table.committed(batch_id):
        return False
    for name, kind in (("waiting", "double"), ("run_id", "long")):
        log = log if name in log.columns else log.withColumn(name, F.lit(None).cast(kind))
    readings, unread = history.load_history_with_quarantine(log, layouts)
    quarantine.append(unread, batch_id, day=F.lit(None))
    return table.append(readings, batch_id)


def read_catalog_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Gyms of a JSON catalogue: an object keyed by gym name. Fields that an entry lacks are null."""
    text = spark.read.text(json_path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", _ENTRIES, {"mode": "FAILFAST"})).alias("site", "gym"))
    return entries.select("site", "gym.url", "gym.location", F.col("gym.function").alias("extractor"), "gym.lat", F.col("gym.long").alias("lon"))


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The catalogue as last imported; empty before."""
    newest = latest_snapshot(spark, catalog_path)
    return spark.read.schema(CATALOG).parquet(newest) if newest else spark.createDataFrame([], CATALOG)


def import_catalog(spark: SparkSession, json_path: str, catalog_path: str) -> DataFrame:
    """Entry point: take the gyms of a JSON catalogue into the catalogue table and return it.

    An entry replaces the stored gym of exactly that name as a whole; gyms that
    the file lacks stay. Readers see the old or the new catalogue.
    """
    entries, stored = read_catalog_json(spark, json_path), read_catalog(spark, catalog_path)
    merged = stored.join(entries.select("site"), "site", "left_anti").unionByName(entries)
    write_snapshot(spark, merged, catalog_path, f"{time.time_ns():020}")
    return read_catalog(spark, catalog_path)
