"""The ingest job: landed payloads and weather attempts to slot-stamped readings.

A collector run visits every gym; its slot is the run start in Berlin time
snapped to :00, :20 or :40 within the hour. Runs whose slot lies outside
opening hours are not stored. For stored runs, each gym's extractor yields
zone values; unreadable gyms are quarantined with a reason instead of being
stored as 0, all-zero readings are dropped, values are named by the gym's
zone layout, and the weather of the gym's location for that run is attached.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.functions import numbers
from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators import extract as ex
from cragpulse.operators.layouts import attach_layout
from cragpulse.operators.weather import normalize_weather
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.tables import TableSet, tasks_for

INGEST_START = "07:00"
INGEST_END = "23:00"
READING_COLUMNS = ["site", "zone", "ts", "occupancy", "weather_temp", "weather_status", "ingest_seq"]


class IngestInputs:
    """The landed tables one ingest reads, and the results its reports share."""

    def __init__(self, payloads: DataFrame, weather_obs: DataFrame, gyms: DataFrame,
                 routes: DataFrame, layouts: DataFrame, added: Sequence[ex.AddedExtractor] = ()):
        self.payloads = payloads
        self.weather_obs = weather_obs
        self.gyms = gyms
        self.routes = routes
        self.layouts = layouts
        self.added = tuple(added)

    @classmethod
    def from_tables(cls, tables: TableSet, start_utc=None, end_utc=None,
                    added: Sequence[ex.AddedExtractor] = ()) -> "IngestInputs":
        """Read the landed tables, optionally only runs started in [start_utc, end_utc)."""
        payloads, weather = tables.payloads(), tables.weather_obs()
        if start_utc is not None:
            payloads = payloads.filter(F.col("run_started_at") >= F.lit(start_utc).cast("timestamp_ntz"))
            weather = weather.filter(F.col("run_started_at") >= F.lit(start_utc).cast("timestamp_ntz"))
        if end_utc is not None:
            payloads = payloads.filter(F.col("run_started_at") < F.lit(end_utc).cast("timestamp_ntz"))
            weather = weather.filter(F.col("run_started_at") < F.lit(end_utc).cast("timestamp_ntz"))
        return cls(payloads, weather, tables.gyms(), tables.routes(), tables.zone_layouts(), added)

    def stored_runs(self) -> "IngestInputs":
        """The same inputs without the responses of runs that aren't stored, so none of them is parsed."""
        slot = ts_fn.snap_to_slot(ts_fn.to_local_time(F.col("run_started_at")))
        return IngestInputs(self.payloads.filter(in_ingest_hours(slot)), self.weather_obs, self.gyms,
                            self.routes, self.layouts, self.added)

    def read_gyms(self) -> DataFrame:
        """Every gym and run with its slot, zone layout, location and extraction result."""
        gyms = attach_layout(self.gyms.select("gym_name", "location", "scraper"), self.layouts, "gym_name")
        endpoints = ex.gym_endpoints(self.gyms, self.routes, self.added)
        tasks = tasks_for(self.payloads)
        parsed = ex.parsed_responses(self.payloads, endpoints, self.added, tasks)
        return ex.read_gyms(slots_of_runs(self.payloads), gyms.withColumnRenamed("zones", "layout"),
                            endpoints, parsed, tasks, self.added)

    def dispatched(self) -> DataFrame:
        return ex.dispatch_extractors(self.read_gyms())

    def weather(self) -> DataFrame:
        return normalize_weather(self.weather_obs)

    def runs(self) -> DataFrame:
        return run_slots(self.payloads)


def in_ingest_hours(slot: Column, start: str = INGEST_START, end: str = INGEST_END) -> Column:
    """Whether a slot's time of day is one that the ingest stores."""
    a, b = ts_fn.check_hours(start, end)
    return ts_fn.minute_of_day(slot).between(a, b)


def slots_of_runs(payloads: DataFrame, start: str = INGEST_START, end: str = INGEST_END) -> DataFrame:
    """Per run: its start in UTC and Berlin time, its slot and whether that is stored."""
    runs = payloads.groupBy("run_id").agg(F.min("run_started_at").alias("run_started_at"))
    local = runs.withColumn("local_ts", ts_fn.to_local_time(F.col("run_started_at")))
    slotted = local.withColumn("slot_ts", ts_fn.snap_to_slot(F.col("local_ts")))
    return slotted.withColumn("stored", in_ingest_hours(F.col("slot_ts"), start, end))


def run_slots(payloads: DataFrame, start: str = INGEST_START, end: str = INGEST_END) -> DataFrame:
    """Per run: Berlin local start, slot, whether the slot is stored, runs per slot."""
    runs = slots_of_runs(payloads, start, end)
    per_slot = runs.groupBy("slot_ts").agg(F.count(F.lit(1)).cast("int").alias("runs_in_slot"))
    return runs.join(per_slot, "slot_ts").select(
        "run_id", "run_started_at", "local_ts", "slot_ts", "stored", "runs_in_slot"
    )


def _with_weather(read: DataFrame, inputs: IngestInputs) -> DataFrame:
    weather = inputs.weather().select("run_id", "location", "weather_temp", "weather_status")
    return read.join(weather, ["run_id", "location"], "left")


def ingest_readings(inputs: IngestInputs) -> DataFrame:
    """Readings with the zone's index in the layout kept (for re-packing)."""
    kept = inputs.stored_runs().read_gyms().filter(F.col("stored") & ex.has_reading())
    n = F.least(F.size("layout"), F.size("zones"))
    return _with_weather(kept, inputs).select(
        "site", "slot_ts", "run_id", "weather_temp", "weather_status",
        F.posexplode(F.arrays_zip(F.slice("layout", 1, n).alias("zone"),
                                  F.slice("zones", 1, n).alias("value"))).alias("zone_idx", "z"),
    ).select(
        "site",
        F.col("z.zone").alias("zone"),
        F.col("slot_ts").alias("ts"),
        F.col("z.value").alias("occupancy"),
        "weather_temp", "weather_status",
        F.col("run_id").alias("ingest_seq"),
        "zone_idx",
    )


def ingest_batch(inputs: IngestInputs) -> DataFrame:
    """One reading per (gym, zone, stored run), stamped with the run's Berlin slot."""
    return ingest_readings(inputs).select(*READING_COLUMNS)


def extraction_quarantine(inputs: IngestInputs) -> DataFrame:
    """Unreadable gyms of stored runs, with the reason and the run's slot."""
    failed = inputs.stored_runs().read_gyms().filter(F.col("stored") & ~F.col("parse_ok"))
    return failed.select("site", "run_id", "scraper", "reason", "slot_ts")


def unreadable(spark: SparkSession, path: str) -> DatedTable:
    """The table of gym runs set aside because they could not be read, by date of their slot."""
    return DatedTable(spark, path, T.StructType([
        T.StructField("site", T.StringType()), T.StructField("run_id", T.LongType()),
        T.StructField("scraper", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("slot_ts", T.TimestampNTZType())]))


def ingest_run_summary(inputs: IngestInputs) -> DataFrame:
    """Per run: slot, stored flag, gyms read, failed and empty, readings written."""
    read = _with_weather(inputs.read_gyms(), inputs)
    written = F.when(F.col("stored") & ex.has_reading(), F.greatest(F.least(F.size("layout"), F.size("zones")), F.lit(0)))
    per_run = read.withColumn("_written", F.coalesce(written, F.lit(0))).groupBy("run_id", "slot_ts", "stored").agg(
        F.count_if("parse_ok").alias("gyms_ok"),
        F.count_if(~F.col("parse_ok")).alias("gyms_failed"),
        F.count_if(F.col("parse_ok") & ~ex.has_reading()).alias("gyms_empty"),
        F.sum("_written").alias("readings"),
        F.sum(F.when(F.col("weather_status").isNull(), F.col("_written")).otherwise(0)).alias("weather_missing"),
    )
    counts = ("gyms_ok", "gyms_failed", "gyms_empty", "readings", "weather_missing")
    return per_run.select("run_id", "slot_ts", "stored", *[F.col(c).cast("int").alias(c) for c in counts])


def as_history_rows(inputs: IngestInputs) -> DataFrame:
    """Ingested readings packed back into the stored history's raw row format."""
    r = ingest_readings(inputs)
    packed = r.groupBy("site", "ingest_seq", "ts", "weather_temp", "weather_status").agg(
        F.array_sort(F.collect_list(F.struct("zone_idx", "occupancy"))).alias("_z")
    )
    return packed.select(
        ts_fn.format_log_time(F.col("ts")).alias("time"),
        F.col("site").alias("gym_name"),
        F.array_join(F.transform("_z", lambda z: numbers.format_number(z["occupancy"])), "/", "").alias("occupancy"),
        F.col("weather_temp").cast("int").alias("weather_temp"),
        "weather_status",
        F.lit(None).cast("double").alias("waiting"),
        F.col("ingest_seq").alias("run_id"),
    )


def merge_history(log: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """All stored history rows plus the batch rows, as a bag, columns by name."""
    cols = ["time", "gym_name", "occupancy", "weather_temp", "weather_status", "waiting", "run_id"]
    return log.select(*cols).unionByName(batch_rows.select(*cols))


def run_ingest(spark: SparkSession, tables_dir: str, readings_path: str, quarantine_path: str,
               start_utc=None, end_utc=None, added: Sequence[ex.AddedExtractor] = (),
               batch_id: str | None = None) -> DataFrame:
    """Entry point: ingest runs started in [start_utc, end_utc) and append the results.

    Readings are appended to a table partitioned by local date; unreadable
    gyms of stored runs go to their own quarantine table. A batch is appended
    once: its id is ``batch_id`` or, with both ends given, follows from them,
    and a repeated call leaves the tables as they are. Returns the batch.
    """
    inputs = IngestInputs.from_tables(TableSet(spark, tables_dir), start_utc, end_utc, added)
    if batch_id is None and start_utc is not None and end_utc is not None:
        batch_id = re.sub(r"\W", "", f"{start_utc}_{end_utc}")
    batch = ingest_batch(inputs)
    DatedTable(spark, readings_path).append(batch.withColumn("waiting", F.lit(None).cast("double")), batch_id)
    unreadable(spark, quarantine_path).append(extraction_quarantine(inputs), batch_id, day="slot_ts")
    return batch
