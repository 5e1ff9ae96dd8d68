"""Continuous ingest with Structured Streaming.

Payloads and weather attempts are read as one stream (a tagged union of the
two landed tables). A run's responses may arrive over several micro-batches
and after rows of later runs, so readings are not emitted row by row.
Instead each micro-batch, in ``foreachBatch``:

1. notes the runs it touches and lands its raw rows in a table laid out by the
   UTC date the run started;
2. recomputes the batch ingest for every run the micro-batch touched, from
   everything landed so far for those runs;
3. puts the result in place of those runs' earlier readings, in a table laid
   out by local date;
4. refreshes the live board (latest reading per site and zone).

Every step looks only at the folders of the dates concerned, however long the
stream has run. Each is committed under the batch's id and skipped on replay,
so a batch replayed after a failure or restart leaves exactly one copy of its
output, in whatever order the rows came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.operators.series import latest_reading
from cragpulse.plans.ingest import READING_COLUMNS, IngestInputs, ingest_batch
from cragpulse.functions import timeslots as ts_fn
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.sinks import latest_snapshot, snapshot_exists, write_snapshot
from cragpulse.sources.tables import PAYLOADS_SCHEMA, WEATHER_OBS_SCHEMA, TableSet

READINGS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("weather_temp", T.DoubleType()),
    T.StructField("weather_status", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_day", T.DateType()),
    T.StructField("p", PAYLOADS_SCHEMA),
    T.StructField("w", WEATHER_OBS_SCHEMA),
])

#: Files of each stream that one micro-batch takes, so that a first start over a long history is done in steps.
FILES_PER_BATCH = 500


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def tagged_union(payloads: DataFrame, weather: DataFrame) -> DataFrame:
    """Both landed streams as one: ``kind``, ``run_id``, ``run_day`` and one filled struct."""
    p_struct = F.struct(*[F.col(f.name) for f in PAYLOADS_SCHEMA.fields])
    w_struct = F.struct(*[F.col(f.name) for f in WEATHER_OBS_SCHEMA.fields])
    p = payloads.select(
        F.lit("payload").alias("kind"), "run_id", F.to_date("run_started_at").alias("run_day"),
        p_struct.alias("p"), F.lit(None).cast(WEATHER_OBS_SCHEMA).alias("w"),
    )
    w = weather.select(
        F.lit("weather").alias("kind"), "run_id", F.to_date("run_started_at").alias("run_day"),
        F.lit(None).cast(PAYLOADS_SCHEMA).alias("p"), w_struct.alias("w"),
    )
    return p.unionByName(w)


class StreamingIngest:
    """Folders and per-batch logic of one continuous ingest."""

    def __init__(self, spark: SparkSession, tables: TableSet, work_dir: str,
                 payloads_path: str | None = None, weather_path: str | None = None):
        self.spark = spark
        self.tables = tables
        self.payloads_path = payloads_path or tables.path("payloads")
        self.weather_path = weather_path or tables.path("weather_obs")
        self.work_dir = work_dir.rstrip("/")
        self.landed = DatedTable(spark, f"{self.work_dir}/landed", LANDED_SCHEMA)
        self.readings = DatedTable(spark, f"{self.work_dir}/readings", READINGS_SCHEMA)
        self.board = f"{self.work_dir}/live_board"
        self.checkpoint = f"{self.work_dir}/_checkpoint"

    # -- per micro-batch -------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bid = f"{batch_id:012d}"
        if snapshot_exists(self.spark, self.board, bid):
            return
        # Only the runs are kept at hand, not the responses: a file may hold any number of them.
        touched = batch.select("run_id", "run_day").distinct().persist()
        try:
            if self.landed.append(batch, bid, day="run_day"):
                self._recompute(touched, bid)
        finally:
            touched.unpersist()

    def _recompute(self, batch_runs: DataFrame, bid: str) -> None:
        """Ingest the runs of the micro-batch again and replace their readings."""
        runs = batch_runs.select("run_id").distinct()
        days = [r["run_day"] for r in batch_runs.select("run_day").distinct().collect()]
        rows = self.landed.read(days=days).join(runs, "run_id", "left_semi")
        payloads = rows.filter(F.col("kind") == "payload").select("p.*")
        weather = rows.filter(F.col("kind") == "weather").select("w.*")
        inputs = IngestInputs(payloads, weather, self.tables.gyms(), self.tables.routes(),
                              self.tables.zone_layouts())
        readings = ingest_batch(inputs).persist()
        try:
            started = F.coalesce("p.run_started_at", "w.run_started_at")
            slots = rows.select(F.to_date(ts_fn.snap_to_slot(ts_fn.to_local_time(started))).alias("day"))
            touched = [r["day"] for r in slots.distinct().collect()]
            others = self.readings.read(days=touched).drop("day").join(
                runs.withColumnRenamed("run_id", "ingest_seq"), "ingest_seq", "left_anti")
            self.readings.replace(others.select(*READING_COLUMNS).unionByName(readings), touched, bid)
            self._refresh_board(readings, runs, bid)
        finally:
            readings.unpersist()

    def _refresh_board(self, readings: DataFrame, runs: DataFrame, bid: str) -> None:
        """New live board: previous board updated with the recomputed runs."""
        fresh = readings.select(*READING_COLUMNS)
        if latest_snapshot(self.spark, self.board) is None:
            write_snapshot(self.spark, latest_reading(fresh), self.board, bid)
            return
        previous = self.live_board()
        run_ids = runs.withColumnRenamed("run_id", "ingest_seq")
        kept = previous.join(run_ids, "ingest_seq", "left_anti")
        # A board row whose run was recomputed without that reading must fall
        # back to the best remaining reading of its (site, zone).
        lost = previous.join(run_ids, "ingest_seq", "left_semi").join(
            fresh.select("site", "zone", "ingest_seq"), ["site", "zone", "ingest_seq"], "left_anti"
        ).select("site", "zone").persist()
        candidates = kept.unionByName(fresh)
        if not lost.isEmpty():
            fallback = self.readings_view().join(run_ids, "ingest_seq", "left_anti").join(
                lost, ["site", "zone"], "left_semi")
            candidates = candidates.unionByName(fallback.select(*READING_COLUMNS))
        try:
            write_snapshot(self.spark, latest_reading(candidates), self.board, bid)
        finally:
            lost.unpersist()

    # -- views ---------------------------------------------------------------------

    def readings_view(self) -> DataFrame:
        """Readings of every run landed so far."""
        return self.readings.read().select(*READING_COLUMNS)

    def live_board(self) -> DataFrame:
        """The newest committed live board (only that version's files are read)."""
        path = latest_snapshot(self.spark, self.board)
        if path is None:
            return self.spark.createDataFrame([], READINGS_SCHEMA)
        return self.spark.read.schema(READINGS_SCHEMA).parquet(path).select(*READING_COLUMNS)

    # -- running the stream ------------------------------------------------------------

    def start(self, max_files_per_trigger: int = FILES_PER_BATCH, processing_time: str | None = None):
        payloads = file_stream(self.spark, self.payloads_path, PAYLOADS_SCHEMA, max_files_per_trigger)
        weather = file_stream(self.spark, self.weather_path, WEATHER_OBS_SCHEMA, max_files_per_trigger)
        writer = tagged_union(payloads, weather).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def run_ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingIngest:
    """Process everything landed so far (restartable from ``work_dir``) and stop."""
    ingest = StreamingIngest(spark, TableSet(spark, tables_dir), work_dir)
    query = ingest.start(max_files_per_trigger)
    query.awaitTermination()
    return ingest
