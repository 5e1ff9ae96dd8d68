"""Weekday profile maintained by a streaming aggregation over the history log.

History rows are parsed and split per zone row by row (the zone-layout match
is a broadcast join with the static layout table), then folded into exact
per-group sums and counts held in Spark's checkpointed state store. Every
micro-batch writes the complete aggregate as a new snapshot keyed by the
batch id; the profile is the newest snapshot. Because sums are exact
decimals, the result does not depend on how rows are split into batches or on
their order, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cragpulse.operators.profiles import exact_mean, profile_partials
from cragpulse.sources.history import load_history
from cragpulse.sources.sinks import latest_snapshot, write_snapshot
from cragpulse.sources.tables import OCCUPANCY_LOG_SCHEMA, TableSet
from cragpulse.streaming.ingest import FILES_PER_BATCH, file_stream


class StreamingProfile:
    def __init__(self, spark: SparkSession, tables: TableSet, work_dir: str, log_path: str | None = None):
        self.spark = spark
        self.tables = tables
        self.log_path = log_path or tables.path("occupancy_log")
        self.work_dir = work_dir.rstrip("/")
        self.snapshots = f"{self.work_dir}/snapshots"
        self.checkpoint = f"{self.work_dir}/_checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        write_snapshot(self.spark, batch, self.snapshots, f"{batch_id:012d}")

    def start(self, max_files_per_trigger: int = FILES_PER_BATCH):
        log = file_stream(self.spark, self.log_path, OCCUPANCY_LOG_SCHEMA, max_files_per_trigger)
        partials = profile_partials(load_history(log, self.tables.zone_layouts()))
        return (
            partials.writeStream.outputMode("complete")
            .foreachBatch(self._write)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def profile(self) -> DataFrame:
        """The weekday profile from the newest snapshot."""
        path = latest_snapshot(self.spark, self.snapshots)
        if path is None:
            return self.spark.createDataFrame(
                [], "site string, zone string, weekday int, hhmm string, mean_occupancy double, n bigint")
        latest = self.spark.read.parquet(path)
        return latest.select(
            "site", "zone", "weekday", "hhmm",
            exact_mean().alias("mean_occupancy"), "n",
        )


def run_profile_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingProfile:
    """Fold every history row landed so far into the profile, then stop."""
    job = StreamingProfile(spark, TableSet(spark, tables_dir), work_dir)
    job.start(max_files_per_trigger).awaitTermination()
    return job
