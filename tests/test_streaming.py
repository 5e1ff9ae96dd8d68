"""Streams equal their batch versions however the input is split, delayed or replayed."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import frames
from cragpulse.operators.profiles import weekday_profile
from cragpulse.operators.series import latest_reading
from cragpulse.plans.ingest import IngestInputs, ingest_batch
from cragpulse.sources.history import load_history
from cragpulse.sources.tables import TableSet
from cragpulse.streaming.ingest import StreamingIngest, tagged_union
from cragpulse.streaming.profiles import StreamingProfile

SCALE = "sf0.001"


def _chunks(src: str, dst: str, pieces: int, seed: int, repeat: float = 0.05) -> list[str]:
    """Shuffle a table's rows (some repeated) into chunk files; return them in landing order."""
    table = pq.read_table(src)
    rng = random.Random(seed)
    idx = list(range(table.num_rows))
    idx += rng.sample(idx, int(len(idx) * repeat))
    rng.shuffle(idx)
    os.makedirs(dst, exist_ok=True)
    size = -(-len(idx) // pieces)
    paths = []
    for k in range(pieces):
        part = idx[k * size:(k + 1) * size]
        if part:
            path = os.path.join(dst, f"chunk_{k:03d}.parquet")
            pq.write_table(table.take(pa.array(part)), path)
            paths.append(path)
    return paths


def _land(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def test_ingest_stream_equals_batch_after_restart_and_replay(spark, workdir):
    tables_dir = frames.data_dir(SCALE)
    tables = TableSet(spark, tables_dir)
    staged_p = _chunks(tables.path("payloads"), os.path.join(workdir, "staged_p"), 8, seed=1)
    staged_w = _chunks(tables.path("weather_obs"), os.path.join(workdir, "staged_w"), 8, seed=2)
    land_p, land_w = os.path.join(workdir, "land_p"), os.path.join(workdir, "land_w")
    _land(staged_p[:3], land_p)
    _land(staged_w[:5], land_w)
    work = os.path.join(workdir, "stream")

    first = StreamingIngest(spark, tables, work, land_p, land_w)
    first.start(max_files_per_trigger=1).awaitTermination()

    _land(staged_p[3:], land_p)
    _land(staged_w[5:], land_w)
    second = StreamingIngest(spark, tables, work, land_p, land_w)
    second.start(max_files_per_trigger=2).awaitTermination()

    batch = ingest_batch(IngestInputs.from_tables(tables))
    want = frames.spark_rows(batch)
    assert frames.spark_rows(second.readings_view()) == want
    assert frames.spark_rows(second.live_board()) == frames.spark_rows(latest_reading(batch))

    # Replaying a batch that was already committed leaves the output as it was.
    replay = spark.read.parquet(staged_p[0]).limit(50)
    from cragpulse.streaming.ingest import tagged_union
    weather = spark.read.parquet(staged_w[0]).limit(0)
    second.process(tagged_union(replay, weather), 0)
    assert frames.spark_rows(second.readings_view()) == want


def test_profile_stream_equals_batch(spark, workdir):
    tables_dir = frames.data_dir(SCALE)
    tables = TableSet(spark, tables_dir)
    staged = _chunks(tables.path("occupancy_log"), os.path.join(workdir, "staged_log"), 6, seed=3)
    landing = os.path.join(workdir, "land_log")
    _land(staged[:2], landing)
    work = os.path.join(workdir, "profile")
    StreamingProfile(spark, tables, work, landing).start(1).awaitTermination()
    _land(staged[2:], landing)
    job = StreamingProfile(spark, tables, work, landing)
    job.start(2).awaitTermination()
    log = spark.read.schema(tables.occupancy_log().schema).parquet(*staged)
    want = weekday_profile(load_history(log, tables.zone_layouts()))
    assert frames.spark_rows(job.profile()) == frames.spark_rows(want)


def test_responses_of_a_batch_are_not_held_in_memory(spark, workdir, monkeypatch):
    tables = TableSet(spark, frames.data_dir(SCALE))
    batch = tagged_union(tables.payloads(), tables.weather_obs())
    frame, held = type(batch), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: held.append(self.columns) or persist(self, *level))
    ingest = StreamingIngest(spark, tables, workdir)
    ingest.process(batch, 0)
    assert held and not any({"p", "body"} & set(columns) for columns in held)
    assert ingest.live_board().count() > 0
