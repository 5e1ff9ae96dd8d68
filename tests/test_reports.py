"""Queries whose result SQL cannot state exactly: approximate quantiles and the CSV export."""

import csv
import glob
import math
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

import frames
from cragpulse import jobs
from cragpulse.operators import profiles
from cragpulse.plans import repair as plan

SCHEMA = ("site string, zone string, ts timestamp_ntz, occupancy double, waiting double, "
          "weather_temp double, weather_status string, ingest_seq long")


def test_quantiles_rank_within_bound(spark):
    rng = random.Random(9)
    ts = datetime(2024, 4, 1, 10, 0)
    rows = [("Big Halle", "occupancy", ts + timedelta(days=7 * (i % 3)), float(rng.randint(0, 100)), None, 1.0, "Rain", i)
            for i in range(3000)]
    rows += [("Tiny Halle", "occupancy", ts, 5.0, None, 1.0, "Rain", 1),
             ("Tiny Halle", "occupancy", ts, None, None, 1.0, "Rain", 2),
             ("Empty Halle", "occupancy", ts, None, None, 1.0, "Rain", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["site"]: r for r in profiles.weekday_profile_quantiles(df).collect()}
    values = sorted(r[3] for r in rows if r[0] == "Big Halle")
    n = len(values)
    for p, col in ((0.5, "p50"), (0.9, "p90")):
        v = got["Big Halle"][col]
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
    assert (got["Tiny Halle"]["n"], got["Tiny Halle"]["p50"], got["Tiny Halle"]["p90"]) == (1, 5.0, 5.0)
    assert (got["Empty Halle"]["n"], got["Empty Halle"]["p50"]) == (0, None)


def test_quantiles_on_tables(spark):
    out = jobs.weekday_profile_quantiles(spark, frames.data_dir("sf0.001"))
    assert out.filter(F.col("p50") > F.col("p90")).count() == 0
    assert out.count() == jobs.weekday_profile(spark, frames.data_dir("sf0.001")).count()


def test_repaired_csv_round_trip(spark, workdir):
    # Invented gym names with a comma, a quote and non-ASCII letters.
    ts = datetime(2024, 4, 2, 7, 20)
    rows = [(name, "occupancy", ts + timedelta(minutes=20 * i), float(i % 7) + (0.5 if i == 3 else 0.0), None,
             float(i % 4) - 1, "Rain", i)
            for name in ("Süd, Halle", 'Nord "Block"') for i in range(50)]
    readings = spark.createDataFrame(rows, SCHEMA)
    repaired = plan.repaired(readings)
    path = os.path.join(workdir, "csv")
    plan.write_repaired_csv(repaired, path)
    files = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    with open(files[0], encoding="utf-8") as f:
        header = f.readline().strip()
    assert header == "current_time,gym_name,zone,occupancy,weather_temp,weather_status"
    records = []
    for name in files:
        with open(name, encoding="utf-8", newline="") as f:
            records += [r for r in csv.reader(f)][1:]
    assert len(records) == 100
    assert records[0][0] == "2024/04/02 23:40"
    assert [r[0] for r in records] == sorted((r[0] for r in records), reverse=True)
    assert {r[1] for r in records} == {"Süd, Halle", 'Nord "Block"'}
    assert "3.5" in {r[3] for r in records} and "6" in {r[3] for r in records}
    back = plan.read_repaired_csv(spark, path)
    assert back.count() == 100 and set(back.columns) == set(plan.CSV_HEADER)


def test_export_query_matches_repair(spark):
    d = frames.data_dir("sf0.001")
    exported = jobs.export_readings_csv(spark, d)
    repaired = jobs.repair_series(spark, d)
    assert exported.count() == repaired.count()
    assert exported.filter(F.col("occupancy").isNull()).count() == 0


def test_means_keep_all_digits(spark):
    from datetime import datetime

    from cragpulse.operators.profiles import weekday_profile

    at = datetime(2024, 5, 6, 12, 0)
    values = {"a": [12.5000001], "b": [12.5], "c": [13.5], "d": [123456789012345678.0], "e": [1e30, 3e30], "f": [None], "g": [1.0, 2.0, 2.0]}
    rows = [(site, "z", at, v) for site, vs in values.items() for v in vs]
    got = weekday_profile(spark.createDataFrame(rows, "site string, zone string, ts timestamp_ntz, occupancy double")).collect()
    assert {r["site"]: r["mean_occupancy"] for r in got} == {
        "a": 13.0, "b": 12.0, "c": 14.0, "d": 123456789012345680.0, "e": 2e30, "f": None, "g": 2.0}
