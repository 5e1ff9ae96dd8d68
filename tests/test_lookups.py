"""Weather known at a moment or nearby, and names found despite misspellings, against plain versions."""

import random
from datetime import datetime, timedelta
from math import asin, cos, radians, sin, sqrt
from pathlib import Path

from cragpulse.operators.asof import last_known
from cragpulse.operators.weather import restore_weather

GYMS = "gym_id long, gym_name string, location string, lat double, lon double"


def test_last_known_equals_plain_search(spark):
    rng = random.Random(5)
    start = datetime(2024, 3, 1)

    def moment():
        return start + timedelta(minutes=20 * rng.randrange(72 * 20))

    facts = {(rng.choice("abc"), moment()): k for k in range(60)}
    rows = [(rng.choice("abcd"), moment(), k) for k in range(500)]
    got = last_known(
        spark.createDataFrame(rows, "site string, t timestamp_ntz, n int"),
        spark.createDataFrame([(*k, v) for k, v in facts.items()], "site string, at timestamp_ntz, seen int"),
        "site", "t", "at", "seen")
    assert got.columns == ["site", "t", "n", "seen"]
    for r in got.collect():
        before = [(t, v) for (site, t), v in facts.items() if site == r.site and t <= r.t]
        assert r.seen == (max(before)[1] if before else None)
    assert got.count() == 500


def km(a, b):
    p, q = radians(a[0]), radians(b[0])
    half = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(1, half)))


def test_missing_weather_comes_from_the_latest_run_of_the_slot(spark):
    at = datetime(2024, 1, 10, 12, 20)  # 11:20 UTC
    readings = spark.createDataFrame(
        [("A", "z", at, 5.0, None, None, 1), ("A", "z", at, 6.0, 3.0, "Rain", 2), ("A", "z", at, 7.0, 3.0, None, 3), ("gone", "z", at, 8.0, None, None, 4)],
        "site string, zone string, ts timestamp_ntz, occupancy double, weather_temp double, weather_status string, ingest_seq long")
    obs = [(1, 1, datetime(2024, 1, 10, 11, 20), "Ulm", 1, True, 8.0, "Snow"), (2, 2, datetime(2024, 1, 10, 11, 29), "Ulm", 1, True, 9.5, "Mist"),
           (3, 3, datetime(2024, 1, 10, 11, 29), "Ulm", 1, False, None, None), (4, 4, datetime(2024, 1, 10, 11, 31), "Ulm", 1, True, 1.0, "Clear")]
    weather = spark.createDataFrame(obs, "obs_id long, run_id long, run_started_at timestamp_ntz, location string, attempt int, ok boolean, temp_c double, status string")
    got = restore_weather(readings, spark.createDataFrame([(1, "A", " Ulm", None, None)], GYMS), weather)
    assert {r.ingest_seq: (r.weather_temp, r.weather_status, r.source) for r in got.collect()} == {
        1: (10.0, "Mist", "landed"), 2: (3.0, "Rain", "stored"), 3: (10.0, "Mist", "landed"), 4: (None, None, None)}


def plain_errors(title, name):
    """Least edit distance between the title and any stretch of the name."""
    def distance(a, b):
        if not a or not b:
            return len(a) + len(b)
        known = known_distances.get((a, b))
        if known is None:
            known = min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))
            known_distances[a, b] = known
        return known

    return min(distance(title, name[a:b]) for a in range(len(name) + 1) for b in range(a, len(name) + 1))


known_distances = {}
