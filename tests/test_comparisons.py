"""Reports that compare readings, on hand-worked rows."""

from datetime import date, datetime

import pytest

from cragpulse.operators import comparisons, series
from cragpulse.operators.repair import Grid
from cragpulse.plans.backfill import backfill_history
from cragpulse.plans.repair import repair_queue_length

SCHEMA = ("site string, zone string, ts timestamp_ntz, occupancy double, waiting double, "
          "weather_temp double, weather_status string, ingest_seq long")


def _at(hour, minute=0, day=1):
    return datetime(2024, 4, day, hour, minute)   # 1 April 2024 is a Monday


def _readings(spark, rows):
    """Rows of (site, zone, ts, occupancy[, ingest_seq])."""
    return spark.createDataFrame(
        [(s, z, ts, v, None, 10.0, "Rain", seq[0] if seq else 1) for s, z, ts, v, *seq in rows], SCHEMA)


def test_day_against_usual_has_the_whole_usual_curve(spark):
    rows = _readings(spark, [("a", "z", _at(10), 10.0), ("a", "z", _at(11), 5.0), ("a", "z", _at(10, day=8), 20.0),
                             ("a", "z", _at(12, day=2), 1.0)])
    got = {(r["day"].day, r["hhmm"]): (r["occupancy"], r["usual"], r["difference"])
           for r in comparisons.day_against_usual(rows).collect()}
    assert got == {(1, "10:00"): (10.0, 15.0, -5.0), (1, "11:00"): (5.0, 5.0, 0.0), (2, "12:00"): (1.0, 1.0, 0.0),
                   (8, "10:00"): (20.0, 15.0, 5.0), (8, "11:00"): (None, 5.0, None)}
    one = comparisons.day_against_usual(rows, date(2024, 4, 8)).collect()
    assert sorted((r["hhmm"], r["usual"]) for r in one) == [("10:00", 15.0), ("11:00", 5.0)]
    assert comparisons.day_against_usual(rows, date(2023, 1, 1)).collect() == []


def test_zone_share(spark):
    rows = _readings(spark, [("a", "x", _at(10), 12.0), ("a", "y", _at(10), 36.0), ("a", "x", _at(11), 7.0),
                             ("a", "y", _at(11), None), ("b", "x", _at(10), 0.0), ("b", "y", _at(10), 0.0)])
    got = {(r["site"], r["zone"], r["ts"].hour): r["share"] for r in comparisons.zone_share(rows).collect()}
    assert got == {("a", "x", 10): 0.25, ("a", "y", 10): 0.75, ("a", "x", 11): None, ("a", "y", 11): None,
                   ("b", "x", 10): None, ("b", "y", 10): None}


def test_outage_counts_only_slots_that_some_gym_has(spark):
    others = [("b", "z", _at(h, m), 1.0) for h, m in [(10, 0), (10, 20), (11, 0), (11, 20)]]
    rows = _readings(spark, [*others, ("a", "z", _at(10), None), ("a", "z", _at(11, 20), 3.0), ("a", "z", _at(6), 3.0)])
    got = [tuple(r) for r in comparisons.feed_outages(rows).collect()]
    assert got == [("a", _at(10, 20), _at(11), 2)]


def test_quietest_gym_ignores_closed_gyms_and_breaks_ties_by_name(spark):
    gyms = spark.createDataFrame([("a", " Town"), ("b", "Town"), ("c", "Town")], "gym_name string, location string")
    rows = _readings(spark, [("b", "x", _at(10), 10.0), ("b", "y", _at(10), 20.0), ("a", "x", _at(10, 3), 15.0),
                             ("c", "x", _at(10), 0.0), ("elsewhere", "x", _at(10), 1.0)])
    got = [tuple(r) for r in comparisons.quietest_gym_in_town(rows, gyms).collect()]
    assert got == [("Town", 0, "10:00", "a", 15.0, 2)]


def test_day_series_numbers_copies_and_ties(spark):
    copies = [("a", "z", _at(10), 5.0)] * 3
    rows = _readings(spark, [*copies, ("a", "z", _at(9), None), ("a", "z", _at(10), 4.0, 2), ("a", "z", _at(9, day=2), 1.0)])
    got = sorted((r["day"].day, r["pos"], r["hhmm"], r["occupancy"]) for r in series.day_series(rows).collect())
    assert got == [(1, 1, "09:00", None), (1, 2, "10:00", 5.0), (1, 3, "10:00", 5.0), (1, 4, "10:00", 5.0),
                   (1, 5, "10:00", 4.0), (2, 1, "09:00", 1.0)]


def test_day_series_with_more_copies_than_are_numbered_at_once(spark, monkeypatch):
    monkeypatch.setattr(series, "_POSITIONS_AT_ONCE", 2)
    got = series.day_series(_readings(spark, [("a", "z", _at(10), 5.0)] * 5)).collect()
    assert sorted(r["pos"] for r in got) == [1, 2, 3, 4, 5]


def test_queue_length_is_filled_and_needs_donors_with_a_queue(spark):
    def row(site, hour, occupancy, waiting):
        return (site, "z", _at(hour), occupancy, waiting, 10.0, "Rain", 1)

    rows = spark.createDataFrame([row("a", 8, 10.0, 1.0), row("a", 9, 20.0, 2.0), row("a", 10, None, 9.0),
                                  row("a", 11, 30.0, None), row("b", 8, 10.0, None)], SCHEMA)
    got = {(r["site"], r["ts"].hour): (r["occupancy"], r["waiting"], r["rn"])
           for r in repair_queue_length(rows, Grid("08:00", "11:00", 60)).collect()}
    assert got == {("a", 10): (15.0, 1.5, 1), ("a", 9): (20.0, 2.0, 2), ("a", 8): (10.0, 1.0, 3)}


@pytest.fixture()
def rebuilt(spark):
    stored = spark.createDataFrame([
        ("a", "x", _at(10), 1.0, 4.0, None, None, 9), ("a", "y", _at(10), 2.0, 4.0, None, None, 9),
        ("a", "x", _at(11), 3.0, None, 5.0, "Rain", 2), ("a", "x", _at(11), 3.0, None, 5.0, "Rain", 2)], SCHEMA)
    landed = spark.createDataFrame([("a", "x", _at(10), 7.0, None, None, None, 3)], SCHEMA).drop("waiting")
    return backfill_history(stored, landed), landed


def test_backfill_takes_whole_readings_and_is_stable(rebuilt):
    rows, landed = rebuilt
    wanted = [("a", "x", _at(10), 7.0, 4.0, None, None, 3, "landed"), ("a", "x", _at(11), 3.0, None, 5.0, "Rain", 2, "stored")]
    assert sorted(map(tuple, rows.collect())) == wanted
    assert sorted(map(tuple, backfill_history(rows, landed).collect())) == wanted
