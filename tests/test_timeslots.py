from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_parse_accepts_unpadded_and_rejects_junk(spark):
    df = spark.createDataFrame(
        [("2022/08/06 14:0",), ("2022/08/06 14:07",), ("2024/2/30 10:00",), ("yesterday",), (None,)],
        "time string")
    got = {r["time"]: r["ts"] for r in df.select("time", ts_fn.parse_log_time(F.col("time")).alias("ts")).collect()}
    assert got["2022/08/06 14:0"] == datetime(2022, 8, 6, 14, 0)
    assert got["2022/08/06 14:07"] == datetime(2022, 8, 6, 14, 7)
    assert got["2024/2/30 10:00"] is None
    assert got["yesterday"] is None and got[None] is None


def test_format_pads_two_digits(spark):
    got = _one(spark, ts_fn.format_log_time(F.col("ts")), datetime(2022, 8, 6, 4, 5), "ts timestamp_ntz")
    assert got == "2022/08/06 04:05"


def test_berlin_daylight_saving_switch(spark):
    rows = [(datetime(2024, 3, 31, 0, 59),), (datetime(2024, 3, 31, 1, 0),),
            (datetime(2024, 10, 27, 0, 59),), (datetime(2024, 10, 27, 1, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(ts_fn.to_local_time(F.col("ts")).alias("x"))
    got = [r["x"] for r in df.collect()]
    assert got == [datetime(2024, 3, 31, 1, 59), datetime(2024, 3, 31, 3, 0),
                   datetime(2024, 10, 27, 2, 59), datetime(2024, 10, 27, 2, 0)]


@pytest.mark.parametrize("minute,slot", [(0, 0), (5, 0), (10, 0), (11, 20), (30, 20), (31, 40), (59, 40)])
def test_snap_within_hour_ties_down(spark, minute, slot):
    got = _one(spark, ts_fn.snap_to_slot(F.col("ts")), datetime(2024, 5, 1, 14, minute, 37), "ts timestamp_ntz")
    assert got == datetime(2024, 5, 1, 14, slot)


@pytest.mark.parametrize("value,expected", [
    (datetime(2024, 5, 1, 14, 20), datetime(2024, 5, 1, 14, 20)),
    (datetime(2024, 5, 1, 14, 21), datetime(2024, 5, 1, 14, 40)),
    (datetime(2024, 5, 1, 14, 20, 30), datetime(2024, 5, 1, 14, 40)),
    (datetime(2024, 5, 1, 23, 41), datetime(2024, 5, 2, 0, 0)),
])
def test_next_slot_rounds_up(spark, value, expected):
    assert _one(spark, ts_fn.next_slot(F.col("ts")), value, "ts timestamp_ntz") == expected


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 16, 45),), (datetime(2024, 1, 7, 15, 20),)], "ts timestamp_ntz")
    got = df.select(ts_fn.weekday_number(F.col("ts")).alias("d"), ts_fn.weekday_name(F.col("ts")).alias("n"),
                    ts_fn.hhmm(F.col("ts")).alias("h"), ts_fn.decimal_hour(F.col("ts")).alias("x")).collect()
    assert [tuple(r) for r in got] == [(0, "Monday", "16:45", 16.75), (6, "Sunday", "15:20", 15.33)]


def test_grid_validation():
    with pytest.raises(ValueError):
        ts_fn.check_grid("23:00", "07:00", 20)
    with pytest.raises(ValueError):
        ts_fn.check_grid("07:00", "23:00", 7)
    with pytest.raises(ValueError):
        ts_fn.check_hours("7h", "23:00")
    assert ts_fn.check_grid("07:20", "23:40", 20) == (440, 1420)
