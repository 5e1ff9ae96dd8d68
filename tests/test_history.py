from datetime import datetime

from pyspark.sql import functions as F

from cragpulse.operators import profiles, series
from cragpulse.sources.history import load_history_with_quarantine, split_zones
from cragpulse.sources.tables import OCCUPANCY_LOG_SCHEMA, ZONE_LAYOUTS_SCHEMA

LAYOUTS = [
    (1, "Bergverein", ["bouldern", "klettern"]),
    (2, "Kletterwerk", ["klettern", "bouldern"]),
    (4, "Felsenhaus", ["klettern", "bouldern", "outdoors"]),
    (5, None, ["occupancy"]),
]


def _log(spark, rows):
    return spark.createDataFrame(rows, OCCUPANCY_LOG_SCHEMA)


def _layouts(spark):
    return spark.createDataFrame(LAYOUTS, ZONE_LAYOUTS_SCHEMA)


def test_split_follows_layout_order_and_priority(spark):
    rows = [
        ("2024/04/01 10:00", "Nord Bergverein", "12/34", 5, "Rain", None, 1),
        ("2024/04/01 10:00", "Süd Kletterwerk", "12/34", 5, "Rain", None, 1),
        # Both patterns occur; the smaller priority wins.
        ("2024/04/01 10:00", "Kletterwerk Bergverein", "1/2", 5, "Rain", None, 1),
        ("2024/04/01 10:00", "Ost Felsenhaus", "5/40", 5, "Rain", None, 1),
        ("2024/04/01 10:00", "Halle", "87.3", 5, "Rain", None, 1),
    ]
    got = {r["gym_name"]: (r["zone_names"], r["zone_values"])
           for r in split_zones(_log(spark, rows), _layouts(spark)).collect()}
    assert got["Nord Bergverein"] == (["bouldern", "klettern"], [12.0, 34.0])
    assert got["Süd Kletterwerk"] == (["klettern", "bouldern"], [12.0, 34.0])
    assert got["Kletterwerk Bergverein"] == (["bouldern", "klettern"], [1.0, 2.0])
    assert got["Ost Felsenhaus"] == (["klettern", "bouldern", "outdoors"], [5.0, 40.0, None])
    assert got["Halle"] == (["occupancy"], [87.3])


def test_odd_rows(spark):
    rows = [
        ("2024/04/01 10:00", "Halle", "0/35", 0, "", None, 7),      # one zone: 0; weather failed as 0 and ''
        ("2024/04/01 10:20", "Halle", None, None, None, None, 8),    # all null
        ("2024/04/01 10:40", "Halle", " 12 ", 3, "Clear", 2.0, 9),   # padded number
        ("2024/04/01 10:0", "Halle", "x", 3, "Clear", None, 10),     # unpadded minute, unreadable value
        ("not a time", "Halle", "5", 3, "Clear", None, 11),
        ("2024/04/01 10:40", "Halle", " 12 ", 3, "Clear", 2.0, 9),   # repeated row stays repeated
    ]
    readings, quarantine = load_history_with_quarantine(_log(spark, rows), _layouts(spark))
    got = sorted((r["ingest_seq"], r["occupancy"], r["weather_temp"], r["weather_status"], r["ts"])
                 for r in readings.collect())
    assert got == [
        (7, 0.0, None, None, datetime(2024, 4, 1, 10, 0)),
        (8, None, None, None, datetime(2024, 4, 1, 10, 20)),
        (9, 12.0, 3.0, "Clear", datetime(2024, 4, 1, 10, 40)),
        (9, 12.0, 3.0, "Clear", datetime(2024, 4, 1, 10, 40)),
        (10, None, 3.0, "Clear", datetime(2024, 4, 1, 10, 0)),
    ]
    assert [r["run_id"] for r in quarantine.collect()] == [11]


def test_weekday_profile_rounds_half_even(spark):
    rows = [
        ("2024/04/01 10:00", "A", "10", 1, "Rain", None, 1),
        ("2024/04/08 10:00", "A", "15", 1, "Rain", None, 2),
        ("2024/04/01 11:00", "A", "11", 1, "Rain", None, 3),
        ("2024/04/08 11:00", "A", "16", 1, "Rain", None, 4),
        ("2024/04/08 12:00", "A", None, 1, "Rain", None, 5),
    ]
    readings, _ = load_history_with_quarantine(_log(spark, rows), _layouts(spark))
    got = {r["hhmm"]: (r["weekday"], r["mean_occupancy"], r["n"]) for r in profiles.weekday_profile(readings).collect()}
    assert got == {"10:00": (0, 12.0, 2), "11:00": (0, 14.0, 2), "12:00": (0, None, 0)}


def test_latest_and_dedupe_ignore_file_order(spark):
    rows = [
        ("2024/04/01 10:00", "A", "1", 1, "Rain", None, 5),
        ("2024/04/01 10:00", "A", "2", 1, "Rain", None, 6),
        ("2024/04/01 09:40", "A", "3", 1, "Rain", None, 9),
    ]
    readings, _ = load_history_with_quarantine(_log(spark, rows), _layouts(spark))
    latest = series.latest_reading(readings).first()
    assert (latest["occupancy"], latest["ingest_seq"]) == (2.0, 6)
    deduped = {r["ts"]: r["ingest_seq"] for r in series.dedupe_readings(readings).collect()}
    assert deduped == {datetime(2024, 4, 1, 10, 0): 6, datetime(2024, 4, 1, 9, 40): 9}


def test_opening_hours_inclusive(spark):
    rows = [(f"2024/04/01 {t}", "A", "1", 1, "Rain", None, i) for i, t in
            enumerate(["06:40", "07:00", "23:00", "23:20"])]
    readings, _ = load_history_with_quarantine(_log(spark, rows), _layouts(spark))
    kept = sorted(r["ts"].strftime("%H:%M") for r in series.filter_opening_hours(readings).collect())
    assert kept == ["07:00", "23:00"]
    repair_hours = series.filter_opening_hours(readings, "07:20", "23:40")
    assert sorted(r["ts"].strftime("%H:%M") for r in repair_hours.collect()) == ["23:00", "23:20"]


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.pmod(F.col("id") * 7919, F.lit(5000)).alias("k"))
    from cragpulse.operators.positions import number_in_order

    numbered = number_in_order(df.repartition(7), ["k"], "pos")
    got = numbered.orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 5001))
    assert [r["k"] for r in got] == list(range(5000))
