"""Repair: hand-worked fill cases, lost and late slots, properties."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cragpulse.operators import repair as rp
from cragpulse.plans import repair as plan

SCHEMA = ("site string, zone string, ts timestamp_ntz, occupancy double, waiting double, "
          "weather_temp double, weather_status string, ingest_seq long")
DAY = datetime(2024, 4, 2)


def _at(hhmm: str, day: datetime = DAY) -> datetime:
    h, m = map(int, hhmm.split(":"))
    return day + timedelta(hours=h, minutes=m)


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _donors(spark, points, status="Rain"):
    return _readings(spark, [("S", "occupancy", _at(t), float(v), None, float(v), status, i)
                             for i, (t, v) in enumerate(points)])


def _filled(spark, readings):
    slotted = rp.insert_missing_slots(readings)
    return {r["ts"].strftime("%H:%M"): r for r in rp.fill_gaps(slotted).collect()}


def test_line_interior_edges_rounding_and_floor(spark):
    donors = [("07:40", 10), ("08:00", 30), ("08:40", 35), ("09:00", 40), ("09:20", 51), ("09:40", 80)]
    got = _filled(spark, _donors(spark, donors))
    assert got["07:20"]["occupancy"] == 0.0          # extrapolated -10, floored at 0
    assert got["07:20"]["weather_temp"] == -10.0     # temperature is not floored
    assert got["08:20"]["occupancy"] == 32.0         # 32.5 rounds half to even
    assert got["10:00"]["occupancy"] == 109.0        # no cap
    assert len(got) == 50


def test_sparse_day_mean_is_unrounded(spark):
    donors = [("07:40", 10), ("08:00", 30), ("08:40", 35), ("09:00", 40), ("09:20", 51)]
    got = _filled(spark, _donors(spark, donors))
    assert got["08:20"]["occupancy"] == 33.2 and got["23:40"]["occupancy"] == 33.2
    report = {r["ts"].strftime("%H:%M"): (r["method"], r["donors"])
              for r in rp.fill_method_report(rp.insert_missing_slots(_donors(spark, donors))).collect()}
    assert report["08:20"] == ("day_mean", 5)


def test_status_previous_then_next_not_nearest(spark):
    rows = [("S", "occupancy", _at("08:00"), 5.0, None, 1.0, "Rain", 1),
            ("S", "occupancy", _at("12:00"), 5.0, None, 1.0, "Clear", 2)]
    got = _filled(spark, _readings(spark, rows))
    assert got["07:20"]["weather_status"] == "Rain"
    assert got["11:40"]["weather_status"] == "Rain"
    assert got["12:20"]["weather_status"] == "Clear"


def test_target_state_is_replaced_and_day_without_donors_keeps_nulls(spark):
    rows = [("S", "occupancy", _at("08:00"), 5.0, None, 1.0, "Rain", 1),
            ("S", "occupancy", _at("07:20"), None, None, 9.0, "Snow", 2),
            ("S", "occupancy", _at("10:00", DAY + timedelta(days=1)), None, None, 3.0, "Fog", 3)]
    slotted = rp.insert_missing_slots(_readings(spark, rows))
    got = {r["ts"]: r for r in rp.fill_gaps(slotted).collect()}
    first = got[_at("07:20")]
    assert (first["weather_status"], first["weather_temp"]) == ("Rain", 1.0)
    other_day = got[_at("10:00", DAY + timedelta(days=1))]
    assert (other_day["occupancy"], other_day["weather_temp"], other_day["weather_status"]) == (None, 3.0, "Fog")


def test_days_without_donors_vanish(spark):
    day1 = [("S", "occupancy", _at(f"{7 + (20 + 20 * i) // 60:02d}:{(20 + 20 * i) % 60:02d}"), 10.0, None, 1.0, "Rain", i)
            for i in range(50)]
    day3 = [(s, z, t + timedelta(days=2), o, w, te, st, q + 100) for s, z, t, o, w, te, st, q in day1]
    out = plan.repair_series(_readings(spark, day1 + day3)).collect()
    assert len(out) == 100
    assert {r["ts"].date() for r in out} == {DAY.date(), (DAY + timedelta(days=2)).date()}
    assert sorted(r["rn"] for r in out) == list(range(1, 101))
    assert max(out, key=lambda r: r["ts"])["rn"] == 1


# --- a morning written by hand ----------------------------------------------------

MORNING = rp.Grid("09:00", "12:00", 20)
# (occupancy, temperature, weather) at 09:00, 09:20, ... 12:00; straight between the turns at 09:40 and 10:40.
SLOTS = [(10, 20, "Clear"), (14, 19, "Clear"), (18, 18, "Clear"), (30, 17, "Mist"), (42, 16, "Mist"),
         (54, 15, "Mist"), (52, 14, "Mist"), (46, 13, "Mist"), (40, 12, "Mist"), (34, 11, "Mist")]


def _morning(without=(), late=()):
    return [("S", "wall", DAY + timedelta(minutes=540 + 20 * k + 7 * (k in late)), float(o), None, float(t), w, k)
            for k, (o, t, w) in enumerate(SLOTS) if k not in without]


def test_lost_slots_come_back_from_their_neighbours(spark):
    lost = _readings(spark, _morning(without=(0, 4, 9)))
    assert rp.find_missing_slots(lost, MORNING).count() == 3
    got = plan.repair_series(lost, MORNING).orderBy("ts").collect()
    assert [(r["occupancy"], r["weather_temp"], r["weather_status"]) for r in got] == SLOTS


def test_late_rows_are_removed_not_moved(spark):
    late = _readings(spark, _morning(late=(5, 7)))
    assert rp.find_off_grid(late, MORNING).count() == 2
    got = {r["ts"] for r in plan.repair_series(late, MORNING).collect()}
    assert got == {r[2] for r in _morning()}


def test_repair_is_stable_and_ignores_input_order(spark):
    rows = _morning(without=(3, 8))
    out = plan.repair_series(_readings(spark, rows), MORNING).drop("rn")
    want = sorted(map(tuple, out.collect()))
    assert {(r[2], r[3], r[6]) for r in rows} < {(r[2], r[3], r[5]) for r in want} and len(want) == len(SLOTS)
    again = out.withColumns({"waiting": F.lit(None).cast("double"), "ingest_seq": F.lit(1).cast("long")})
    for other in (again, _readings(spark, rows[::-1]).repartition(5)):
        assert sorted(map(tuple, plan.repair_series(other, MORNING).drop("rn").collect())) == want


def test_grid_parameters_are_validated():
    import pytest

    with pytest.raises(ValueError):
        rp.Grid("23:40", "07:20", 20)
    with pytest.raises(ValueError):
        rp.Grid("07:20", "23:40", 25)
