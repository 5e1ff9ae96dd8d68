"""Questions, repair, summaries and imports on the stored history, laid out by date."""

import json
from datetime import date, datetime

import pytest
from frames import data_dir, spark_rows
from pyspark.sql import functions as F

from cragpulse import jobs
from cragpulse.plans import quantiles
from cragpulse.plans.imports import import_catalog, import_history
from cragpulse.plans.repair import REPAIRED, repair_new_readings, repaired
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.history import quarantined
from cragpulse.sources.tables import ZONE_LAYOUTS_SCHEMA

TABLES = data_dir("odd")


@pytest.fixture(scope="module")
def readings(spark):
    return jobs.load_history(spark, TABLES).cache()


def test_day_questions_read_only_their_dates(spark, workdir, readings):
    table = DatedTable(spark, f"{workdir}/history")
    table.append(readings)
    site, day = readings.groupBy("site", F.to_date("ts").alias("d")).count().orderBy(F.desc("count"), "site", "d").first()[:2]
    for ask in (jobs.filter_site_day, jobs.day_series):
        stored = ask(spark, TABLES, site, day, history_path=table.path)
        assert spark_rows(stored) == spark_rows(ask(spark, TABLES, site, day)) != []
        assert len(stored.inputFiles()) == 1
        assert "PartitionFilters: [isnotnull(day" in stored._jdf.queryExecution().executedPlan().toString()
    recent = jobs.filter_recent_days(spark, TABLES, history_path=table.path)
    assert spark_rows(recent) == spark_rows(jobs.filter_recent_days(spark, TABLES))


@pytest.mark.parametrize("late", ["to_date(ts) = '2024-03-30'", "ingest_seq % 7 = 0", "site LIKE 'F%'", "false"])
def test_repair_of_new_readings_equals_full_repair(spark, workdir, readings, late):
    history, result = DatedTable(spark, f"{workdir}/h"), DatedTable(spark, f"{workdir}/r", REPAIRED)
    repair_new_readings(history, result, readings.where(f"NOT coalesce({late}, false)"))
    before = {d: set(result.read(days=[d]).inputFiles()) for d in result.days()}
    new = readings.where(late)
    touched = {str(d) for d in repair_new_readings(history, result, new)}
    assert touched == {str(r[0]) for r in new.select(F.to_date("ts")).distinct().collect()}
    assert spark_rows(result.read().drop("day")) == spark_rows(repaired(readings).select(*REPAIRED.names))
    assert all(set(result.read(days=[d]).inputFiles()) == files for d, files in before.items() if d not in touched)
    repair_new_readings(history, result, new)
    assert spark_rows(result.read().drop("day")) == spark_rows(repaired(readings).select(*REPAIRED.names))


def test_quantiles_of_ranges_stand_near_their_rank(spark, workdir, readings):
    table = quantiles.summaries(spark, f"{workdir}/summaries")
    quantiles.write_summaries(readings.where("ingest_seq % 2 = 0"), table, "1")
    quantiles.write_summaries(readings.where("ingest_seq % 2 <> 0"), table, "2")
    values = readings.where("occupancy IS NOT NULL").select("site", "zone", F.to_date("ts").alias("d"), "occupancy").collect()
    days = sorted({v.d for v in values})
    for first, last in ((days[0], days[-1]), (days[1], days[1]), (days[2], days[-2])):
        got = quantiles.quantiles_between(table, first, last).collect()
        assert len(got) == len({(v.site, v.zone) for v in values if first <= v.d <= last})
        for r in got:
            own = sorted(v.occupancy for v in values if (v.site, v.zone) == (r.site, r.zone) and first <= v.d <= last)
            assert r.n == len(own)
            for p, value in ((0.5, r.p50), (0.9, r.p90)):
                assert any(v == value and abs(k - p * r.n) <= 0.01 * r.n + 1 for k, v in enumerate(own, 1))
    months = quantiles.quantiles_by_month(table)
    assert months.agg(F.sum("n")).first()[0] == len(values)


def test_csv_histories_are_imported_once(spark, workdir):
    # Invented rows; names hold commas, quotes, line breaks and outer spaces.
    short, long, header = f"{workdir}/a.csv", f"{workdir}/b.csv", f"{workdir}/c.csv"
    with open(short, "w", encoding="utf-8", newline="") as f:
        f.write('time,gym_name,occupancy,weather_temp,weather_status\n2024/03/01 10:0," A, ""x""\nB ",12/34,5,Rain\n')
        f.write("2024/03/01 10:20,C,7,0,\n2024/03/01 10:20,C,7,0,\nsoon,C,8,1,Rain\n")
    with open(long, "w", encoding="utf-8") as f:
        f.write("waiting,current_time,occupancy,gym_name,weather_status,weather_temp\n2.5,2024/03/02 09:00,40,C,Snow,-3\n")
    with open(header, "w", encoding="utf-8") as f:
        f.write("time,gym_name,occupancy,weather_temp,weather_status\n")
    layouts = spark.createDataFrame([(1, "A", ["low", "high"]), (2, None, ["occupancy"])], ZONE_LAYOUTS_SCHEMA)
    table, unread = DatedTable(spark, f"{workdir}/history"), quarantined(spark, f"{workdir}/unread")
    added = [import_history(spark, path, layouts, table, unread) for path in (short, long, header, short, long)]
    assert added == [True, True, False, False, False]
    odd, ts = ' A, "x"\nB ', datetime(2024, 3, 1, 10, 20)
    assert spark_rows(table.read().drop("day", "ingest_seq")) == sorted([
        (odd, "low", datetime(2024, 3, 1, 10), 12.0, None, 5.0, "Rain"), (odd, "high", datetime(2024, 3, 1, 10), 34.0, None, 5.0, "Rain"),
        ("C", "occupancy", ts, 7.0, None, None, None), ("C", "occupancy", ts, 7.0, None, None, None),
        ("C", "occupancy", datetime(2024, 3, 2, 9), 40.0, 2.5, -3.0, "Snow")], key=repr)
    assert table.days() == ["2024-03-01", "2024-03-02"] and [r.time for r in unread.read().collect()] == ["soon"]


def test_catalogue_entries_replace_whole_gyms(spark, workdir):
    # Invented gyms.
    def file(name, entries):
        with open(f"{workdir}/{name}", "w", encoding="utf-8") as f:
            json.dump(entries, f, indent=2, ensure_ascii=False)
        return f"{workdir}/{name}"

    first = file("1.json", {' Süd "1"': {"url": "u", "location": " Ulm", "function": "framed", "lat": 48, "long": 9.5}, "B": {"url": "b"}})
    second = file("2.json", {"B": {"location": "Bonn"}, "b": {}})
    path = f"{workdir}/catalog"
    assert import_catalog(spark, first, path).count() == 2
    wanted = {(' Süd "1"', "u", " Ulm", "framed", 48.0, 9.5), ("B", None, "Bonn", None, None, None), ("b", None, None, None, None, None)}
    for _ in range(2):
        assert {tuple(r) for r in import_catalog(spark, second, path).collect()} == wanted
