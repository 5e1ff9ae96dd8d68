"""Tables laid out by date, and the CSV history reader."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.sources import history
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.tables import OCCUPANCY_LOG_SCHEMA, ZONE_LAYOUTS_SCHEMA


SCHEMA = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("site", T.StringType())])


def rows_of(spark, *rows):
    return spark.createDataFrame([(datetime(2024, 4, day, 10), site) for day, site in rows], SCHEMA).repartition(2)


def content(table, **which):
    return sorted((r.day.day, r.site or "") for r in table.read(**which).collect())


def test_append_lays_rows_out_by_date_once(spark, workdir):
    table = DatedTable(spark, f"{workdir}/t", SCHEMA)
    assert table.read().columns == ["ts", "site", "day"] and table.read().count() == 0
    assert table.append(rows_of(spark, (1, "a"), (2, "b")), "7") and table.days() == ["2024-04-01", "2024-04-02"]
    # A replay of a committed batch changes nothing, and an empty batch writes nothing.
    assert table.append(rows_of(spark, (3, "c")), "7")
    assert not table.append(rows_of(spark, (3, "c")).limit(0), "8") and not table.committed("8")
    assert content(table) == [(1, "a"), (2, "b")]
    table.append(rows_of(spark, (2, "b")))
    assert content(table) == [(1, "a"), (2, "b"), (2, "b")]


def test_ranges_look_only_at_their_dates(spark, workdir):
    table = DatedTable(spark, f"{workdir}/t", SCHEMA)
    table.append(rows_of(spark, *[(d, "x") for d in range(1, 9)]))
    part = table.read(date(2024, 4, 3), date(2024, 4, 4))
    assert content(table, first=date(2024, 4, 3), last=date(2024, 4, 4)) == [(3, "x"), (4, "x")]
    assert len(part.inputFiles()) == 2
    assert "PartitionFilters: [isnotnull(day" in part._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert content(table, days=[date(2024, 4, 8), date(2025, 1, 1)]) == [(8, "x")]


def test_batches_without_commit_are_never_read(spark, workdir):
    table = DatedTable(spark, f"{workdir}/t", SCHEMA)
    table.append(rows_of(spark, (1, "a")))
    rows_of(spark, (1, "lost")).write.parquet(f"{workdir}/t/day=2024-04-01/batch=5~a1")
    assert content(table) == [(1, "a")] and table.append(rows_of(spark, (1, "b")), "5")
    assert content(table) == [(1, "a"), (1, "b")]


def test_replacing_touches_only_the_given_dates(spark, workdir):
    table = DatedTable(spark, f"{workdir}/t", SCHEMA)
    table.append(rows_of(spark, (1, "a"), (2, "b"), (3, "c")), "1")
    before = set(table.read(days=["2024-04-01"]).inputFiles())
    table.replace(rows_of(spark, (2, "new"), (4, "d")), [date(2024, 4, 2), date(2024, 4, 3)], "2")
    table.replace(rows_of(spark, (2, "again")), ["2024-04-02"], "2")
    assert content(table) == [(1, "a"), (2, "new"), (4, "d")]
    assert set(table.read(days=["2024-04-01"]).inputFiles()) == before
    table.append(rows_of(spark, (3, "later")), "3")
    table.replace(table.read().where("site <> 'a'"))
    assert content(table) == [(2, "new"), (3, "later"), (4, "d")]


def test_compaction_merges_only_dates_with_several_files(spark, workdir):
    table = DatedTable(spark, f"{workdir}/t", SCHEMA)
    assert table.compact() == [] and table.read().count() == 0
    table.append(rows_of(spark, (1, " A "), (2, None)), "1")
    table.append(rows_of(spark, (2, "x"), (2, "x")), "2")
    single, before = table.read(days=["2024-04-01"]).inputFiles(), content(table)
    assert table.compact() == ["2024-04-02"] and table.compact() == []
    assert table.read(days=["2024-04-01"]).inputFiles() == single and content(table) == before
    assert {d: len(f) for d, f in table.files().items()} == {"2024-04-01": 1, "2024-04-02": 1}
    # Replaced batches stay for queries that still read them, and are named for removal.
    assert len(table.retired()) == 2 and all(os.path.isdir(f) for f in table.retired())
    assert table.append(rows_of(spark, (2, "x")), "2") and table.read().count() == 4
    table.append(rows_of(spark, (2, "y")), "4")
    # Another object's batches are left in place, its own are deleted on request.
    other = DatedTable(spark, f"{workdir}/t", SCHEMA)
    other.append(rows_of(spark, (2, "z")), "5")
    other.compact(delete_replaced=True)
    assert len(table.retired()) == 4 and other.read().count() == 6


def test_history_csv_in_both_layouts(spark, workdir):
    current = os.path.join(workdir, "current.csv")
    with open(current, "w", encoding="utf-8") as f:
        # Invented rows in the stored layout, including an unpadded minute.
        f.write("time,gym_name,occupancy,weather_temp,weather_status\n")
        f.write("2022/08/06 14:0,Nord Halle,12/34,21,Clouds\n")
        f.write('2022/08/06 14:20,"Süd, Halle",87.3,,\n')
    log = history.read_history_csv(spark, current).withColumn("run_id", F.lit(1).cast("long"))
    log = log.withColumn("waiting", F.lit(None).cast("double"))
    layouts = spark.createDataFrame([(1, None, ["occupancy"])], ZONE_LAYOUTS_SCHEMA)
    typed = log.select([F.col(f.name).cast(f.dataType) for f in OCCUPANCY_LOG_SCHEMA.fields])
    readings = history.load_history(typed, layouts).collect()
    got = sorted((r["site"], r["occupancy"], r["weather_status"]) for r in readings)
    assert got == [("Nord Halle", 12.0, "Clouds"), ("Süd, Halle", 87.3, None)]

    repaired = os.path.join(workdir, "repaired.csv")
    with open(repaired, "w", encoding="utf-8") as f:
        f.write("current_time,gym_name,zone,occupancy,weather_temp,weather_status\n")
        f.write("2024/04/02 23:40,Nord Halle,occupancy,33.2,-4,Rain\n")
    back = history.read_history_csv(spark, repaired).first()
    assert (back["time"], back["zone"], back["weather_temp"]) == ("2024/04/02 23:40", "occupancy", -4.0)


def test_history_quarantine_table(spark, workdir):
    log = spark.createDataFrame([("2024/04/01 10:00", "A", "1", 1, "Rain", None, 1),
                                 ("garbled", "A", "1", 1, "Rain", None, 2)], OCCUPANCY_LOG_SCHEMA)
    layouts = spark.createDataFrame([(1, None, ["occupancy"])], ZONE_LAYOUTS_SCHEMA)
    table = os.path.join(workdir, "quarantine")
    readings = history.write_history_quarantine(spark, log, layouts, table)
    assert readings.count() == 1
    q = history.quarantined(spark, table).read().collect()
    assert [(r["time"], r["reason"]) for r in q] == [("garbled", "unparsable_time")]
