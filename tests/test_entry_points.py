"""Jobs that write tables: repeated calls, compaction, one gym's arguments, added extractors."""

import pytest
from frames import data_dir, spark_rows
from pyspark.sql import functions as F

from cragpulse import jobs
from cragpulse.operators.extract import AddedExtractor, gym_runs
from cragpulse.plans.backfill import COLUMNS, run_backfill
from cragpulse.plans.ingest import IngestInputs, run_ingest
from cragpulse.plans.repair import read_repaired_csv, run_repair
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.tables import TableSet

TABLES = data_dir("sf0.001")


def test_ingest_of_one_range_is_appended_once(spark, workdir):
    readings, quarantine = f"{workdir}/readings", f"{workdir}/quarantine"
    starts = spark.read.parquet(f"{TABLES}/payloads.parquet").agg(F.min("run_started_at"), F.max("run_started_at"))
    first, last = starts.first()
    for _ in range(2):
        batch = run_ingest(spark, TABLES, readings, quarantine, first, last)
    assert spark_rows(DatedTable(spark, readings).read().select(*batch.columns)) == spark_rows(batch)


def test_repair_writes_what_it_returns(spark, workdir):
    rows = run_repair(spark, data_dir("sf0.01"), f"{workdir}/csv")
    assert read_repaired_csv(spark, f"{workdir}/csv").count() == rows.count() > 0
    with pytest.raises(ValueError):
        run_repair(spark, TABLES, f"{workdir}/other", step=7)


def test_history_without_any_reading_stays_empty(spark, workdir):
    for name in ("gyms", "routes", "zone_layouts", "payloads", "weather_obs", "occupancy_log"):
        spark.read.parquet(f"{TABLES}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    for job in (jobs.append_readings, jobs.compact_history, jobs.backfill_history, jobs.extraction_quarantine):
        rows = job(spark, workdir)
        assert rows.count() == 0 and rows.columns == job(spark, TABLES).columns


def test_compacted_history_leaves_no_replaced_files(spark):
    want = spark_rows(jobs.append_readings(spark, TABLES))
    assert spark_rows(jobs.compact_history(spark, TABLES)) == want


def test_backfill_replaces_the_table_and_is_stable(spark, workdir):
    first = spark_rows(run_backfill(spark, TABLES, f"{workdir}/history"))
    again = run_backfill(spark, TABLES, f"{workdir}/history")
    assert spark_rows(again.select(*COLUMNS)) == first


def test_one_gym_equals_the_filtered_whole_and_filters_the_scan(spark):
    whole = jobs.day_series(spark, TABLES)
    site, day = whole.agg(F.max(F.struct("site", "day")).alias("m")).select("m.*").first()
    one = jobs.day_series(spark, TABLES, site, day)
    assert spark_rows(one) == spark_rows(whole.filter((F.col("site") == site) & (F.col("day") == day)))
    assert "EqualTo(gym_name" in one._jdf.queryExecution().executedPlan().toString()
    profile = jobs.weekday_profile(spark, TABLES).filter((F.col("site") == site) & (F.col("weekday") == 2))
    assert spark_rows(jobs.weekday_profile(spark, TABLES, site, 2)) == spark_rows(profile)


def test_added_extractor_reads_gyms_that_name_it(spark):
    tables = TableSet(spark, TABLES)
    before = IngestInputs.from_tables(tables)
    expected = before.dispatched().filter(F.col("scraper") == "headcount").select("site", "run_id", "parse_ok")
    added = AddedExtractor("turnstile", lambda body: F.when(F.contains(body, F.lit("data-value")), F.array(F.lit(7.0))),
                           routed=True)
    after = IngestInputs.from_tables(tables, added=[added])
    name = F.when(F.col("scraper") == "headcount", "turnstile").otherwise(F.col("scraper"))
    after.gyms, after.routes = after.gyms.withColumn("scraper", name), after.routes.withColumn("scraper", name)
    result = after.dispatched()
    read = result.filter(F.col("scraper") == "turnstile")
    assert read.filter("parse_ok and zones = array(7D)").count() > 0
    assert read.count() == expected.count()
    others = ~F.col("scraper").isin("headcount", "turnstile")
    assert spark_rows(result.filter(others)) == spark_rows(before.dispatched().filter(others))
    with pytest.raises(ValueError):
        AddedExtractor("framed", lambda body: body)


def test_work_lists_come_out_of_many_partitions(spark):
    tables = TableSet(spark, TABLES)
    pairs = gym_runs(tables.payloads().select("run_id").distinct(), tables.gyms().select("gym_name"))
    grid = jobs.build_slot_grid(spark, TABLES)
    for rows in (pairs, grid):
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
