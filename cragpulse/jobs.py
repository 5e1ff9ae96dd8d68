"""Ready-to-run jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler or notebook calls. Each one reads the
tables it needs from ``<tables_dir>/<name>.parquet`` and returns a lazy
DataFrame (jobs that must write, such as model training or CSV export, write
below ``spark.checkpoint.dir`` and return what they wrote).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragpulse.functions import html
from cragpulse.functions.timeslots import parse_log_time
from cragpulse.operators import (
    catalog,
    comparisons,
    extract,
    layout_periods,
    nearest,
    profiles,
    series,
    similar_names,
    weather,
)
from cragpulse.operators import repair as rp
from cragpulse.plans import backfill, forecast, ingest, quantiles
from cragpulse.plans import repair as repair_plan
from cragpulse.plans.ingest import IngestInputs
from cragpulse.session import scratch_path
from cragpulse.sources import history
from cragpulse.sources.dated import DatedTable
from cragpulse.sources.tables import TableSet, spread
from cragpulse.sources.tables import read_landed_payloads as landed
from cragpulse.streaming.ingest import run_ingest_stream
from cragpulse.streaming.profiles import run_profile_stream


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _readings(spark: SparkSession, tables_dir: str, site: str | None = None) -> DataFrame:
    """Typed readings of all gyms, or of one: its filter then reaches the scan of the log."""
    t = _tables(spark, tables_dir)
    log = t.occupancy_log()
    if site is not None:
        log = log.filter(F.col("gym_name") == site)
    return history.load_history(log, t.zone_layouts())


def _spread_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of all gyms whose log is dealt out to all tasks before it is parsed, however few files it has."""
    t = _tables(spark, tables_dir)
    return history.load_history(spread(t.occupancy_log()), t.zone_layouts())


# --- history ----------------------------------------------------------------

def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the stored log; rows whose time does not parse are set aside in a table of their own."""
    t = _tables(spark, tables_dir)
    quarantine = scratch_path(spark, "history_quarantine")
    return history.write_history_quarantine(spark, t.occupancy_log(), t.zone_layouts(), quarantine)


def split_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.split_zones(t.occupancy_log(), t.zone_layouts()).select(
        "time", "gym_name", "run_id", "occupancy", "zone_names", "zone_values"
    )


def parse_format_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.parse_format_time(_tables(spark, tables_dir).occupancy_log())


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.dedupe_readings(_readings(spark, tables_dir))


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.latest_reading(_readings(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str, site: str | None = None,
                    weekday: int | None = None) -> DataFrame:
    """Mean occupancy per weekday and time of day; of all gyms and weekdays unless one is named."""
    readings = _readings(spark, tables_dir, site)
    if weekday is not None:
        readings = series.filter_weekday(readings, weekday)
    return profiles.weekday_profile(readings)


def _default_site_day(readings: DataFrame) -> DataFrame:
    return series.busiest_site_latest_day(readings)


def _stored(spark: SparkSession, history_path: str, first, last, site: str | None = None) -> DataFrame:
    """Readings of the stored history table from a range of dates; no other date's files are looked at."""
    readings = DatedTable(spark, history_path).read(first, last)
    return readings if site is None else readings.filter(F.col("site") == site)


def filter_site_day(spark: SparkSession, tables_dir: str, site: str | None = None,
                    day=None, history_path: str | None = None) -> DataFrame:
    """One gym's readings on one date; defaults to the busiest gym's latest date.

    With both named, ``history_path`` may name the stored history table, laid
    out by date, to be read instead of the whole log.
    """
    if history_path is not None:
        return series.filter_site_day(_stored(spark, history_path, day, day), site, day)
    r = _readings(spark, tables_dir)
    if site is not None and day is not None:
        return series.filter_site_day(r, site, day)
    best = F.broadcast(_default_site_day(r))
    if site is not None:
        best = r.filter(F.col("site") == site).select(
            F.lit(site).alias("site"), F.max(F.to_date("ts")).alias("day"))
    if day is not None:
        best = best.select("site", F.lit(day).alias("day"))
    picked = r.join(best, (r["site"] == best["site"]) & (F.to_date(r["ts"]) == best["day"]))
    return picked.select(r["ts"], r["zone"], r["occupancy"], r["waiting"], r["ingest_seq"])


def filter_site_weekday(spark: SparkSession, tables_dir: str, site: str | None = None,
                        weekday: int = 0) -> DataFrame:
    """One gym's readings on one weekday; defaults to the busiest gym and Monday."""
    r = _readings(spark, tables_dir)
    if site is not None:
        return series.filter_site_weekday(r, site, weekday)
    best = F.broadcast(_default_site_day(r).select("site"))
    if not 0 <= weekday <= 6:
        raise ValueError(f"weekday must be 0..6, got {weekday}")
    return r.join(best, "site", "left_semi").filter(F.weekday("ts") == weekday)


def filter_recent_days(spark: SparkSession, tables_dir: str, as_of=None, history_path: str | None = None) -> DataFrame:
    """Readings of the 30 days before a date and of the date itself, by default the latest; see ``filter_site_day``."""
    if history_path is not None:
        table = DatedTable(spark, history_path)
        last = as_of or date.fromisoformat(table.days(date.min, date.max)[-1])
        return table.read(last - timedelta(days=30), last).drop("day")
    return series.filter_recent_days(_readings(spark, tables_dir), as_of)


def filter_opening_hours(spark: SparkSession, tables_dir: str, start: str = "07:00",
                         end: str = "23:00") -> DataFrame:
    return series.filter_opening_hours(_readings(spark, tables_dir), start, end)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.drop_incomplete_rows(_readings(spark, tables_dir))


def order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.order_readings(_readings(spark, tables_dir))


def day_series(spark: SparkSession, tables_dir: str, site: str | None = None, day=None,
               history_path: str | None = None) -> DataFrame:
    """Occupancy curves per date; of all gyms and dates unless one is named. See ``filter_site_day``."""
    if history_path is not None:
        return series.day_series(_stored(spark, history_path, day, day, site).drop("day"))
    readings = _readings(spark, tables_dir, site)
    if day is not None:
        readings = readings.filter(F.to_date("ts") == F.lit(day))
    return series.day_series(readings)


def unpivot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return series.unpivot_series(history.split_zones(t.occupancy_log(), t.zone_layouts()))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.calendar_features(_readings(spark, tables_dir))


def next_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.next_slot_times(_readings(spark, tables_dir))


def weekday_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    zoned = history.split_zones(t.occupancy_log(), t.zone_layouts()).withColumn(
        "ts", parse_log_time(F.col("time")))
    return profiles.weekday_zone_profile(zoned)


def weekday_profile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weekday_profile_quantiles(_readings(spark, tables_dir))


def list_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.list_sites(t.occupancy_log(), t.gyms())


def recent_site_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.recent_site_days(series.filter_recent_days(_readings(spark, tables_dir)))


# --- repair -----------------------------------------------------------------

def build_slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.build_slot_grid(_readings(spark, tables_dir))


def find_missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.find_missing_slots(_readings(spark, tables_dir))


def find_off_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.find_off_grid(_readings(spark, tables_dir))


def remove_off_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.remove_off_grid(_readings(spark, tables_dir))


def insert_missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.insert_missing_slots(_readings(spark, tables_dir))


def _slotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.insert_missing_slots(_readings(spark, tables_dir))


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.interpolate_linear(_slotted(spark, tables_dir))


def extrapolate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.extrapolate_edges(_slotted(spark, tables_dir))


def fill_sparse_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fill_sparse_day_mean(_slotted(spark, tables_dir))


def fill_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fill_status(_slotted(spark, tables_dir))


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fill_gaps(_slotted(spark, tables_dir))


def fill_method_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fill_method_report(_slotted(spark, tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.gap_report(_readings(spark, tables_dir))


def repair_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_plan.repair_series(_readings(spark, tables_dir))


def repair_queue_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_plan.repair_queue_length(_readings(spark, tables_dir))


def repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = _readings(spark, tables_dir)
    return repair_plan.repair_audit(readings, repair_plan.repaired(readings))


def export_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired history as CSV below the checkpoint root and read it back."""
    path = scratch_path(spark, "repaired_csv")
    repair_plan.write_repaired_csv(repair_plan.repaired(_readings(spark, tables_dir)), path)
    return repair_plan.read_repaired_csv(spark, path)


# --- catalogue and ingest ------------------------------------------------------

def _ingest(spark: SparkSession, tables_dir: str):

    return IngestInputs.from_tables(_tables(spark, tables_dir))


def read_site_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_site_catalog(_tables(spark, tables_dir).gyms())


def site_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.site_locations(_tables(spark, tables_dir).gyms())


def read_feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_feature_vocabulary(_tables(spark, tables_dir).feature_names())


def attach_site_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.attach_site_metadata(_readings(spark, tables_dir), _tables(spark, tables_dir).gyms())


def catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.catalog_issues(t.gyms(), t.routes(), t.weather_obs())


def unmatched_board_halls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.unmatched_board_halls(t.payloads(), t.gyms(), t.routes())


def read_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(_tables(spark, tables_dir).payloads())


def route_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return extract.route_sites(t.gyms(), t.routes())


def extract_crowd_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_crowd_json(_ingest(spark, tables_dir).read_gyms())


def extract_margin_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_margin_percent(_ingest(spark, tables_dir).read_gyms())


def extract_pointer_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_pointer_percent(_ingest(spark, tables_dir).read_gyms())


def extract_zone_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_zone_bars(_ingest(spark, tables_dir).read_gyms())


def extract_hall_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_hall_board(_ingest(spark, tables_dir).read_gyms())


def extract_headcount_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_headcount_ratio(_ingest(spark, tables_dir).read_gyms())


def extract_framed_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_framed_percent(_ingest(spark, tables_dir).read_gyms())


def dispatch_extractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir).dispatched()


def drop_empty_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.drop_empty_readings(_ingest(spark, tables_dir).dispatched())


def normalize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir).weather()


def attach_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _ingest(spark, tables_dir)
    runs = i.payloads.select("run_id").distinct()
    return weather.attach_weather(extract.gym_runs(runs, i.gyms.select("gym_name", "location")), i.weather())


def weather_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_failures(_tables(spark, tables_dir).weather_obs())


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir).runs().select("run_id", "run_started_at", "local_ts")


def snap_to_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir).runs().select("run_id", "local_ts", "slot_ts")


def run_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir).runs().select(
        "run_id", "local_ts", "slot_ts", "stored", "runs_in_slot")


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_batch(_ingest(spark, tables_dir))


def _meter_zones(body: Column) -> Column:
    percent = html.hall_meter(body)
    return F.when(percent.isNotNull(), F.array(percent))


def ingest_added_extractor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest with an extractor added by name, for gyms whose page shows a hall meter."""
    tables = _tables(spark, tables_dir)
    inputs = IngestInputs.from_tables(tables, added=[extract.AddedExtractor("beta_widget", _meter_zones)])
    inputs.payloads = inputs.payloads.unionByName(tables.widget_payloads())
    return ingest.ingest_batch(inputs)


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_run_summary(_ingest(spark, tables_dir))


def extraction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined gym runs, written to their own table and read back."""
    rows = ingest.extraction_quarantine(_ingest(spark, tables_dir))
    table = ingest.unreadable(spark, scratch_path(spark, "quarantine"))
    table.append(rows, day="slot_ts")
    return table.read().drop("day")


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.merge_history(_tables(spark, tables_dir).occupancy_log(),
                                ingest.as_history_rows(_ingest(spark, tables_dir)))


def _appended_readings(spark: SparkSession, tables_dir: str) -> DatedTable:
    """A new table holding the stored history and the ingested batch, appended to it."""
    table = DatedTable(spark, scratch_path(spark, "readings"))
    table.append(_readings(spark, tables_dir), "history")
    batch = ingest.ingest_batch(_ingest(spark, tables_dir)).withColumn(
        "waiting", F.lit(None).cast("double"))
    table.append(batch)
    return table


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored history, append the ingested batch, and read the table back."""
    return _appended_readings(spark, tables_dir).read().drop("day")


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the files that appends left in the stored history, and read the table back."""
    table = _appended_readings(spark, tables_dir)
    table.compact(delete_replaced=True)
    return table.read().drop("day")


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored history from all landed responses, as a new table."""
    return backfill.run_backfill(spark, tables_dir, scratch_path(spark, "backfilled_history"))


# --- forecast --------------------------------------------------------------------

def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.training_features(_readings(spark, tables_dir)).select(*forecast.FEATURE_COLUMNS)


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default boosted trees, save the model, report training errors."""
    return forecast.train_and_save(spark, _spread_readings(spark, tables_dir), tables_dir)[1]


def train_gbt_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the deeper, faster-learning preset and report its training errors."""
    return forecast.train_and_save(spark, _spread_readings(spark, tables_dir), tables_dir + "#deep",
                                   forecast.DEEP)[1]


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.save_load_check(spark, _spread_readings(spark, tables_dir), tables_dir)


def predict_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = _spread_readings(spark, tables_dir)
    return forecast.predict_occupancy(forecast.load_or_train(spark, readings, tables_dir), readings)


def forecast_next_slot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    readings = _spread_readings(spark, tables_dir)
    model = forecast.load_or_train(spark, readings, tables_dir)
    return forecast.forecast_next_slot(model, readings, as_of)


def scoring_features(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return forecast.scoring_features(_readings(spark, tables_dir), as_of)


def vocabulary_scoring_vector(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    scoring = forecast.scoring_features(_readings(spark, tables_dir), as_of)
    return forecast.vocabulary_scoring_vector(scoring, _tables(spark, tables_dir).feature_names())


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.one_hot_encode(_tables(spark, tables_dir).occupancy_log(), "weather_status")


def repeated_kfold_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.repeated_kfold_mae(spark, _spread_readings(spark, tables_dir))


def backtest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.backtest_forecast(_spread_readings(spark, tables_dir))


# --- streaming -------------------------------------------------------------------

def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous ingest over everything landed, then read its readings."""
    return run_ingest_stream(spark, tables_dir, scratch_path(spark, "ingest_stream")).readings_view()


def stream_latest_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous ingest and return its live board."""
    return run_ingest_stream(spark, tables_dir, scratch_path(spark, "live_board")).live_board()


def stream_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the history log as a stream into the weekday profile."""
    return run_profile_stream(spark, tables_dir, scratch_path(spark, "weekday_profile_stream")).profile()


# --- further reports ------------------------------------------------------------------

def occupancy_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each weather state moves the crowd: mean occupancy per gym, zone and state."""
    return profiles.occupancy_by_weather(_readings(spark, tables_dir))


def busiest_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest weekday time slots of every gym zone."""
    return profiles.busiest_slots(profiles.weekday_profile(_readings(spark, tables_dir)))


def day_against_usual(spark: SparkSession, tables_dir: str, site: str | None = None, day=None) -> DataFrame:
    """Curves per date beside the usual ones; of all gyms and dates unless one is named."""
    return comparisons.day_against_usual(_readings(spark, tables_dir, site), day)


def zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.zone_share(_readings(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.feed_outages(_readings(spark, tables_dir))


def quietest_gym_in_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.quietest_gym_in_town(_readings(spark, tables_dir), _tables(spark, tables_dir).gyms())


def history_by_layout_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings told apart by whether the gym stored one value or one per zone at the time; the periods are written."""
    t = _tables(spark, tables_dir)
    path = scratch_path(spark, "layout_periods")
    layout_periods.layout_days(layout_periods.rows_with_values(t.occupancy_log(), t.zone_layouts())).write.parquet(path)
    return layout_periods.by_layout_period(t.occupancy_log(), t.zone_layouts(), spark.read.parquet(path))


def restore_history_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with weather that it lacks taken from the landed lookups."""
    t = _tables(spark, tables_dir)
    return weather.restore_weather(_readings(spark, tables_dir), t.gyms(), t.weather_obs())


def nearest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of every gym and collector run, from the nearest place where the gym's own has none."""
    t = _tables(spark, tables_dir)
    return nearest.nearest_weather(t.gyms(), t.payloads(), weather.normalize_weather(t.weather_obs()))


def suggest_hall_gyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gym that each unclaimed hall of the shared board most likely belongs to."""
    return similar_names.suggest_gyms(unmatched_board_halls(spark, tables_dir), _tables(spark, tables_dir).gyms())


def occupancy_quantiles_by_range(spark: SparkSession, tables_dir: str, first: date | None = None,
                                 last: date | None = None) -> DataFrame:
    """Median and 90th percentile per gym zone over a range of dates, by default each month, from daily summaries."""
    table = quantiles.summaries(spark, scratch_path(spark, "daily_summaries"))
    quantiles.write_summaries(_readings(spark, tables_dir), table)
    if first is None or last is None:
        return quantiles.quantiles_by_month(table)
    return quantiles.quantiles_between(table, first, last)


def repair_changed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired history after its latest date arrived: only that date is repaired and rewritten."""
    stored = DatedTable(spark, scratch_path(spark, "history"))
    result = DatedTable(spark, scratch_path(spark, "repaired"), repair_plan.REPAIRED)
    readings = _spread_readings(spark, tables_dir).withColumn("_day", F.to_date("ts"))
    latest = readings.agg(F.max("_day")).first()[0]
    repair_plan.repair_new_readings(stored, result, readings.where(F.col("_day") < F.lit(latest)).drop("_day"))
    touched = repair_plan.repair_new_readings(stored, result, readings.where(F.col("_day") == F.lit(latest)).drop("_day"))
    return result.read().withColumn("rewritten", F.col("day").isin(touched)).drop("day")


def replay_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every past reading, the forecast that could have been given with the weather known by then."""
    return forecast.replay_forecasts(_spread_readings(spark, tables_dir))
