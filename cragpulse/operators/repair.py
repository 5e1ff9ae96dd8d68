"""Put each (site, zone) series on a regular grid and fill its gaps.

The grid holds every slot ``start, start + step, ... end`` (aligned to
midnight) on every date between a series' first and last reading. Missing
slots become placeholder rows; placeholder and null-occupancy rows are
*targets*, filled from *donors*: rows of the same site, zone and local date
whose occupancy, weather_temp and weather_status are all present, taken
before any filling.

All fill methods share one window pass over ``(site, zone, date)``, ordered
by time. Non-donor rows have their donor columns nulled, so ``lag`` and
``lead`` with ``IGNORE NULLS`` find the neighbouring donors directly. A
site-day window holds at most one row per distinct timestamp of that day, so
partitions stay small however large a site is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators.series import dedupe_readings
from cragpulse.session import checkpoint_root

DEFAULT_START = "07:20"
DEFAULT_END = "23:40"
DEFAULT_STEP = 20
# Days with at least this many donors are filled along lines between donors;
# sparser days get the donors' plain mean.
LINE_MIN_DONORS = 6

SLOT_COLUMNS = ["site", "zone", "ts", "occupancy", "weather_temp", "weather_status", "ingest_seq"]


class Grid:
    """A validated slot grid: minutes of day that are slots."""

    def __init__(self, start: str = DEFAULT_START, end: str = DEFAULT_END, step: int = DEFAULT_STEP):
        a, b = ts_fn.check_grid(start, end, step)
        self.start, self.end, self.step = a, b, step
        self.first = -(-a // step) * step
        if self.first > b:
            raise ValueError(f"no slot of {step} minutes lies within {start}-{end}")

    def on_grid(self, ts: Column) -> Column:
        """Whether a timestamp is a slot (the date range is the series' own)."""
        mod = ts_fn.minute_of_day(ts)
        return (
            (F.second(ts) == 0)
            & (F.pmod(mod, F.lit(self.step)) == 0)
            & mod.between(self.start, self.end)
        )


def build_slot_grid(readings: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Every slot of every (site, zone) series between its first and last local date."""
    grid = grid or Grid()
    bounds = readings.groupBy("site", "zone").agg(
        F.min(F.to_date("ts")).alias("d0"), F.max(F.to_date("ts")).alias("d1")
    )
    days = bounds.select("site", "zone", F.explode(F.sequence("d0", "d1")).alias("day"))
    # A fixed number of partitions: adaptive execution would merge the few days into one task.
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = days.repartition(parts, "site", "zone", "day")
    minutes = F.sequence(F.lit(grid.first), F.lit(grid.end), F.lit(grid.step))
    slots = days.select("site", "zone", "day", F.explode(minutes).alias("m"))
    return slots.select(
        "site", "zone", F.timestamp_add("MINUTE", F.col("m"), F.col("day").cast("timestamp_ntz")).alias("ts")
    )


def find_missing_slots(readings: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Grid slots that no reading has at exactly that time (null values still count)."""
    present = readings.select("site", "zone", "ts")
    return build_slot_grid(readings, grid).join(present, ["site", "zone", "ts"], "left_anti")


def find_off_grid(readings: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Distinct (site, zone, ts) of readings that are not slots of their series."""
    grid = grid or Grid()
    return readings.filter(~grid.on_grid(F.col("ts"))).select("site", "zone", "ts").distinct()


def remove_off_grid(readings: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Readings on the grid, unchanged; off-grid rows are removed, never moved."""
    grid = grid or Grid()
    return readings.filter(grid.on_grid(F.col("ts")))


def insert_missing_slots(readings: DataFrame, grid: Grid | None = None, with_queue: bool = False) -> DataFrame:
    """Last reading per (site, zone, ts) plus a null placeholder per missing slot.

    ``with_queue`` keeps the queue length ``waiting``; filling then treats it as
    a further measure, which donors must have and targets receive.

    The de-duplicated series feeds the grid bounds, the missing-slot
    anti-join and the union, so it is checkpointed once: the history is
    parsed a single time and the later window pass restarts from it after a
    failure.
    """
    checkpoint_root(readings.sparkSession)
    columns = [*SLOT_COLUMNS, "waiting"] if with_queue else SLOT_COLUMNS
    s = dedupe_readings(readings).select(*columns).checkpoint(eager=True)
    missing = find_missing_slots(s, grid)
    placeholders = missing.select(
        "site", "zone", "ts",
        F.lit(None).cast("double").alias("occupancy"),
        F.lit(None).cast("double").alias("weather_temp"),
        F.lit(None).cast("string").alias("weather_status"),
        F.lit(None).cast("long").alias("ingest_seq"),
    )
    return s.unionByName(placeholders, allowMissingColumns=True)


def _ignore_nulls(fn: str, col: str, offset: int, w: Window) -> Column:
    return F.expr(f"{fn}({col}, {offset}) IGNORE NULLS").over(w)


def donor_context(slotted: DataFrame) -> DataFrame:
    """Slotted rows with their day's donor count, neighbours and means.

    Adds ``is_target``, ``donors``, the neighbouring donors before (``p1``,
    ``p2``) and after (``n1``, ``n2``) as (time in seconds, occupancy,
    temperature) columns, the day means and the neighbouring donor states.
    """
    donor = (
        F.col("occupancy").isNotNull()
        & F.col("weather_temp").isNotNull()
        & F.col("weather_status").isNotNull()
    )
    queue = "waiting" in slotted.columns
    if queue:
        donor = donor & F.col("waiting").isNotNull()
    base = slotted.withColumn("_day", F.to_date("ts")).select(
        "*",
        F.col("occupancy").isNull().alias("is_target"),
        F.when(donor, ts_fn.epoch_seconds(F.col("ts"))).alias("_dt"),
        F.when(donor, F.col("occupancy")).alias("_dy"),
        F.when(donor, F.col("weather_temp")).alias("_dw"),
        F.when(donor, F.col("weather_status")).alias("_ds"),
        *([F.when(donor, F.col("waiting")).alias("_dq")] if queue else []),
    )
    day = Window.partitionBy("site", "zone", "_day")
    ordered = day.orderBy("ts")
    cols = [
        F.count("_dt").over(day).alias("donors"),
        F.avg("_dy").over(day).alias("mean_occupancy"),
        F.avg("_dw").over(day).alias("mean_temp"),
        F.last("_ds", True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_status"),
        F.first("_ds", True).over(ordered.rowsBetween(1, Window.unboundedFollowing)).alias("next_status"),
    ]
    sources = [("_dt", "t"), ("_dy", "y"), ("_dw", "w")]
    if queue:
        sources.append(("_dq", "q"))
        cols.append(F.avg("_dq").over(day).alias("mean_waiting"))
    for tag, fn, k in (("p1", "lag", 1), ("p2", "lag", 2), ("n1", "lead", 1), ("n2", "lead", 2)):
        for src, dst in sources:
            cols.append(_ignore_nulls(fn, src, k, ordered).alias(f"{tag}_{dst}"))
    return base.select("*", *cols).drop("_dt", "_dy", "_dw", "_ds", "_dq")


def _method() -> Column:
    many = F.col("donors") >= LINE_MIN_DONORS
    return (
        F.when(F.col("donors") == 0, "no_donor")
        .when(~many, "day_mean")
        .when(F.col("p1_t").isNull(), "left_edge")
        .when(F.col("n1_t").isNull(), "right_edge")
        .otherwise("interior")
    )


def _line(t0: str, t1: str, v: str) -> Column:
    """Value on the line through (t0, y0) and (t1, y1) at the row's time."""
    x = ts_fn.epoch_seconds(F.col("ts"))
    y0, y1 = F.col(f"{t0}_{v}"), F.col(f"{t1}_{v}")
    x0, x1 = F.col(f"{t0}_t"), F.col(f"{t1}_t")
    return y0 + (y1 - y0) * (x - x0).cast("double") / (x1 - x0).cast("double")


def _clean_zero(c: Column) -> Column:
    """Turn a rounded -0.0 into 0.0."""
    return c + F.lit(0.0)


def _line_value(v: str) -> Column:
    method = F.col("method")
    raw = (
        F.when(method == "interior", _line("p1", "n1", v))
        .when(method == "left_edge", _line("n1", "n2", v))
        .when(method == "right_edge", _line("p2", "p1", v))
    )
    return _clean_zero(F.bround(raw, 0))


def fill_values(slotted: DataFrame) -> DataFrame:
    """Targets with their method, donor count and filled values.

    Columns: site, zone, ts, method, donors, line_occupancy, line_temp,
    mean_occupancy, mean_temp, fill_status.
    """
    ctx = donor_context(slotted).filter("is_target").withColumn("method", _method())
    return ctx.select(
        "site", "zone", "ts", "method", "donors",
        F.greatest(_line_value("y"), F.lit(0.0)).alias("line_occupancy"),
        _line_value("w").alias("line_temp"),
        "mean_occupancy", "mean_temp",
        F.when(F.col("donors") > 0, F.coalesce("prev_status", "next_status")).alias("fill_status"),
    )


def interpolate_linear(slotted: DataFrame) -> DataFrame:
    """Interior targets of days with 6+ donors: value on the line between neighbours."""
    f = fill_values(slotted).filter(F.col("method") == "interior")
    return f.select("site", "zone", "ts", F.col("line_occupancy").alias("occupancy"),
                    F.col("line_temp").alias("weather_temp"))


def extrapolate_edges(slotted: DataFrame) -> DataFrame:
    """Targets before the first or after the last donor of days with 6+ donors."""
    f = fill_values(slotted).filter(F.col("method").isin("left_edge", "right_edge"))
    return f.select("site", "zone", "ts", F.col("line_occupancy").alias("occupancy"),
                    F.col("line_temp").alias("weather_temp"))


def fill_sparse_day_mean(slotted: DataFrame) -> DataFrame:
    """Targets of days with 1-5 donors: the donors' unrounded means."""
    f = fill_values(slotted).filter(F.col("method") == "day_mean")
    return f.select("site", "zone", "ts", F.col("mean_occupancy").alias("occupancy"),
                    F.col("mean_temp").alias("weather_temp"))


def fill_status(slotted: DataFrame) -> DataFrame:
    """Targets of days with a donor: previous donor's state, else the next's."""
    f = fill_values(slotted).filter(F.col("donors") > 0)
    return f.select("site", "zone", "ts", F.col("fill_status").alias("weather_status"))


def fill_method_report(slotted: DataFrame) -> DataFrame:
    """Every target with the method that fills it (or ``no_donor``) and its day's donors."""
    f = fill_values(slotted)
    return f.select("site", "zone", "ts", "method", F.col("donors").cast("int").alias("donors"))


def fill_gaps(slotted: DataFrame) -> DataFrame:
    """Every slotted row, targets filled by the method their donor count selects."""
    ctx = donor_context(slotted).withColumn("method", _method())
    line = F.col("method").isin("interior", "left_edge", "right_edge")
    mean = F.col("method") == "day_mean"
    filled = F.col("is_target") & (F.col("donors") > 0)
    occ = F.when(line, F.greatest(_line_value("y"), F.lit(0.0))).when(mean, F.col("mean_occupancy"))
    temp = F.when(line, _line_value("w")).when(mean, F.col("mean_temp"))
    queue = []
    if "waiting" in slotted.columns:
        waiting = F.when(line, F.greatest(_line_value("q"), F.lit(0.0))).when(mean, F.col("mean_waiting"))
        queue = [F.when(filled, waiting).otherwise(F.col("waiting")).alias("waiting")]
    return ctx.select(
        "site", "zone", "ts",
        F.when(filled, occ).otherwise(F.col("occupancy")).alias("occupancy"),
        F.when(filled, temp).otherwise(F.col("weather_temp")).alias("weather_temp"),
        F.when(filled, F.coalesce("prev_status", "next_status"))
        .otherwise(F.col("weather_status")).alias("weather_status"),
        "ingest_seq", *queue,
    )


def gap_report(readings: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Per (site, zone): missing grid slots and distinct off-grid reading times.

    Missing slots are those of all dates between a series' first and last
    reading, less its distinct times on the grid, so no grid is built.
    """
    grid = grid or Grid()
    times = readings.select("site", "zone", "ts").distinct()
    per_day = (grid.end - grid.first) // grid.step + 1
    span = F.date_diff(F.max(F.to_date("ts")), F.min(F.to_date("ts"))) + 1
    on_grid = F.count_if(grid.on_grid(F.col("ts")))
    return times.groupBy("site", "zone").agg(
        F.coalesce(span * per_day - on_grid, F.lit(0)).cast("long").alias("missing_slots"),
        F.count_if(~grid.on_grid(F.col("ts"))).alias("off_grid"),
    )
