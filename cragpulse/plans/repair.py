"""The repair job: regular, gap-free history per (site, zone), newest first.

Steps: keep the last reading per (site, zone, ts); add placeholders for missing
grid slots; fill gaps from same-day donors; drop off-grid rows and rows still
incomplete (days without donors vanish); number rows newest first; optionally
write the result as a headed CSV in the stored text format.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragpulse.functions import numbers
from cragpulse.functions import timeslots as ts_fn
from cragpulse.operators import repair as rp
from cragpulse.operators.positions import number_in_order
from cragpulse.operators.series import MEASURES, drop_incomplete_rows
from cragpulse.sources.dated import READINGS, DatedTable

CSV_HEADER = ["current_time", "gym_name", "zone", "occupancy", "weather_temp", "weather_status"]
AUDIT_COLUMNS = ["site", "zone", "ts", "occupancy", "weather_temp", "weather_status"]
# Options for a CSV that standard readers parse back: RFC-style doubled quotes.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def repaired(readings: DataFrame, grid: rp.Grid | None = None, with_queue: bool = False) -> DataFrame:
    """Filled, on-grid, complete rows without numbering."""
    grid = grid or rp.Grid()
    slotted = rp.insert_missing_slots(readings, grid, with_queue)
    filled = rp.fill_gaps(slotted)
    measures = [*MEASURES, "waiting"] if with_queue else MEASURES
    return drop_incomplete_rows(rp.remove_off_grid(filled, grid), measures)


def repair_series(readings: DataFrame, grid: rp.Grid | None = None) -> DataFrame:
    """Repaired rows with ``rn`` numbering them by ts descending, then site, zone."""
    rows = repaired(readings, grid).select(
        "site", "zone", "ts", "occupancy", "weather_temp", "weather_status"
    )
    numbered = number_in_order(rows, [F.col("ts").desc(), "site", "zone"], "rn")
    return numbered.select("site", "zone", "ts", "occupancy", "weather_temp", "weather_status", "rn")


REPAIRED = T.StructType([f for f in READINGS.fields if f.name in AUDIT_COLUMNS])


def repair_new_readings(history: DatedTable, repaired_table: DatedTable, new: DataFrame,
                        grid: rp.Grid | None = None, batch_id: str | None = None) -> list[date]:
    """Entry point: add readings to the stored history and repair only the dates that they touch; these dates.

    Gaps are filled from readings of the same date alone, so other dates'
    repaired rows stay right, and their files stay as they are.
    """
    new = new.persist()
    try:
        touched = sorted(r["day"] for r in new.select(F.to_date("ts").alias("day")).distinct().collect())
        history.append(new, batch_id)
    finally:
        new.unpersist()
    if touched:
        repaired_table.replace(repaired(history.read(days=touched), grid), touched, batch_id)
    return touched


def repair_queue_length(readings: DataFrame, grid: rp.Grid | None = None) -> DataFrame:
    """Repaired rows of gyms that report a queue, its length filled like occupancy and temperature."""
    columns = ["site", "zone", "ts", "occupancy", "waiting", "weather_temp", "weather_status"]
    rows = repaired(readings, grid, with_queue=True).select(*columns)
    return number_in_order(rows, [F.col("ts").desc(), "site", "zone"], "rn").select(*columns, "rn")


def repair_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row and null counts per column for the input and the repaired output."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in AUDIT_COLUMNS],
        )
        return agg.unpivot(["n_rows"], AUDIT_COLUMNS, "column_name", "n_null").select(
            F.lit(name).alias("stage"), "column_name", "n_rows", F.col("n_null").cast("long")
        )

    return stage(before, "before").unionByName(stage(after, "after"))


def as_csv_records(rows: DataFrame) -> DataFrame:
    """Repaired rows as text columns in the stored history format."""
    return rows.select(
        ts_fn.format_log_time(F.col("ts")).alias("current_time"),
        F.col("site").alias("gym_name"),
        "zone",
        numbers.format_number(F.col("occupancy")).alias("occupancy"),
        numbers.format_number(F.col("weather_temp")).alias("weather_temp"),
        "weather_status",
        "ts",
    )


def write_repaired_csv(rows: DataFrame, path: str) -> None:
    """Write repaired rows as one CSV folder, header line, newest first, no index."""
    records = as_csv_records(rows).orderBy(F.col("ts").desc(), "gym_name", "zone").drop("ts")
    records.write.mode("error").options(**CSV_OPTIONS).csv(path)


def read_repaired_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a repaired CSV folder back as text columns."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_HEADER])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def run_repair(spark: SparkSession, tables_dir: str, output_path: str,
               start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END,
               step: int = rp.DEFAULT_STEP) -> DataFrame:
    """Entry point: repair the stored history under ``tables_dir`` into a CSV folder.

    Grid parameters are validated before any data is read. Returns the
    numbered repaired rows (as written).
    """
    from cragpulse.sources.history import load_history
    from cragpulse.sources.tables import TableSet

    grid = rp.Grid(start, end, step)
    tables = TableSet(spark, tables_dir)
    readings = load_history(tables.occupancy_log(), tables.zone_layouts())
    result = repair_series(readings, grid)
    write_repaired_csv(result, output_path)
    return result
