"""Tables of readings laid out by date, so that a job touches only the dates it concerns.

Layout: ``<table>/day=<date>/batch=<name>/part-*.parquet``. A batch is written
below a staging folder that Spark's readers pass over, its dates are moved into
place, and one small file in ``_commits`` then makes all of them count at once.
What a crashed job left behind has no such file and is never read.

A batch may replace what its dates held before (compaction, repair, recomputed
runs). It then carries, for each date, the list of batches that it replaces, so
the same commit retires them: readers see the old or the new rows, never a mix.
Batches that were appended meanwhile stay. One job at a time may replace dates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_REPLACED = "_replaced.txt"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"

#: Compaction aims at files of about this size.
FILE_BYTES = 128 << 20

READINGS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("waiting", T.DoubleType()),
    T.StructField("weather_temp", T.DoubleType()),
    T.StructField("weather_status", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])


class DatedTable:
    """One table below ``path`` with the columns of ``schema`` and, when read, ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = READINGS):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: set[str] = set()  # batch folders that this object wrote
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _list(self, name: str) -> list:
        at = self._at(name)
        return sorted(self._fs.listStatus(at), key=lambda s: s.getPath().getName()) if self._fs.exists(at) else []

    def _names(self, name: str, start: str) -> list[str]:
        found = (s.getPath().getName() for s in self._list(name))
        return [n.removeprefix(start) for n in found if n.startswith(start)]

    def committed(self, batch_id: str) -> bool:
        """Whether a batch of this id was ever added, even if it has been replaced since."""
        return any(n.split("~")[0] == batch_id for n in self._names("_commits", ""))

    def days(self, first: dt.date | None = None, last: dt.date | None = None) -> list[str]:
        """Dates that have a folder, within the given range (both ends included), as text."""
        found = self._names("", "day=")
        if first is None and last is None:
            return found
        low, high = str(first or dt.date.min), str(last or dt.date.max)
        return [d for d in found if d != _NO_DAY and low <= d <= high]

    def _batches(self, day: str, commits: set[str]) -> tuple[list[str], list[str]]:
        """Names of a date's batches that count, and of all committed ones."""
        known = [n for n in self._names(f"day={day}", "batch=") if n in commits]
        newest = max((n for n in known if "~r" in n), key=lambda n: n.split("~r")[1], default=None)
        if newest is None:
            return known, known
        stream = self._fs.open(self._at(f"day={day}/batch={newest}/{_REPLACED}"))
        try:
            gone = set(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n"))
        finally:
            stream.close()
        return [n for n in known if n not in gone], known

    def _folders(self, days: Iterable[str]) -> dict[str, list[str]]:
        commits = set(self._names("_commits", ""))
        return {d: [f"day={d}/batch={n}" for n in self._batches(d, commits)[0]] for d in days}

    def read(self, first: dt.date | None = None, last: dt.date | None = None,
             days: Iterable[dt.date | str] | None = None) -> DataFrame:
        """All rows, or those of a range of dates or of single dates: no other date's folder is looked at."""
        wanted = self.days(first, last) if days is None else sorted({str(d) for d in days} & set(self.days()))
        folders = [f"{self.path}/{f}" for found in self._folders(wanted).values() for f in found]
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.DateType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("batch")
        if first is not None:
            rows = rows.where(F.col("day") >= F.lit(first).cast("date"))
        if last is not None:
            rows = rows.where(F.col("day") <= F.lit(last).cast("date"))
        return rows

    def _stage(self, rows: DataFrame, day: str | Column, gathered: bool) -> tuple[str, list[str]]:
        """Write rows by date below the staging folder; the folder and the dates found."""
        staged = f"_staging/{uuid.uuid4().hex}"
        dated = rows.withColumn("day", (F.col(day) if isinstance(day, str) else day).cast("date"))
        dated = dated.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields), "day")
        # A date's rows go to one file, or to several if there are many.
        dated = dated if gathered else dated.hint("rebalance", "day")
        dated.write.partitionBy("day").parquet(f"{self.path}/{staged}")
        return staged, self._names(staged, "day=")

    def _commit(self, staged: str, days: Iterable[str], name: str) -> None:
        for day in days:
            self._fs.mkdirs(self._at(f"day={day}"))
            folder = f"day={day}/batch={name}"
            if not self._fs.rename(self._at(f"{staged}/day={day}"), self._at(folder)):
                raise OSError(f"could not move {staged}/day={day} to {folder}")
            self._made.add(folder)
        self._fs.delete(self._at(staged), True)
        self._fs.mkdirs(self._at("_commits"))
        self._fs.create(self._at(f"_commits/{name}"), False).close()

    def append(self, rows: DataFrame, batch_id: str | None = None, day: str | Column = "ts") -> bool:
        """Add rows as one batch, dated by ``day``; False if there were none.

        An id is added once: a repeated call leaves the table as it is.
        """
        if batch_id is not None and self.committed(batch_id):
            return True
        staged, days = self._stage(rows, day, gathered=False)
        if not days:
            self._fs.delete(self._at(staged), True)
            return False
        self._commit(staged, days, f"{batch_id or uuid.uuid4().hex}~a{uuid.uuid4().hex[:12]}")
        return True

    def replace(self, rows: DataFrame, days: Iterable[dt.date | str] | None = None, batch_id: str | None = None,
                day: str | Column = "ts", gathered: bool = False, delete_replaced: bool = False) -> None:
        """Make ``rows``, which may be read from this table, the only ones of the given dates, by default of all.

        A date without rows is left empty. ``gathered`` says that rows already
        lie in the files they should go to. ``delete_replaced`` also deletes the
        replaced batches that this object wrote itself; other ones stay on disk
        for queries that still read them.
        """
        if batch_id is not None and self.committed(batch_id):
            return
        staged, found = self._stage(rows, day, gathered)
        commits = set(self._names("_commits", ""))
        touched = sorted({*found, *map(str, self.days() if days is None else days)})
        older = {d: self._batches(d, commits)[1] for d in touched}
        turn = 1 + max((int(n.split("~r")[1][:8]) for names in older.values() for n in names if "~r" in n), default=0)
        for d in touched:
            self._fs.mkdirs(self._at(f"{staged}/day={d}"))
            out = self._fs.create(self._at(f"{staged}/day={d}/{_REPLACED}"))
            out.write(bytearray("\n".join(older[d]).encode()))
            out.close()
        self._commit(staged, touched, f"{batch_id or uuid.uuid4().hex}~r{turn:08}{uuid.uuid4().hex[:12]}")
        if delete_replaced:
            for folder in sorted({f"day={d}/batch={n}" for d, names in older.items() for n in names} & self._made):
                self._fs.delete(self._at(folder), True)
                self._made.remove(folder)

    def retired(self) -> list[str]:
        """Folders of replaced batches: no new query reads them, so they can go once running ones have ended."""
        commits = set(self._names("_commits", ""))
        gone = []
        for day in self.days():
            live, known = self._batches(day, commits)
            gone += [f"{self.path}/day={day}/batch={n}" for n in known if n not in live]
        return gone

    def files(self) -> dict[str, list[int]]:
        """Sizes of the data files of each date."""
        return {
            day: [s.getLen() for f in folders for s in self._list(f) if not s.getPath().getName().startswith(("_", "."))]
            for day, folders in self._folders(self.days()).items()
        }

    def compact(self, file_bytes: int = FILE_BYTES, delete_replaced: bool = False) -> list[str]:
        """Merge the files of each date that has more than its size needs, changing no row; the dates concerned.

        Other dates are neither read nor rewritten.
        """
        needed = {day: (len(sizes), max(1, -(-sum(sizes) // file_bytes))) for day, sizes in self.files().items()}
        wanted = {day: least for day, (n, least) in needed.items() if n > least}
        if wanted:
            pairs = [(None if d == _NO_DAY else dt.date.fromisoformat(d), n) for d, n in wanted.items()]
            files = self.spark.createDataFrame(pairs, "_day date, _files int")
            rows = self.read(days=wanted).withColumn("_row", F.monotonically_increasing_id())
            dealt = rows.join(F.broadcast(files), F.col("day").eqNullSafe(F.col("_day"))).withColumn(
                "_file", F.pmod("_row", "_files"))
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.replace(dealt.repartition(parts, "day", "_file"), wanted, day="day", gathered=True,
                         delete_replaced=delete_replaced)
        return sorted(wanted)
