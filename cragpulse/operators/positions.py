"""Dense 1-based positions in a total order, computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned and sorted by the order columns (Spark
samples the keys, so partitions stay balanced even when one value is common),
each row gets its rank inside its partition, and a tiny per-partition count
table turns that into a global position. The sorted rows are checkpointed
first so the ranks are computed once and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.session import checkpoint_root

_ROW_BITS = 33


def number_in_order(df: DataFrame, order: list[str | Column], name: str = "pos") -> DataFrame:
    """``df`` with ``name`` = 1 + the number of rows before each row in ``order``.

    Rows tied on every order column receive distinct, consecutive positions in
    an arbitrary order, so callers order by enough columns to make ties
    identical rows.
    """
    checkpoint_root(df.sparkSession)
    # The row id as last sort key lets the range partitioner split a long run
    # of identical rows (replayed copies) instead of sending it to one task.
    tie = F.monotonically_increasing_id().alias("_tie")
    ids = df.select("*", tie).orderBy(*order, "_tie").drop("_tie")
    ids = ids.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_off")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    # One row per partition of the sorted data: its size is bounded by the
    # partition count, so it is always safe to broadcast.
    joined = ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.col("_off") + local + 1).drop("_mid", "_part", "_off")
