"""Zone layouts: which named zones a gym's packed occupancy holds.

A layout applies to a gym when its pattern occurs in the gym name
(case-sensitive); a null pattern matches every name; the smallest priority
wins. The layout table is a small, fixed dimension, so each layout row carries
the patterns of all layouts that outrank it. Matching then becomes one
row-level condition: the layout's pattern matches and no outranking pattern
does. That runs as a broadcast nested-loop join with no shuffle and no
per-gym grouping, and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragpulse.functions import numbers

def _pattern_matches(name: Column, pattern: Column) -> Column:
    return pattern.isNull() | F.contains(name, pattern)


def ranked_layouts(layouts: DataFrame) -> DataFrame:
    """Each layout with the patterns of the layouts of smaller priority."""
    a = layouts.select("priority", "pattern", "zones")
    b = layouts.select(F.col("priority").alias("_p"), F.col("pattern").alias("_pat"))
    outranking = (
        a.join(b, b["_p"] < a["priority"], "left")
        .groupBy("priority", "pattern", "zones")
        .agg(F.collect_list(
            F.when(F.col("_p").isNotNull(), F.struct(F.col("_pat").alias("pattern")))
        ).alias("above"))
    )
    return outranking.select(
        "priority",
        F.col("pattern").alias("layout_pattern"),
        "zones",
        F.transform("above", lambda s: s["pattern"]).alias("above_patterns"),
        F.exists("above", lambda s: s["pattern"].isNull()).alias("above_has_catch_all"),
    )


def _winning(name: Column, ranked: DataFrame) -> Column:
    return (
        _pattern_matches(name, ranked["layout_pattern"])
        & ~ranked["above_has_catch_all"]
        & ~F.exists(
            ranked["above_patterns"],
            lambda p: p.isNotNull() & F.contains(name, p),
        )
    )


def attach_layout(df: DataFrame, layouts: DataFrame, name_col: str = "gym_name") -> DataFrame:
    """Add ``zones`` (array of zone names) from the winning layout of each row.

    Rows whose name matches no layout get null zones (inner join would drop
    them, so the join is a left outer join).
    """
    ranked = ranked_layouts(layouts)
    joined = df.join(ranked, _winning(df[name_col], ranked), "left")
    return joined.drop("priority", "layout_pattern", "above_patterns", "above_has_catch_all")


def split_packed(occupancy: Column, zones: Column) -> Column:
    """Zone values of packed text such as ``12/34``, one element per zone.

    Part i, trimmed and read as a decimal number, is zone i's value; missing or
    unreadable parts and null text give null; parts beyond the layout are
    ignored.
    """
    parts = F.split(occupancy, "/")
    return F.transform(
        zones,
        lambda _z, i: F.when(
            occupancy.isNotNull(), numbers.parse_decimal(F.get(parts, i))
        ),
    )
