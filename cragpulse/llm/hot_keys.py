"""Joins that stay spread over many tasks when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows with one key are dealt over so many tasks.
SALTS = 256


def join_found(rows: DataFrame, found: DataFrame, keys: list[str], deal_by: Column) -> DataFrame:
    """``rows`` joined with ``found``, which has one row for each key, however many rows share a key.

    Rows are dealt by the hash of ``deal_by``. Only one row for each key and
    salt meets ``found``; the others meet what came of that.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(deal_by), F.lit(SALTS)))
    salted = dealt.select(*keys, "_salt").distinct().join(found, keys)
    return dealt.join(salted, [*keys, "_salt"]).drop("_salt")
