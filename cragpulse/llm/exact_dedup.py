"""Exact duplicates, found by combining in three steps that skewed groups survive.

Texts are equal when they agree after every run of ASCII white space became
one space. Copies are combined inside each task first, then per digest and
salt, then over the salts of a digest. Every step groups on the whole text
beside its digest, so texts that differ never merge. A text that fills a third
of the table reaches each later step as one row per task or salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.hot_keys import join_found

#: Tasks that share a group's first merge.
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _salt() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(SALTS))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays: the row with the smallest id.

    Returns the id column, keep_id, group_size, kept and text_sha256 (hex
    digest of the normalised text). A null text counts as empty, so null,
    empty and absent texts are copies of each other. Rows that repeat an id
    and its text get the same decision each. A null id never wins over
    another; in a group of null ids only, keep_id is null and kept is true.
    Other columns are ignored; an empty table yields no row.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    rows = rows.select("_id", "_text", F.sha2("_text", 256).alias("_digest"))
    salted = (
        rows.withColumn("_salt", _salt())
        .groupBy("_digest", "_salt", "_text")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    groups = salted.groupBy("_digest", "_text").agg(F.min("_first").alias("keep_id"), F.sum("_n").alias("group_size"))
    # The text itself need not travel again: a second hash tells apart texts that share a digest.
    groups = groups.select("_digest", F.xxhash64("_text").alias("_check"), "keep_id", "group_size")
    members = rows.select("_id", "_digest", F.xxhash64("_text").alias("_check"))
    return join_found(members, groups, ["_digest", "_check"], F.col("_id")).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row per distinct normalised text: the one with the smallest id.

    Rows that repeat an id and its text leave exactly one row. Null ids lose
    against others. Columns and their order stay as they are.
    """
    names = docs.columns
    rest = [F.col(f"`{c}`") for c in names if c != text_col]
    # Maps can neither be hashed nor ordered, so their text stands in for them.
    hashed = [F.to_json(F.struct(c)) if "map<" in docs.schema[n].dataType.simpleString() else c
              for n, c in zip([n for n in names if n != text_col], rest)]
    order = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(*hashed).alias("hash"))
    digest = F.sha2(normalised(F.col(text_col)), 256)
    salted = (
        docs.select(
            digest.alias("_digest"), _salt().alias("_salt"), F.col(text_col).alias("_text"), order.alias("_order"), F.struct(*rest).alias("_rest")
        )
        .groupBy("_digest", "_salt", "_text")
        .agg(F.min_by("_rest", "_order").alias("_rest"), F.min("_order").alias("_order"))
    )
    whole = F.struct(F.col("_text").alias("text"), F.col("_rest").alias("rest"))
    winners = (
        salted.repartition("_digest")
        .groupBy("_digest", normalised(F.col("_text")).alias("_normal"))
        .agg(F.min_by(whole, F.struct("_order", "_text")).alias("_row"))
    )
    return winners.select(
        *(F.col("_row.text" if c == text_col else f"_row.rest.`{c}`").alias(c) for c in names)
    )
