"""The corpus operators applied to a folder of tables: one function per query.

Each takes (spark, tables_dir) and reads ``<tables_dir>/<name>.parquet``.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragpulse.llm import (
    exact_dedup,
    filter_audit,
    language,
    near_dedup,
    packing,
    pii,
    quality,
    quality_rules,
    secret_scan,
    sentence_pieces,
    token_counts,
    vector_codes,
)
from cragpulse.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact_dedup.group_copies(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles at a similarity of 0.75 or more."""
    return near_dedup.group_near_copies(_table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is in the sample for training."""
    labels = _table(spark, tables_dir, "labels")
    return quality.resample(_table(spark, tables_dir, "documents").select("doc_id", "text"), labels).drop("text")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str | Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    Counts and base_sha256 cover identifiers written plainly; spans and n_disguised add those in disguise.
    """
    found = _table(spark, tables_dir, "documents").select("doc_id", pii.pii_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    return found.select(
        "doc_id",
        *(_count(plain, kind) for kind in pii.KINDS),
        F.sha2(_joined(plain), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        (F.size("found") - F.size(plain)).cast("long").alias("n_disguised"),
    )


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return sentence_pieces.encode(_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, scanned once per distinct content.

    Counts and base_sha256 cover assignments, access keys and long hexadecimal strings; spans lists all findings.
    """
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.scan_files(docs, scratch_path(spark, "secret_ledger"), ["doc_id"])
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(_count("findings", kind) for kind in kinds),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that hasn't seen the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_on(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.predict(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, to plan batches and budgets."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order of the filters."""
    return filter_audit.audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with the error that they make per vector and label."""
    return vector_codes.compress(_table(spark, tables_dir, "embeddings"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))
