"""Secrets in every version of every file, scanning each distinct content once.

Contents are addressed by their SHA-256 digest. A ledger table remembers which
rules have seen which content and what they found, so a later run reads new
contents for all rules, known contents only for new or changed rules, and
joins the findings back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.hot_keys import join_found

FINDINGS = "array<struct<kind:string,rule:string,start:int,end:int>>"
_LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """Matches of a pattern whose group has at least so many characters; its version follows from these."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


#: In the order in which findings that start together are listed.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
)


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Findings of the rules, by start, then in the order of the rules."""
    found = [
        (m.start(), place, m.end())
        for place, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text)
        if len(m[rule.group]) >= rule.least
    ]
    return [{"kind": rules[k].kind, "rule": rules[k].version, "start": a, "end": b} for a, k, b in sorted(found)]


def _read_ledger(files: DataFrame, ledger_path: str) -> DataFrame:
    spark = files.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(_LEDGER).parquet(ledger_path)
    return spark.createDataFrame([], _LEDGER)


def scan_files(
    files: DataFrame, ledger_path: str, paths: list[str], text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The columns ``paths`` of every row with the digest of its content (blob) and its findings.

    ``paths`` name a file and, where there is one, its version. Contents that
    the ledger lacks for some rule are scanned and added to it first. A null
    text counts as empty. Repeated rows get the same findings each; an empty
    table adds nothing to the ledger.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    wanted = F.array(*(F.lit(rule.version) for rule in rules))
    known = _read_ledger(files, ledger_path).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    blobs = files.select(F.sha2(content, 256).alias("blob"), content.alias("_text")).dropDuplicates(["blob"])
    unseen = (
        blobs.join(known, "blob", "left")
        .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array, versions: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        pairs = zip(texts, versions.to_pylist(), strict=True)
        return pa.array([find_secrets(t.as_py(), tuple(r for r in rules if r.version in todo)) for t, todo in pairs], kind)

    unseen.select("blob", "rules", scan("_text", "rules").alias("findings")).write.mode("append").parquet(ledger_path)

    # A content has one ledger row for each time that rules were new to it.
    found = _read_ledger(files, ledger_path).groupBy("blob").agg(F.flatten(F.collect_set("findings")).alias("findings"))
    rank = F.create_map(*(x for k, rule in enumerate(rules) for x in (F.lit(rule.version), F.lit(k))))
    current = F.filter("findings", lambda f: F.array_contains(wanted, f["rule"]))
    ordered = F.transform(
        F.array_sort(F.transform(current, lambda f: F.struct(f["start"].alias("start"), rank[f["rule"]].alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")))),
        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    addressed = files.select(*paths, F.sha2(content, 256).alias("blob"))
    return join_found(addressed, found, ["blob"], F.struct(*paths)).select(*paths, "blob", ordered.alias("findings"))
