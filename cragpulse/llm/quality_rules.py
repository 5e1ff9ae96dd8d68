"""Rule-based quality filtering with DataFrame functions alone, cheapest decisive rules first.

Every text gets exact measures and is held against fixed base limits. What
passes goes through a cascade of further rules that stops at the first
rejection. On a sample, each rule's running time and the share that it rejects
are measured; rules then run in order of rejections per second. The order only
saves time: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = " \t\n\x0b\f\r"

#: When a text fails the base limits, by its measures.
BASE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

#: Further rules: when each rejects a text. They may use the measures, the text and its words.
RULES = {
    "words of unusual length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > regexp_count(text, '\\n') + 1",
    "few words with letters": "10 * regexp_count(text, '(?<![^ \\t-\\r])[^ \\t-\\r\\\\p{L}]*\\\\p{L}') < 7 * n_words",
    "lines that break off": "10 * regexp_count(text, '(?:\\\\.\\\\.\\\\.|…)[ \\t\\r]*(?:\\n|$)') > 3 * regexp_count(text, '\\n') + 3",
    "mostly lists": "10 * regexp_count(text, '(?m)^[ \\t]*[-*•]') > 9 * regexp_count(text, '\\n') + 9",
}

#: Texts that the order of the rules is estimated on.
SAMPLE_ROWS = 5000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """The text's words: what stands between ASCII white space."""
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more."""

    def count(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(ranked: Column) -> Column:
            def twice(x: Column, k: Column) -> Column:
                near = F.get(ranked, k - 1)["h"], F.get(ranked, k + 1)["h"]
                return F.coalesce(near[0] == x["h"], F.lit(False)) | F.coalesce(near[1] == x["h"], F.lit(False))

            starts = F.array_sort(F.transform(F.filter(ranked, twice), lambda x: x["i"]))
            # Each window adds the words that the one before doesn't reach.
            start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
            return F.aggregate(
                starts, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last"))
            )["n"]

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))

    def hashes(w: Column) -> Column:
        first = F.slice(w, 1, F.greatest(F.size(w) - size + 1, F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, size))))

    return let(words, lambda w: let(hashes(w), count))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    full = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "")
    return F.when(F.contains(text, F.lit("\n")), let(full, lambda x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, text and measures of every row: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    counts = let(
        _words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")
    return rows.select(
        id_col, "text", counts.alias("counts"), symbols.alias("n_symbols"), _repeated_lines(text).cast("long").alias("n_dup_lines")
    ).select(id_col, "text", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")


def ordered_rules(docs: DataFrame, id_col: str, text_col: str, rules: dict[str, str] = RULES) -> list[str]:
    """The rules' conditions, those with the most rejections per second on a sample first."""
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    sample = measure(docs.sample(share, seed=11), id_col, text_col).where(f"NOT ({BASE})").persist()
    try:
        sample.count()
        worth = {}
        for name, condition in rules.items():
            start = time.perf_counter()
            rejected = sample.where(condition).count()
            worth[name] = (rejected + 0.5) / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return [rules[name] for name in sorted(rules, key=worth.get, reverse=True)]


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """The id column, the measures, base_failed, and whether each row is kept.

    A null text is empty and has no words, so it fails the base limits.
    Repeated rows are judged each, null ids stay. Other columns are ignored; an
    empty table yields no row.
    """
    measured = measure(docs, id_col, text_col)
    cascade = reduce(or_, (F.expr(condition) for condition in ordered_rules(docs, id_col, text_col, rules)), F.expr(BASE))
    return measured.select("*", F.expr(BASE).alias("base_failed"), (~cascade).alias("kept")).drop("text")
