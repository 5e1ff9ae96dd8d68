"""Filter audit and rule cascade against plain Python versions."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from cragpulse.llm import filter_audit, queries, quality_rules
from frames import data_dir

WHITE = r"[^\x20\x09-\x0D]+"


def measures(text):
    found = re.findall(WHITE, text)
    return len(found), len(set(found)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))


def audited(docs, labels):
    """Plain version: docs are (doc_id, text, lang), labels (doc_id, quality, toxic)."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    failed = defaultdict(list)
    for i, text, lang in docs:
        words, different, capitals, chars, symbols = measures(text or "")
        checks = (words < 200, 100 * different < 50 * words, 100 * capitals > 3 * chars, symbols > 0, smallest[text or ""] < i)
        failed[lang or ""].append(({x for x, bad in zip("ABCDE", checks) if bad}, *marks.get(i, (False, False))))
    out = {}
    for part, rows in failed.items():
        first = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, x in enumerate(order, 1):
                gone = [r for r in left if x in r[0]]
                early = sum(x in r[0] for r in rows) - len(gone)
                left = [r for r in left if x not in r[0]]
                first[x] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), early, sum(r[0] == {x} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for part_, order, step in list(out):
            if part_ == part:
                out[part, order, step].append(first[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def as_dict(rows):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_audit_equals_plain_version(spark, scale):
    folder = data_dir(scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert as_dict(queries.filter_interactions(spark, folder).collect()) == audited(docs, labels)


def test_measures_of_long_and_odd_texts():
    texts = [None, "", " \t", "Éa É#b a b", "x" * 500 + " y " + "x" * 500, "a b a " * 300, "\x0b".join("abcab"), "𝄞 A 𝄞"]
    for size in (7, 64, 1 << 20):
        got = filter_audit.measure_texts(pa.array(texts, pa.string()).cast(pa.large_string()).fill_null(""), size)
        assert [tuple(c) for c in got.T.tolist()] == [measures(t or "") for t in texts], size


def test_filter_audit_of_copies_ids_and_no_rows(spark):
    schema = "doc_id long, text string, lang string, _id int, part string, n int"
    rows = [(3, "a", None, 1, "p", 1), (3, "a", None, 2, "p", 1), (5, "a", "", 3, None, 1), (None, "a", "x", 4, "p", 1), (None, None, "x", 5, "p", 1)]
    labels = spark.createDataFrame([(5, 1, 0), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = as_dict(filter_audit.audit(spark.createDataFrame(rows, schema), labels).collect())
    assert len(got) == 2 * 600
    # Every text is short; of the copies, the one with id 5 and the one without id come after id 3.
    assert got["", "EABCD", 1] == (2, 1, 0, 0, 1, 1, 60) and got["x", "EABCD", 1] == (1, 1, 0, 0, 0, 0, 60)
    assert filter_audit.audit(spark.createDataFrame([], schema), labels).count() == 0


def rule_measures(text):
    found = re.findall(WHITE, text)
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = {k + j for k, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(WHITE, x)]
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_measures_equal_plain_version(spark, scale):
    folder = data_dir(scale)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.rule_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == rule_measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_keep_good_text_and_drop_junk(spark):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} is" for i in range(60))
    texts = {
        1: prose, 2: None, 3: "", 4: " \n ", 5: prose.replace("word", "w#"), 6: " ".join(map(str, range(80))),
        7: "\n".join(f"{x} {x[::-1]}{i}..." for i, x in enumerate(prose.split())), 8: "a b c " * 40_000, 9: "x " * 30 + prose + "\n" + prose,
        10: "\n".join([*prose.split(), *["end of the page"] * 60]), None: prose,
    }
    schema = "doc_id long, text string, n_words string, counts int, words int"
    frame = spark.createDataFrame([(i, t, "extra", 1, 1) for i, t in texts.items()], schema)
    got = {r.doc_id: r for r in quality_rules.judge(frame).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, None}
    assert {i for i, r in got.items() if r.base_failed} == {2, 3, 4, 8, 9, 10}
    for i, r in got.items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == rule_measures(texts[i] or "")
    assert quality_rules.judge(frame.limit(0)).count() == 0


def test_rules_keep_documents_labelled_as_good(spark):
    folder = data_dir("sf0.1")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 AND toxic = 0")
    left = queries.rule_verdicts(spark, folder).join(good, "doc_id").where("NOT base_failed")
    assert left.where("kept").count() >= 0.995 * left.count() > 0
