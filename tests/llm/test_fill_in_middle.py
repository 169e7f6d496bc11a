"""Fill-in-the-middle texts against a row-by-row version, and back. All texts are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm.fill_in_middle import fill_in_middle, restore_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo\n", "one\ntwo\nthree", "é\n日本語\n\n🙂 ok", "a <P> b\nc", "a\n<S", "M>\n<M", "x<M>", "<",
    "P>\n<P", "\r\n\r\n", "same\nrow\n", "same\nrow\n", "long line " * 50_000, "l\n" * 300_000,
]


def by_hand(doc_id, text, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (60, 0), (100, 100), (0, 50)])
def test_outputs_match_a_row_by_row_version_and_parse_back(spark, rate, suffix_first):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS * 3)] + [(None, "no\nkey\n", "clash", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    cut = fill_in_middle(F.col("text"), F.col("doc_id"), rate=rate, suffix_first=suffix_first)
    made = docs.select("doc_id", "text", cut.alias("cut")).withColumn("back", restore_text(F.col("cut.output"), F.col("cut.form")))
    got = made.collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row["cut"]) == by_hand(row["doc_id"], row["text"], rate, suffix_first)
        assert row["back"] == (row["text"] or "")


def test_other_marks_and_outputs_that_were_damaged(spark):
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    docs = spark.createDataFrame([(1, "a\nb\nc\nd\n"), (2, "<P>a\nb")], "doc_id long, text string")
    made = docs.select("text", fill_in_middle(F.col("text"), F.col("doc_id"), marks).alias("cut"))
    for row in made.withColumn("back", restore_text(F.col("cut.output"), F.col("cut.form"), marks)).collect():
        assert row["back"] == row["text"] and all(row["cut"]["output"].count(m) == 1 for m in marks)
    damaged = [("<P>a<S>b", "psm"), ("<S>a<P>b<M>c", "psm"), ("x<P>a<S>b<M>c", "psm"), ("<P>a<S>b<M>c<M>", "psm"), (None, "spm"), ("a", None)]
    back = spark.createDataFrame(damaged, "output string, form string").select(restore_text(F.col("output"), F.col("form")))
    assert [r[0] for r in back.collect()] == [None] * len(damaged)
    assert docs.where("doc_id = 0").select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
    for bad in (("<P>", "<P>", "<M>"), ("<a", "a>", "b"), ("", "b", "c"), ("aba", "c", "d")):
        with pytest.raises(ValueError):
            fill_in_middle(F.col("text"), F.col("doc_id"), bad)
