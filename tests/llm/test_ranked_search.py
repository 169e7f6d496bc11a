"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from paddock.llm import ranked_search
from paddock.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, k):
    found = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    found = [(i, c) for i, c in found if c]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 75 + 25 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def corpus(seed, n):
    draw = random.Random(seed)
    words = ["the", "The", "of", "Été", "été", "x1", "日本"] * 30 + [f"w{i}" for i in range(400)]
    texts = [draw.choice([" ", ", ", "_", "\n"]).join(draw.choices(words, k=draw.choice([1, 3, 10, 10, 40, 300]))) for _ in range(n)]
    return texts + ["", "?! --", None, "the", "the", "of the of the " * 5000]


@pytest.mark.parametrize("k", [1, 20])
def test_results_match_scoring_everything(spark, monkeypatch, k):
    texts = corpus(1, 700)
    docs = list(enumerate(texts)) + [(None, "the lost one")]
    items = [(0, "The of x1"), (1, "w1 w2 w3 w4 w5 w5 w5"), (2, ""), (3, "unknownword"), (4, texts[0]), (5, "été Été ÉTÉ"), (6, "the"), (7, " ".join(filter(None, texts[:30])))]
    table = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], "doc_id long, text string, m int, terms string").repartition(5)
    queries = spark.createDataFrame([*items, items[0], (8, None), (None, "the")], "item_id long, text string")
    index = build_index(table)
    expected = by_hand(docs, items, k)
    assert sorted(map(tuple, search(index, queries, k).collect())) == expected
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 30)
    assert sorted(map(tuple, search(index, queries, k).collect())) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search(build_index(docs.where("doc_id = 0")), items).count() == 0
    assert search(build_index(docs), items.where("item_id = 0")).count() == 0
    assert [tuple(r) for r in search(build_index(docs), items).collect()] == by_hand([(1, "the text")], [(1, "the")], 20)


def test_pieces_are_small_and_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_TERMS", 300)
    docs = list(enumerate(["one two three"] * 1000 + ["the quick one"]))
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    assert [len(r["docs"]) for r in index.pieces.collect()].count(100) == 10
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.pieces.inputFiles()]
    assert {f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)} == {1}
    items = [(1, "the one")]
    assert [tuple(r) for r in search(index, spark.createDataFrame(items, "item_id long, text string")).collect()] == by_hand(docs, items, 20)
