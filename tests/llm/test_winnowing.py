"""Fingerprints against a window-by-window version, and the guarantee for shared passages. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import winnowing
from paddock.llm.winnowing import as_text, characters, fingerprint, likeness


def made_up(n, seed, letters="abcdefghij é日🙂"):
    return "".join(random.Random(seed).choices(letters, k=n))


def by_hand(text, k, window):
    """Hash every run on its own and look at every window."""
    codes = characters(np.frombuffer(text.encode(), np.uint8))
    assert len(codes) == len(text)
    if not text:
        return []
    run = min(k, len(text))
    powers = winnowing._powers(0x9E3779B97F4A7C15, run)
    hashes = [int(winnowing.mix(np.array([(winnowing.mix(codes[i : i + run]) * powers).sum(dtype=np.uint64)]))[0]) >> 32 for i in range(len(codes) - run + 1)]
    chosen = set()
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start : start + window]
        chosen.add(start + max(i for i, h in enumerate(part) if h == min(part)))
    return [(hashes[i], i) for i in sorted(chosen)]


def test_fingerprints_match_a_window_by_window_version(spark, monkeypatch):
    texts = [None, "", "a", "ab" * 3, "a" * 200, made_up(19, 1), made_up(20, 2), made_up(64, 3), made_up(65, 4), made_up(3000, 5), made_up(3000, 5), "é" * 70]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, hashes string")
    for stretch in (1 << 16, 50):
        monkeypatch.setattr(winnowing, "STRETCH", stretch)
        for row in docs.select("text", fingerprint(F.col("text"), 7, 9).alias("f")).collect():
            assert list(zip(row["f"]["hashes"], row["f"]["positions"], strict=True)) == by_hand(row["text"] or "", 7, 9)
    assert docs.where("doc_id < 0").select(fingerprint(F.col("text"))).count() == 0


def test_a_shared_passage_of_guaranteed_length_shares_a_hash_at_its_place(spark):
    length = winnowing.RUN + winnowing.WINDOW - 1
    rows = []
    for seed in range(60):
        passage = made_up(length, seed)
        a, b = made_up(seed * 7, seed + 1000), made_up(300 - seed, seed + 2000)
        rows.append((a + passage + b, b + passage + a, len(a), len(b)))
    pairs = spark.createDataFrame(rows, "a string, b string, at_a long, at_b long")
    for row in pairs.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"), "at_a", "at_b").collect():
        inside = [
            {(h, p - at) for h, p in zip(f["hashes"], f["positions"], strict=True) if 0 <= p - at <= length - winnowing.RUN}
            for f, at in ((row["a"], row["at_a"]), (row["b"], row["at_b"]))
        ]
        assert inside[0] & inside[1]


def test_likeness_follows_the_shared_part(spark):
    base, other = made_up(4000, 1), made_up(4000, 2)
    rows = [(base, base), (base, other), (base, base[:2000] + other[2000:]), (None, ""), ("", base)]
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    same, none, half, empty, one = [r[0] for r in found.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert (same, none, empty, one) == (1.0, 0.0, 1.0, 0.0) and 0.4 < half < 0.6
    hashes, text = found.select("a.hashes", as_text(F.col("a"))).first()
    assert text == "".join(f"{h:08x}" for h in hashes)


def test_a_very_long_text(spark):
    text = made_up(200_000, 9) * 15
    f = spark.createDataFrame([(text,)], "text string").select(fingerprint(F.col("text")).alias("f")).first()["f"]
    gaps = np.diff(f["positions"])
    assert gaps.min() > 0 and gaps.max() <= winnowing.WINDOW
