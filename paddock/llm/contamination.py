"""Test items of a benchmark that occur inside training documents.

A short item inside a long document has a tiny Jaccard similarity with it, so
the search is for containment, in partitions of item size. An item's MinHash
sketch is its smallest shingle hashes, and its partition fixes how many: one
more than the shingles that may be missing. A document with enough of the item
therefore holds at least one hash of the sketch, whatever its own length, and
no contained item is missed. Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.lookups import join_facts
from paddock.llm.scratch import Scratch


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _each_window(items: Column, k: int, make) -> Column:
    """``make(items, i)`` for the start of each window of ``k``; binds ``items`` so that it is computed once."""
    return F.flatten(F.transform(F.array(items), lambda x: F.when(
        F.size(x) >= k, F.transform(F.sequence(F.lit(0), F.size(x) - k), lambda i: make(x, i))
    ).otherwise(F.array())))


def shingle_hashes(text: Column, k: int) -> Column:
    """64-bit hash of every ``k``-word shingle, repeats included."""
    hashes = F.transform(words_of(text), lambda w: F.xxhash64(w))
    return _each_window(hashes, k, lambda x, i: F.xxhash64(*[F.get(x, i + n) for n in range(k)]))


def shingle_texts(text: Column, k: int) -> Column:
    """The distinct ``k``-word shingles as text."""
    return F.array_distinct(_each_window(words_of(text), k, lambda x, i: F.array_join(F.slice(x, i + 1, k), " ")))


def sketch_size(shingles: Column, percent: int, growth: float = 1.25) -> Column:
    """Hashes in a sketch: one more than the largest item of its size partition may miss."""
    partition = F.ceil(F.log(shingles.cast("double")) / F.log(F.lit(growth)))
    largest = F.floor(F.pow(F.lit(growth), partition) + 1e-6)
    return (F.floor(largest * (100 - percent) / 100) + 1).cast("int")


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Benchmark items of which a document holds at least ``percent`` of the distinct shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``item_shingles``, ``found_shingles`` and ``containment``, one row per
    document and item. An item of fewer than ``words`` words is one shingle as a
    whole. Null and empty texts and rows without an id match nothing; repeated rows count once; of
    several texts under one item_id the best contained one is reported. Empty
    tables give an empty result.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    items = scratch.save(
        benchmark.where("item_id is not null")
        .select("item_id", shingle_texts(F.col("text"), words).alias("shingles"), shingle_hashes(F.col("text"), words).alias("h"))
        .where("size(shingles) > 0")
        .distinct(),
        "items",
    )
    sketch = items.select(
        "item_id", F.explode(F.slice(F.array_sort(F.array_distinct("h")), F.lit(1), sketch_size(F.size("shingles"), percent))).alias("hash")
    )
    held = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), words)).alias("hash"))
    candidates = scratch.save(
        held.join(scratch.save(sketch, "sketch"), "hash").groupBy("doc_id").agg(F.collect_set("item_id").alias("items")),
        "candidates",
    )
    pairs = (
        join_facts(texts, candidates, "doc_id", "inner", width="items")
        .select("doc_id", shingle_texts(F.col("text"), words).alias("own"), F.explode("items").alias("item_id"))
        .join(items.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", F.size("shingles").alias("n"), F.size(F.array_intersect("shingles", "own")).alias("found"))
        .where(100 * F.col("found") >= percent * F.col("n"))
    )
    n_words = F.size(words_of(F.col("text")))
    lengths = benchmark.where("item_id is not null").select(n_words.alias("n")).where(F.col("n").between(1, words - 1)).distinct()
    columns = ["doc_id", "item_id", F.col("item_shingles").alias("n"), F.col("found_shingles").alias("found")]
    for (n,) in lengths.collect():
        pairs = pairs.unionByName(contained_items(docs, benchmark.where(n_words == n), n, percent).select(*columns))
    best = F.max(F.struct((F.col("found") / F.col("n")).alias("containment"), "n", "found"))
    return pairs.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", F.col("b.n").alias("item_shingles"), F.col("b.found").alias("found_shingles"), "b.containment"
    )
