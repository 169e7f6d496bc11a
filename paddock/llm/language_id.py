"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds the filters of all languages: bit l of a slot
belongs to language l. Looking up an n-gram reads one mask for each hash
function, and their conjunction names all languages that contain it. A text's
language is the one with the most of its n-grams, after the hits that a filter
of that fill gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordhash import byte_grams, mix

#: Lengths of the n-grams in UTF-8 bytes.
LENGTHS = (3, 5)


@dataclass
class LanguageFilters:
    """``masks``: for each slot, one 64-bit mask for every 64 languages."""

    languages: list[str]
    masks: np.ndarray
    hashes: int

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(mix(grams + np.uint64(i + 1)) % np.uint64(len(self.masks))).astype(np.int64) for i in range(self.hashes)]

    def add(self, grams: np.ndarray, language: np.ndarray) -> None:
        bits = np.left_shift(np.uint64(1), (language % 64).astype(np.uint64))
        for slot in self.slots(grams):
            np.bitwise_or.at(self.masks, (slot, language // 64), bits)

    def chance(self) -> np.ndarray:
        """How often each language's filter contains an n-gram that was never added."""
        return np.array([self.bit(self.masks, i).mean() ** self.hashes for i in range(len(self.languages))])

    @staticmethod
    def bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def hits(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """For each row and language, how many of the row's n-grams the language contains."""
        found = reduce(np.bitwise_and, (self.masks[slot] for slot in self.slots(grams)))
        return np.stack([np.bincount(row, self.bit(found, i), rows) for i in range(len(self.languages))], axis=1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in the texts of each language."""
    for batch in batches:
        language = batch.column(1).to_numpy()
        for n in LENGTHS:
            for first, grams, row in byte_grams(batch.column(0), n):
                for i in np.unique(language):
                    found, count = np.unique(grams[language[first + row] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), i), pa.int32()), pa.array(found.view(np.int64)), pa.array(count)],
                        names=["language", "gram", "n"],
                    )


def learn(labelled: DataFrame, each: int = 1_000, common: float = 2e-5, slots: int = 1 << 19, hashes: int = 2) -> LanguageFilters:
    """Filters of all languages in ``labelled`` (``text``, ``lang``).

    About ``each`` texts of every language are used, chosen by hash. An n-gram
    belongs to a language if it makes up at least ``common`` of its n-grams,
    so a filter holds at most ``1 / common`` n-grams of a length.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    filters = LanguageFilters(languages, np.zeros((slots, len(languages) // 64 + 1), np.uint64), hashes)
    if not languages:
        return filters
    facts = {x: (i, int(min(1.0, each / counts[x]) * (1 << 40))) for i, x in enumerate(languages)}
    of = lambda k: F.create_map(*[F.lit(v) for x in languages for v in (x, facts[x][k])])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 40)) < of(1)).select(
        F.lower("text").alias("text"), of(0).cast("int").alias("language")
    )
    grams = (
        chosen.repartition(8).mapInArrow(_count_grams, "language int, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    total = grams.groupBy("language").agg(F.sum("n").alias("total"))
    usual = grams.join(total, "language").where(F.col("n") >= F.greatest(F.lit(2.0), common * F.col("total"))).select("language", "gram").toArrow()
    filters.add(usual["gram"].to_numpy().view(np.uint64), usual["language"].to_numpy().astype(np.int64))
    return filters


def _predict(filters: LanguageFilters):
    """Task function over (doc_id, lower-case text, whether it has a letter)."""
    chance = filters.chance()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, n = np.zeros((batch.num_rows, len(filters.languages))), np.zeros(batch.num_rows)
            for length in LENGTHS:
                for first, grams, row in byte_grams(batch.column(1), length):
                    rows = int(row.max()) + 1 if len(row) else 0
                    hits[first : first + rows] += filters.hits(grams, row, rows)
                    n[first : first + rows] += np.bincount(row, minlength=rows)
            contained = np.clip((hits - n[:, None] * chance) / (1 - chance), 0, None)
            best, total = contained.argmax(axis=1), contained.sum(axis=1)
            score = np.divide(contained.max(axis=1), total, out=np.zeros(len(total)), where=total > 0)
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            named = np.where(letters, np.array(filters.languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named.tolist(), pa.string()), pa.array(np.where(letters, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    The score is the language's share of all contained n-grams. Texts that are
    null or have no letter are ``und`` with score 0, and so is every text if no
    language was learned. If languages tie, or none contains anything, the
    first in alphabetical order is named.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(filters.languages))
    if not filters.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), letters.alias("letters")).mapInArrow(
        _predict(filters), "doc_id long, lang_pred string, score double"
    )
