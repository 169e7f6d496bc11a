"""Ranked lexical search over an index that is stratified by document length.

A document's length enters its score only through a small whole number ``m``.
The index keeps documents of equal ``m`` together, a stratum, with the
postings of each term ordered by term frequency. All postings of a stratum
with the same frequency have the same impact, so it is worked out once for
them, and the last one bounds what the term can add to any score there. A
search visits strata in the order of these bounds and stops at the first that
cannot reach the best documents found so far.

Strata are built and searched in pieces of a bounded number of terms, so
neither a common length nor a common term is ever held by one task alone. A
piece is one row of the index, and tasks read one row at a time: their memory
depends neither on the number of documents nor on the size of the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, setting
from paddock.llm.wordhash import list_column, text_buffers, word_hashes

#: Rows of (query, term) that a search sends to the tasks at a time.
QUERY_BLOCK = 1_000_000

#: Bytes that belong to a term: ASCII letters and digits, and all of other scripts.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPACED = np.where(TERM_BYTES, np.arange(256), 0x20).astype(np.uint8)

#: Terms, repeats included, after which a piece of the index ends; the text that reaches them is kept whole.
PIECE_TERMS = 1 << 21

#: A piece: ``m`` and the numbers of documents and postings of each stratum, then the documents of all of them, and
#: their postings (term, frequency, place of the document in its stratum) in that order.
PIECE = "m array<long>, held array<long>, listed array<long>, docs array<long>, terms array<long>, frequencies array<int>, places array<int>"

#: A row group for each piece: else a reader takes thousands of rows at once.
ONE_PIECE = {"parquet.block.row.count.limit": "1"}

#: The same on the way to Python.
ROWS_SENT = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass(frozen=True)
class Index:
    """Stored pieces, and the corpus counts that scores need."""

    pieces: DataFrame
    documents: int
    terms: int


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the terms of some rows, A-Z lower-cased, like :func:`word_hashes`."""
    data, bounds = text_buffers(texts)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(_SPACED[data]))
    return word_hashes(spaced, lower=True)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a term, and all their terms."""
    for batch in batches:
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(at) for _, _, at in term_hashes(batch.column(0))]])
        yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "terms": [int(sizes.sum())]})


def _piece(ids: list[int], found: list[np.ndarray], documents: int, terms: int) -> pa.RecordBatch:
    """The row of some documents, each with the hashes of its terms."""
    docs, size = np.array(ids, np.int64), np.array([len(x) for x in found], np.int64)
    m = 75 + np.array([25 * n * documents // terms for n in size.tolist()], np.int64)
    strata, columns = np.unique(m), []
    for stratum in strata:
        rows = np.flatnonzero(m == stratum)
        place, term = np.repeat(np.arange(len(rows)), size[rows]), np.concatenate([found[i] for i in rows])
        order = np.lexsort((place, term))
        place, term = place[order], term[order]
        first = _runs(term, place)
        frequency = np.diff(np.append(first, len(term)))
        order = np.lexsort((frequency, term[first]))
        columns.append((docs[rows], term[first][order], frequency[order], place[first][order]))
    each = list(zip(*columns, strict=True))
    lengths = [np.array([len(x) for x in column], np.int64) for column in each[:2]]
    arrays = [list_column([x]) for x in (strata, *lengths, *map(np.concatenate, each))]
    arrays[5:] = [x.cast(pa.list_(pa.int32())) for x in arrays[5:]]
    return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in PIECE.split(", ")])


def _index(documents: int, terms: int, most: int):
    """Task function: the pieces of a task's documents, each ending once it has ``most`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for first, words, at in term_hashes(batch.column(1)):
                for doc, a, b in zip(docs[first : first + len(at) - 1], at[:-1].tolist(), at[1:].tolist(), strict=True):
                    if b > a:
                        ids.append(doc)
                        found.append(words[a:b])
                        held += b - a
                    if held >= most:
                        yield _piece(ids, found, documents, terms)
                        ids, found, held = [], [], 0
        if ids:
            yield _piece(ids, found, documents, terms)

    return run


def build_index(docs: DataFrame) -> Index:
    """Index every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Terms are runs of ASCII letters, digits and characters beyond ASCII. Rows
    without a ``doc_id`` and texts without a term, null ones included, are left
    out. Repeated rows are documents of their own.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = texts.select("text").mapInArrow(_count, "documents long, terms long")
    documents, terms = counts.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    pieces = texts.mapInArrow(_index(documents, max(terms, 1), PIECE_TERMS), PIECE)
    return Index(Scratch(docs.sparkSession, "search-index").save(pieces, "pieces", ONE_PIECE), documents, terms)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, term, repeats) of each query text."""
    for batch in batches:
        for first, words, at in term_hashes(batch.column(1)):
            row = np.repeat(np.arange(first, first + len(at) - 1), np.diff(at))
            order = np.lexsort((words, row))
            row, words = row[order], words[order]
            begin = _runs(row, words)
            repeats = np.diff(np.append(begin, len(row)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[begin])), pa.array(words[begin].view(np.int64)), pa.array(repeats)],
                names=["item_id", "term", "repeats"],
            )


def _holders(vocabulary: np.ndarray):
    """Task function: how many documents of a task's pieces hold each term of the sorted ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            terms = batch.column(0).flatten().to_numpy()
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == terms], minlength=len(vocabulary))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[held]), pa.array(total[held])], names=["term", "holders"])

    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class _Piece:
    """One piece of the index, with the postings of the searched terms only."""

    def __init__(self, row: pa.RecordBatch, vocabulary: np.ndarray):
        m, held, listed, self.docs, terms, frequencies, places = [c.flatten().to_numpy() for c in row.columns]
        of = np.repeat(np.arange(len(m)), listed)
        term = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        wanted = np.flatnonzero(vocabulary[term] == terms)
        # Postings come by stratum, term and frequency; a stable sort puts the term first.
        wanted = wanted[np.argsort(term[wanted], kind="stable")]
        term, of = term[wanted], of[wanted]
        frequency = frequencies[wanted].astype(np.int64)
        self.doc = (np.cumsum(held) - held)[of] + places[wanted]

        level = _runs(term, of, frequency) if len(term) else wanted
        impact = 1_000_000_000 * frequency[level] // (1000 * frequency[level] + 12 * m[of[level]])
        self.impact = np.repeat(impact, np.diff(np.append(level, len(term))))
        # A list holds a term's postings in one stratum; its last impact is its largest.
        self.list_start = _runs(term, of) if len(term) else wanted
        self.list_size = np.diff(np.append(self.list_start, len(term)))
        self.list_stratum = of[self.list_start]
        self.list_bound = self.impact[self.list_start + self.list_size - 1]
        self.term_lists = np.searchsorted(term[self.list_start], np.arange(len(vocabulary) + 1))
        self.strata = len(m)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (score, document) of ``best`` and this piece."""
        first, last = self.term_lists[terms], self.term_lists[terms + 1]
        lists, weight = _ranges(first, last - first), np.repeat(weights, last - first)
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, self.list_stratum[lists], weight * self.list_bound[lists])
        order = np.argsort(-bound, kind="stable")
        visit = np.empty_like(order)
        visit[order] = np.arange(len(order))
        turn, begin, width = visit[self.list_stratum[lists]], 0, 1
        while begin < len(order) and bound[order[begin]] > 0:
            if len(best[0]) == k and bound[order[begin]] < best[0][-1]:
                break
            now = (turn >= begin) & (turn < begin + width)
            size = self.list_size[lists[now]]
            posting = _ranges(self.list_start[lists[now]], size)
            score = np.zeros(len(self.docs), np.int64)
            np.add.at(score, self.doc[posting], np.repeat(weight[now], size) * self.impact[posting])
            found = np.flatnonzero(score > (best[0][-1] - 1 if len(best[0]) == k else 0))
            scores, docs = np.append(best[0], score[found]), np.append(best[1], self.docs[found])
            top = np.lexsort((docs, -scores))[:k]
            best, begin, width = (scores[top], docs[top]), begin + width, 2 * width
        return best


def _search(vocabulary: np.ndarray, queries: list[tuple[int, np.ndarray, np.ndarray]], k: int):
    """Task function: the best documents of a task's pieces for each query (item_id, places in the vocabulary, weights)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(len(batch)):
                piece = _Piece(batch.slice(row, 1), vocabulary)
                best = [piece.search(terms, weights, k, b) for (_, terms, weights), b in zip(queries, best, strict=True)]
        items = np.repeat(np.array([q[0] for q in queries], np.int64), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))],
            names=["item_id", "doc_id", "score"],
        )

    return run


def search(index: Index, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each of ``items`` (``item_id``, ``text``).

    A term that ``df`` of the N documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``;
    in a document it counts ``10**9 * tf div (1000 * tf + 12 * m)``, where ``m`` is 75 plus 25
    times the document's length over the mean length, rounded down. Every repeat
    of a term in the item counts. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ``doc_id``. Items
    without a term that the index holds, null texts and rows without an
    ``item_id`` find nothing; repeated rows count once, and several texts of
    one ``item_id`` are searched as one. The items are sent to the tasks in
    blocks of bounded size, and every block is held against the whole index.
    """
    spark = items.sparkSession
    scratch = Scratch(spark, "search")
    texts = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    made = texts.mapInArrow(_query_terms, "item_id long, term long, repeats long")
    terms = scratch.save(made.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")), "terms")
    blocks = terms.count() // QUERY_BLOCK + 1
    found = []
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").toArrow()
        vocabulary = np.unique(rows["term"].to_numpy())
        if not len(vocabulary) or not index.documents:
            continue
        holders = index.pieces.select("terms").mapInArrow(_holders(vocabulary), "term long, holders long")
        with setting(spark, ROWS_SENT, "1"):
            held = holders.groupBy("term").agg(F.sum("holders").alias("df")).toArrow()
        df = np.zeros(len(vocabulary), np.int64)
        df[np.searchsorted(vocabulary, held["term"].to_numpy())] = held["df"].to_numpy()
        weight = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * df + 1))).astype(np.int64)
        place = np.searchsorted(vocabulary, rows["term"].to_numpy())
        item = rows["item_id"].to_numpy()
        cuts = np.append(_runs(item), len(item)).tolist()
        total = rows["repeats"].to_numpy() * weight[place]
        queries = [(int(item[a]), place[a:b], total[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        best = index.pieces.mapInArrow(_search(vocabulary, queries, k), "item_id long, doc_id long, score long")
        with setting(spark, ROWS_SENT, "1"):
            found.append(scratch.save(best, f"found-{block}"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
