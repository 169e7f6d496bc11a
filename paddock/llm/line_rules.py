"""Quality rules from the text itself and from lines that many documents of a host repeat.

Lines are normalised and hashed, and the documents of a host that hold each
line are counted. A line above the limits is boilerplate: it is removed
from every document but the one with the smallest id, and documents of which
too little remains are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.lookups import join_facts
from paddock.llm.scratch import Scratch

BLANKS = "\t\n\x0b\f\r "


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas inside ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), lambda w: w != "")


def without_blanks(text: Column) -> Column:
    return F.translate(text, BLANKS, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the text, the first included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(hashes, lambda h: F.when(F.size(h) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(h, F.lit(1), F.size(h) - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
    ))

    def places(found: Column) -> Column:
        """First words of the repeated windows, in order: equal hashes are neighbours once sorted."""
        pairs = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))
        return bound(pairs, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: same(s, x, i)), lambda x: x.i)))

    def covered(at: Column) -> Column:
        """Each window adds its words up to where the next one begins."""
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        bound(places(w), covered)
    )).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text that is not null, besides its number of words."""
    lines = F.filter(F.split(text, "\n"), lambda line: without_blanks(line) != "")
    return {
        "word_chars": F.length(without_blanks(text)).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def line_hash(line: Column) -> Column:
    """Hash of a line in which case, digits and outer blanks do not matter; null for a blank line."""
    plain = F.trim(F.translate(F.lower(line), "0123456789\t\r", "0000000000  "))
    return F.when(plain != "", F.xxhash64(plain))


def line_hashes(text: Column) -> Column:
    """Hash of each distinct line that is not blank."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n"), line_hash), lambda h: h.isNotNull()))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines that have one of the hashes."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(hashes, line_hash(line)), F.lit(False)))
    return F.array_join(kept, "\n")


def judge_documents(
    docs: DataFrame, host: str = "source", min_docs: int = 10, max_share: float = 0.01, max_docs: int = 100, least_left: float = 0.2,
    keep_first: bool = False,
) -> DataFrame:
    """Base measures, verdict and cleaned text of every document.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``; rows
    without a host form one of their own. The base rules reject texts of fewer
    than 50 words and those with more than half their words in repeated
    windows. A line is boilerplate if it stands in at least ``max_docs``
    documents of the host, however large the host is, or in at least
    ``min_docs`` that are more than ``max_share`` of the host's documents.
    Documents are told apart by ``doc_id``, so exact copies count each.
    ``text`` comes back without the boilerplate; the measures are those of the
    whole text. With ``keep_first``, the document with the smallest id that
    holds a line keeps it, so that its content stays once in the corpus.
    Documents with less than ``least_left`` of their words left are rejected.
    Null and empty texts have no words and fail the base rules; repeated rows
    get the same verdict each; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "line-rules")
    texts = docs.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text")
    )
    held = scratch.save(texts.select("doc_id", "host", line_hashes(F.col("text")).alias("lines")), "lines")
    lines = held.select("doc_id", "host", F.explode("lines").alias("line"))
    totals = held.groupBy("host", "doc_id").agg(F.lit(1)).groupBy("host").agg(F.count("doc_id").alias("docs"))
    frequent = scratch.save(
        lines.groupBy("host", "line", "doc_id").agg(F.lit(1))
        .groupBy("host", "line").agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("first_id"))
        .where(F.col("n") >= min(min_docs, max_docs))
        .join(totals, "host")
        .where((F.col("n") >= max_docs) | ((F.col("n") >= min_docs) & (F.col("n") > max_share * F.col("docs"))))
        .select("host", "line", "first_id"),
        "frequent",
    )
    found = join_facts(lines, frequent, ["host", "line"], "inner")
    removed = scratch.save(
        (found.where("doc_id != first_id") if keep_first else found)
        .groupBy("doc_id", "host").agg(F.collect_set("line").alias("removed")),
        "removed",
    )
    words, left = F.col("words"), F.col("n_words") - F.col("n_boilerplate_words")
    clean = F.when(F.col("removed").isNotNull(), without_lines(F.col("text"), F.col("removed")))
    measured = (
        join_facts(texts, removed, ["doc_id", "host"], "left", width="removed")
        .select("doc_id", "text", words_of(F.col("text")).alias("words"), clean.alias("clean"))
        .select(
            "doc_id", F.coalesce("clean", "text").alias("text"), F.size(words).cast("long").alias("n_words"),
            *[c.alias(name) for name, c in measures(F.col("text")).items()], repeated_words(words).alias("n_repeat_words"),
            F.when(F.col("clean").isNull(), F.lit(0)).otherwise(F.size(words) - F.size(words_of(F.col("clean"))))
            .cast("long").alias("n_boilerplate_words"),
        )
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (left >= least_left * F.col("n_words"))).alias("kept"), "n_boilerplate_words", "text",
    )
