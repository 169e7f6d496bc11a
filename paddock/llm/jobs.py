"""Corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    contamination, fill_in_middle, language_id, line_rules, main_text, mixing, near_duplicates, ranked_search, resampling, secret_scan, url_filter,
)

#: Share of the corpus's words that each language shall have.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

#: Sites that are allowed or blocked whatever the classifier says.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by importance resampling towards text labelled as good."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under links of 85 percent similarity on four-word shingles."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"), words=4, percent=85)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by hash, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents")
    filters = language_id.learn(docs.where(~held_out).select("text", "lang"))
    return language_id.identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and quality verdict of every document, and length and hash of its text without its source's boilerplate."""
    judged = line_rules.judge_documents(_table(spark, folder, "documents"), host="source")
    return judged.select(
        *[c for c in judged.columns if c != "text"], F.length("text").alias("clean_chars"), F.sha2("text", 256).alias("clean_sha256")
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents; values are shown by their first characters and a hash."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "position", F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("shown"),
        F.length("value").alias("value_chars"), F.sha2("value", 256).alias("value_sha256"), "probability",
    )


def sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document for the wanted language shares."""
    docs = _table(spark, folder, "documents")
    return mixing.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), LANGUAGE_SHARES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, one row for each pair."""
    return contamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the address of every page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, part lengths and hash of every document as a fill-in-the-middle text, and hash of the text restored from it."""
    docs = _table(spark, folder, "documents")
    cut = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut")).select("doc_id", "cut.*")
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return ranked_search.search(ranked_search.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))
