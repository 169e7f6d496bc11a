"""From raw documents to a training corpus, one operator a stage.

Each stage reads the documents its predecessor kept, as a written table, so a
failed run resumes from files and no stage holds another's lineage. Stages
return the columns of ``documents``; the last one adds ``rate`` and ``copies``,
how often to take each document. Null texts and extra columns pass through
every stage that does not decide on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.contamination import contained_items
from paddock.llm.jobs import LANGUAGE_SHARES
from paddock.llm.lookups import join_facts
from paddock.llm.mixing import mixing_rates
from paddock.llm.near_duplicates import near_duplicate_classes
from paddock.llm.resampling import resample
from paddock.llm.scratch import Scratch
from paddock.llm.secret_scan import find_secrets, redact


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn by importance resampling towards text labelled as good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    drawn = Scratch(spark, "quality").save(resample(docs, good).select("doc_id").distinct(), "drawn")
    return join_facts(docs, drawn, "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each class of near duplicates."""
    scratch = Scratch(spark, "deduplication")
    classes = scratch.save(near_duplicate_classes(docs, words=5, percent=80), "classes")
    copies = scratch.save(classes.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    kept = join_facts(docs, copies, "doc_id", "left_anti")
    repeated = scratch.save(classes.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = join_facts(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_facts(kept, repeated, "doc_id", "left_anti").unionByName(once)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = Scratch(spark, "decontamination").save(found.select("doc_id").distinct(), "leaks")
    return join_facts(docs, leaks, "doc_id", "left_anti")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark and count the characters anew."""
    clean = redact(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often to take each document for the wanted language shares; documents taken never are dropped."""
    rates = mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), LANGUAGE_SHARES)
    saved = Scratch(spark, "rates").save(rates.groupBy("doc_id").agg(F.max("rate").alias("rate")), "rates")
    part = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1 << 40)) / float(1 << 40)
    return (
        join_facts(docs.drop("rate", "copies"), saved, "doc_id", "left")
        .withColumn("rate", F.coalesce("rate", F.lit(1.0)))
        .withColumn("copies", F.floor(F.col("rate") + F.coalesce(part, F.lit(0.0))).cast("int"))
        .where("copies > 0")
    )


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
