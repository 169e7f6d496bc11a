"""Sampling rates that bring a corpus to target shares of its domains.

A document can belong to several domains: a classifier trained on a labelled
table gives its domain posteriors. The rates are the nonnegative least-squares
fit of the expected tokens of all domains to their targets, found by projected
gradient steps. A step needs one total per domain, so each is a single
aggregation over a table of posteriors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.lookups import hashed_sample
from paddock.llm.scratch import Scratch

#: Steps between two writes of the rates.
STEPS_A_TABLE = 8


def tokens_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, A-Z lower-cased."""
    return F.filter(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", "     "), " "), lambda w: w != "")


def train_domains(labelled: DataFrame, hashed_words: int = 1 << 12) -> PipelineModel:
    """Multinomial logistic regression from ``tokens`` to ``domain``."""
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=hashed_words),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25),
    ]).fit(labelled)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, most_labelled: int = 5_000) -> tuple[DataFrame, list[str]]:
    """(``doc_id``, ``n_tokens``, ``posterior`` of every document; the domains in the posterior's order).

    ``labelled`` needs ``doc_id``, ``text`` and ``domain``; about
    ``most_labelled`` of its rows, chosen by hash, train the classifier.
    """
    rows = hashed_sample(labelled.where("domain is not null"), "doc_id", most_labelled)
    model = train_domains(rows.select(F.col("domain").cast("string"), tokens_of(F.col("text")).alias("tokens")))
    scored = PipelineModel(model.stages[1:]).transform(docs.select("doc_id", tokens_of(F.col("text")).alias("tokens")))
    return (
        scored.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), vector_to_array("probability").alias("posterior")),
        list(model.stages[0].labels),
    )


def fit_rates(posteriors: DataFrame, targets: list[float], scratch: Scratch, tolerance: float = 1e-4) -> DataFrame:
    """Add ``rate``: how often to take each document so that domain k gets ``targets[k]`` expected tokens.

    Minimises the squared gaps, each relative to the domain's present size. In
    the metric of document lengths no step can overshoot at length 1, so every
    round comes closer. It ends when all gaps are within ``tolerance`` of the
    total, or no longer shrink because the targets can't be met.
    """
    domains = range(len(targets))
    expected = lambda rate: [F.coalesce(F.sum(F.col("n_tokens") * F.col("posterior")[k] * rate), F.lit(0.0)) for k in domains]
    present = posteriors.agg(*[x.alias(str(k)) for k, x in enumerate(expected(F.lit(1.0)))]).first()
    table, rate, got, before, steps = posteriors.withColumn("rate", F.lit(1.0)), F.col("rate"), present, float("inf"), 0
    while True:
        gaps = [(got[k] - targets[k]) if present[k] else 0.0 for k in domains]
        left = sum(g * g / present[k] for k, g in enumerate(gaps) if present[k])
        if sum(map(abs, gaps)) <= tolerance * sum(targets) or left >= before * (1 - 1e-3):
            return table.withColumn("rate", rate)
        before, steps = left, steps + 1
        pull = reduce(lambda a, b: a + b, [F.col("posterior")[k] * float(g / max(present[k], 1e-9)) for k, g in enumerate(gaps)])
        rate = F.greatest(F.lit(0.0), rate - pull)
        if steps % STEPS_A_TABLE == 0:
            table, rate = scratch.save(table.withColumn("rate", rate), f"rates-{steps}"), F.col("rate")
        got = table.agg(*[x.alias(str(k)) for k, x in enumerate(expected(rate))]).first()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], room: float = 1.02) -> DataFrame:
    """Rate of every document for a corpus whose domains have the token shares ``weights``.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` needs ``doc_id``,
    ``text`` and ``domain``. The total is ``room`` times the smallest at which no
    domain loses text, so documents are repeated rather than dropped. Domains without a
    weight get none; weights of domains that no label names are left out.
    Returns ``doc_id``, ``n_tokens``, ``posterior`` (a map from domain) and
    ``rate``, one row for each row of ``docs``. Null and empty texts have no
    tokens and get the rate of an average document. Without documents or with
    fewer than two labelled domains every rate is 1 and the posterior null.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    if docs.isEmpty() or labelled.where("domain is not null").select("domain").distinct().limit(2).count() < 2:
        none = F.lit(None).cast("map<string,double>")
        return docs.select("doc_id", F.size(tokens_of(F.col("text"))).cast("long").alias("n_tokens"), none.alias("posterior"), F.lit(1.0).alias("rate"))
    posteriors, domains = domain_posteriors(docs, labelled)
    posteriors = scratch.save(posteriors, "posteriors")
    present = posteriors.agg(*[F.sum(F.col("n_tokens") * F.col("posterior")[k]).alias(str(k)) for k in range(len(domains))]).first()
    share = [float(weights.get(d, 0.0)) for d in domains]
    total = room * max((p / s for p, s in zip(present, share, strict=True) if s), default=0.0)
    rates = fit_rates(posteriors, [total * s for s in share], scratch)
    return rates.withColumn("posterior", F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior"))
