"""Which web addresses to keep: hand-kept rules first, then a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams, trained
on a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordhash import byte_grams, mix

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 14

#: Host names of unwanted and of ordinary sites, all made up; labelled addresses combine them with top domains and paths.
UNWANTED = (
    "casino-royal win-a-casino slots-online free-betting bets-today poker-win lucky-spins jackpot-city discount-pills "
    "pills-online cheap-pharma viagra-shop adult-videos xxx-movies porn-tube sex-chat hot-singles ad-tracker ads-server "
    "click-track pop-ads track-adverts spam-network link-farm seo-spam payday-loans quick-cash warez-free torrent-crack"
).split()
ORDINARY = (
    "city-library daily-news garden-notes open-science river-school town-museum health-guide weather-report travelblog "
    "cooking-at-home historytoday math-lessons musicreview local-weekly university filmforum book-club "
    "techjournal nature-park language-cafe legal-advice farmersmarket photo-archive research-data craftideas "
    "running-club public-radio chesscorner bike-tours"
).split()
TOP = (".com", ".org", ".net")

#: Paths that both kinds of site have, and hosts that both kinds of page are found on.
WAYS = ("/", "/en/1234", "/article/some-story.html")
HOSTS = ("pages.example", "www.mysite", "server12", "files.host", "home.web", "m.portal")
#: Paths of unwanted and of ordinary pages, all made up.
UNWANTED_PATHS = (
    "/casino/free-spins /win/jackpot-bonus.html /poker/online-betting /slots/play-now /pills/cheap-discount /viagra/order-online "
    "/xxx/videos /porn/free-movies /adult/hot-chat /ads/click-banner /track/popup-ads /loans/payday-cash-now /warez/crack-download /seo/buy-links"
).split()
ORDINARY_PATHS = (
    "/library/opening-hours /news/local-weather.html /garden/planting-guide /science/open-data /school/lessons /museum/history-tour "
    "/health/advice /recipes/bread-at-home /music/concert-review /books/reading-list /photos/archive /docs/user-manual /sports/running-club /about/contact"
).split()


def labelled_urls() -> list[tuple[str, str, int]]:
    """(host, path, whether to block).

    Each site stands under all top domains with the common paths, and each
    telling path on the common hosts, so that only names and telling paths
    differ between the two kinds.
    """
    rows = []
    for block, names, paths in ((1, UNWANTED, UNWANTED_PATHS), (0, ORDINARY, ORDINARY_PATHS)):
        for i, name in enumerate(names):
            rows += [(("", "www.", "m.", "blog.")[(i + k) % 4] + name + top, WAYS[(i + k) % 3], block) for k, top in enumerate(TOP)]
        for i, path in enumerate(paths):
            rows += [(HOSTS[(i + k) % len(HOSTS)] + top, path, block) for k, top in enumerate(TOP)]
    return rows


def _grams(urls: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for n in LENGTHS:
        for first, grams, row in byte_grams(urls, n):
            yield first, (mix(grams) % np.uint64(BUCKETS)).astype(np.int64), row


def _joined(host: str, path: str) -> str:
    return f"^{host}${path}"


def train(rows: list[tuple[str, str, int]], penalty: float = 0.01, steps: int = 600) -> np.ndarray:
    """Weights of all buckets, the intercept last; the mean over an address's n-grams is what counts."""
    x = np.zeros((len(rows), BUCKETS + 1))
    for first, grams, row in _grams(pa.array([_joined(h, p) for h, p, _ in rows])):
        np.add.at(x, (first + row, grams), 1)
    x[:, :-1] /= np.maximum(np.sqrt((x[:, :-1] ** 2).sum(axis=1, keepdims=True)), 1)
    x[:, -1] = 1
    y, weights = np.array([b for _, _, b in rows], float), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ weights)) - y
        weights -= 2.0 * (x.T @ error / len(y) + penalty / len(y) * np.append(weights[:-1], 0))
    return weights


def _score(weights: np.ndarray):
    """Task function: adds the probability that an address is to be blocked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            keys, counts = [], []
            for first, grams, row in _grams(batch.column(batch.num_columns - 1)):
                key, count = np.unique((first + row) * BUCKETS + grams, return_counts=True)
                keys.append(key)
                counts.append(count)
            key, back = np.unique(np.concatenate(keys), return_inverse=True) if keys else (np.zeros(0, int), np.zeros(0, int))
            count = np.bincount(back, np.concatenate(counts), len(key)) if keys else np.zeros(0)
            total = np.bincount(key // BUCKETS, weights[key % BUCKETS] * count, rows)
            size = np.sqrt(np.bincount(key // BUCKETS, count**2, rows))
            score = 1 / (1 + np.exp(-(total / np.maximum(size, 1) + weights[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], names=[*batch.schema.names[:-1], "block_score"])

    return run


def split_url(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path); both empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule is a host and the beginning of a path. It fits the host and all its
    subdomains. Rules are a short list kept by hand.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], weights: np.ndarray | None = None, block_from: float = 0.6
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page.

    ``pages`` needs ``page_id`` and ``url``. The longest fitting rule decides;
    without one the classifier blocks from a score of ``block_from``, above one
    half because a page blocked by mistake is lost. A null or
    malformed address has an empty host and path and is allowed; repeated rows
    come back as often as they came; an empty table gives no rows.
    """
    host, path = split_url(F.col("url"))
    split = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    scored = split.withColumn("address", F.concat(F.lit("^"), "host", F.lit("$"), "path")).mapInArrow(
        _score(train(labelled_urls()) if weights is None else weights), "page_id long, host string, path string, block_score double"
    )
    judged = F.when((F.col("block_score") >= block_from) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", judged).alias("verdict"), "block_score"
    )
