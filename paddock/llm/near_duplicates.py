"""Exact Jaccard self-join of documents on word shingles, by universe partitioning.

Two sets of sizes a and b with Jaccard similarity t or more differ in at most
``(a + b)(1 - t) / (1 + t)`` shingles. Shingles are hashed into segments, so
if the segments outnumber the possible differences, similar sets agree on some
whole segment (pigeonhole). A segment whose single deletions are indexed too
still matches after one difference, so it uses up two. For each band of set
sizes the allocation with the least estimated cost decides how many segments
are indexed whole and how many with their one-deletion neighbourhood. Spare
segments let every document leave out its most frequent signatures, such as
those of a passage that many documents share, without missing a partner.

Work per stage:

* Exact copies collapse into one representative before anything is paired.
* Documents that share a signature are compared by parity sketches, which give
  a lower bound of their difference. This splits them into clusters without
  losing a link, and leaves most documents with no partner at all.
* Within a cluster, sets are compared exactly: first with the smallest id only.
  Whoever is linked that way needs no further comparison within its component.
* What stays apart in a cluster is compared in blocks. All comparisons work on
  pairs of blocks of bounded size: a hot group becomes many tasks, and a task
  returns only the links that connect its documents, never all pairs.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.lookups import join_facts
from paddock.llm.scratch import Scratch
from paddock.llm.wordhash import list_column, mix, shingle_sets
from paddock.plans.graphs import connected_components

#: Shingles in a block of a group that is compared exactly (3 MB of hashes).
BLOCK_SHINGLES = 400_000
#: Documents in a block of a group whose sketches are compared.
BLOCK_SKETCHES = 4_096
#: Documents whose signatures a task holds at a time.
SIGNED_AT_ONCE = 500
#: Least bits of a parity sketch; larger sets get the next power of two above their size.
SKETCH_BITS = 1_024

#: The signatures are shuffled in this many parts, one after the other, so that only one part's files are on disk.
SIGNATURE_PARTS = 4

FACTS = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
SIGNATURES = "doc_id long, plan long, signature long"


def max_difference(total: int, percent: int) -> int:
    """Most shingles by which two similar sets can differ whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


@lru_cache
def size_bands(percent: int) -> list[int]:
    """First size of each band; a set's partners lie in its own band or a neighbouring one."""
    firsts, growth = [1], 110 / percent
    while firsts[-1] < 2**40:
        firsts.append(max(firsts[-1] + 1, math.floor(firsts[-1] * growth) + 1))
    return firsts


@lru_cache
def allocation(band: int, percent: int, chance_cost: float = 30.0) -> tuple[int, int]:
    """(segments indexed whole, segments indexed with their one-deletion neighbourhood) of a size band.

    The cost of a choice is the signatures a document gets plus ``chance_cost``
    for each signature that unrelated documents can be expected to share: small
    segments are often alike.
    """
    first, last = size_bands(percent)[band], size_bands(percent)[band + 1] - 1
    most = max_difference(2 * last, percent)
    best = (math.inf, 0, 0)
    for loose in range(min(most // 2 + 2, 40)):
        needed = max(0, most - 2 * loose + 1)
        whole = needed + math.ceil(needed / 6)
        if whole + loose:
            size = (first + last) / 2 / (whole + loose)
            made = whole + loose * (1 + size)
            best = min(best, (made + chance_cost * math.exp(-size) * (needed + loose * (1 + size)), whole, loose))
    return best[1:]


def signatures(shingles: np.ndarray, band: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(how many of the rarest to keep, signatures of whole segments, those of deletion segments).

    Of the band's whole segments a document needs as many as its own size asks
    for, and the band's spare ones. It takes the largest: what is left out
    depends on a segment's content alone, so partners leave out alike.
    """
    firsts, n = size_bands(percent), len(shingles)
    whole, loose = allocation(band, percent)
    needed = lambda total: max(0, max_difference(total, percent) - 2 * loose + 1)
    keep = needed(n + min(firsts[band + 1] - 1, n * 100 // percent))
    spare = whole - needed(2 * (firsts[band + 1] - 1))
    segment = ((shingles >> np.uint64(20)) % np.uint64(whole + loose)).astype(np.int64)
    order = np.argsort(segment)
    values = mix(shingles[order] ^ np.uint64(0xD6E8FEB86659FD93))
    ends = np.searchsorted(segment[order], np.arange(whole + loose + 1))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    salts = mix(np.arange(whole + loose, dtype=np.uint64) + np.uint64((band + 1) << 32))
    sums = mix(running[ends[1:]] - running[ends[:-1]] + salts)
    if keep:
        sizes = np.diff(ends[: whole + 1])
        chosen = sums[:whole][np.lexsort((sums[:whole], -sizes))[: keep + spare]]
    else:
        chosen = sums[:0]
    if not loose:
        return keep, chosen, sums[:0]
    rest = np.repeat((running[ends[1:]] - running[ends[:-1]] + salts)[whole:], np.diff(ends[whole:])) - values[ends[whole] :]
    return keep, chosen, np.concatenate([sums[whole:], mix(rest)])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each bit, whether an odd number of shingles hash to it: one shingle more or less flips one bit."""
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(((shingles >> np.uint64(24)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _bands(n: int, percent: int) -> list[int]:
    """The size bands in which a set of ``n`` shingles can meet a similar but different one."""
    firsts = size_bands(percent)
    own = bisect_right(firsts, n) - 1
    near = [x for x in (own, own + 1) if n and (x == own or 100 * n >= percent * firsts[x])]
    return [x for x in near if max_difference(n + min(firsts[x + 1] - 1, n * 100 // percent), percent)]


def _describe(percent: int, words: int):
    """Task function: each document's set size, set fingerprint and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, sketches = [], [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                marks.append([mix(found ^ np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)])
                sketches.append(parity_sketch(found) if _bands(len(found), percent) else None)
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(sketches, pa.binary())],
                names=[x.split()[0] for x in FACTS.split(", ")],
            )

    return run


def _sign(percent: int, words: int):
    """Task function: each document's segment signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SIGNED_AT_ONCE) for b in batches for i in range(0, b.num_rows, SIGNED_AT_ONCE)):
            plans, made = [], []
            for row, found in enumerate(shingle_sets(batch.column(1), words)):
                for band in _bands(len(found), percent):
                    keep, whole, near = signatures(found, band, percent)
                    plan = keep | len(whole) << 24 | (band + 1) << 48
                    plans += [(row, plan, len(whole)), (row, -plan, len(near))]
                    made += [whole, near]
            if made:
                row, plan, count = np.array(plans, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(row, count))), pa.array(np.repeat(plan, count)), pa.array(np.concatenate(made).view(np.int64))],
                    names=[x.split()[0] for x in SIGNATURES.split(", ")],
                )

    return run


def _shingle_lists(words: int):
    """Task function: each document's shingle set as a list of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = list_column(list(shingle_sets(batch.column(1), words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "shingles"])

    return run


def connecting_links(ids: list[int], families: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all connected ones, leaving out links within what is joined already.

    ``families`` are labels of documents known to be connected. Sets are
    intersected through an inverted list of the shingles that several hold.
    """
    size = np.array([len(x) for x in sets], np.int64)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = count[shingle] > 1
    own = np.split(shingle[shared], np.cumsum(np.bincount(owner[shared], minlength=len(sets)))[:-1])
    order = np.argsort(shingle[shared], kind="stable")
    holders = owner[shared][order]
    first = np.searchsorted(shingle[shared][order], np.arange(len(count) + 1))
    label, links = np.unique(np.array(families), return_inverse=True)[1], []
    for i, mine in enumerate(own):
        if not len(mine) or (label == label[i]).all():
            continue
        common = np.bincount(np.concatenate([holders[first[s] : first[s + 1]] for s in mine]), minlength=len(sets))
        near = (100 * common >= percent * (size[i] + size - common)) & (label != label[i])
        for j in np.flatnonzero(near):
            if label[j] != label[i]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return links


def possible_links(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which their sketches do not prove to be dissimilar.

    Sketches of neighbouring lengths are compared at the shorter one: the two
    halves of a sketch, added up, are the sketch of half as many bits.
    """
    words = np.array([len(x) // 8 for x in sketches])
    levels = {}
    for width in np.unique(words).tolist():
        own, double = np.flatnonzero(words == width), np.flatnonzero(words == 2 * width)
        bits = [np.frombuffer(b"".join(sketches[i] for i in x), np.uint64).reshape(len(x), n) for x, n in ((own, width), (double, 2 * width))]
        folded = bits[1][:, :width] ^ bits[1][:, width:]
        rows = np.concatenate([own, double])
        order = np.argsort(rows)
        levels[width] = rows[order], np.concatenate([bits[0], folded])[order]
    label, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        for width in (words[i], words[i] // 2):
            if width not in levels:
                continue
            rows, bits = levels[width]
            mine = bits[np.searchsorted(rows, i)]
            place = np.searchsorted(rows, i + 1) + np.flatnonzero(label[rows[rows > i]] != label[i])
            if width < words[i]:
                place = place[words[rows[place]] == width]
            other = sizes[rows[place]]
            place = place[100 * np.minimum(other, sizes[i]) >= percent * np.maximum(other, sizes[i])]
            differ = np.bitwise_count(bits[place] ^ mine).sum(axis=1, dtype=np.int64)
            for j in rows[place[differ <= max_difference(sizes[rows[place]] + sizes[i], percent)]]:
                if label[j] != label[i]:
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
    return links


def _compare(percent: int):
    """Task function over rows sorted by (hub, i, j): the links within each pair of blocks."""

    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        if rows.num_rows < 2:
            return []
        rows = rows.combine_chunks()
        ids = rows.column("doc_id").to_numpy()
        if "sketch" in rows.column_names:
            return possible_links(ids, rows.column("n").to_numpy(), rows.column("sketch").to_pylist(), percent)
        lists = rows.column("shingles").combine_chunks()
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return connecting_links(ids.tolist(), rows.column("family").to_pylist(), sets, percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def finish(found: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)], axis=1)
            cuts = [0, *(1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))).tolist(), len(keys)]
            found = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    if tuple(keys[a]) != now and held:
                        found += links_of(pa.Table.from_batches(held))
                        held = []
                    now = tuple(keys[a])
                    held.append(batch.slice(a, b - a))
            yield finish(found)
        if held:
            yield finish(links_of(pa.Table.from_batches(held)))

    return run


def _in_blocks(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links found when each group's ``members`` (hub, doc_id, ...) are compared in pairs of its ``blocks``."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rest = [c for c in members.columns if c != "hub"]
    dealt = (
        members.join(groups, "hub")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *rest)
    )
    keys = ["hub", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(percent), "u long, v long")


def _held_signatures(scratch: Scratch, made: DataFrame) -> DataFrame:
    """The rows of ``made`` whose signature several rows have, with their number."""
    held = []
    for part in range(SIGNATURE_PARTS):
        some = made.where(F.pmod("signature", F.lit(SIGNATURE_PARTS)) == part)
        frequent = some.groupBy("signature").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
        held.append(scratch.save(some.join(frequent, "signature"), f"held-{part}"))
    return reduce(DataFrame.unionByName, held)


def _needed_signatures(held: DataFrame) -> DataFrame:
    """(doc_id, signature) of shared signatures, without those a document can spare."""
    whole = F.when(F.col("plan") > 0, F.struct("holders", "signature"))
    mine = held.groupBy("doc_id", F.abs("plan").alias("plan")).agg(
        F.sort_array(F.collect_list(whole)).alias("whole"),
        F.collect_list(F.when(F.col("plan") < 0, F.col("signature"))).alias("near"),
    )
    count = lambda shift: F.shiftright("plan", shift).bitwiseAND(F.lit((1 << 24) - 1)).cast("int")
    # Signatures that no other document has are a document's rarest and fill its quota first.
    quota = F.greatest(F.lit(0), count(0) - (count(24) - F.size("whole")))
    return mine.select(
        "doc_id", F.explode(F.concat(F.slice("whole", F.lit(1), quota)["signature"], F.col("near"))).alias("signature")
    )


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connected classes of documents whose word-shingle sets are similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs without ASCII white space, A-Z lower-cased; a set holds the
    distinct ``words``-word shingles, or the whole sequence if it is shorter.
    Documents link if ``100 * intersection >= percent * union``. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links reach. A null, empty or blank text has an empty set and is its own
    component; repeated rows come back as often as they came; rows without a
    doc_id link with nothing and get a null component. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = scratch.save(texts.mapInArrow(_describe(percent, words), FACTS), "rows")

    same_set = ["n_shingles", "set_a", "set_b"]
    repeated = rows.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    repeated = scratch.save(repeated.where("n > 1").drop("n"), "repeated")
    copies = scratch.save(
        join_facts(rows.drop("sketch"), repeated, same_set, "inner").where("doc_id != first_id").distinct(), "copies"
    )
    different = join_facts(texts.where("doc_id is not null"), copies.select("doc_id"), "doc_id", "left_anti")
    made = scratch.save(different.mapInArrow(_sign(percent, words), SIGNATURES), "signatures")
    held = _held_signatures(scratch, made)
    scratch.clear("signatures")
    shared = scratch.save(_needed_signatures(held).distinct(), "shared")
    scratch.clear(*[f"held-{part}" for part in range(SIGNATURE_PARTS)])

    hubs = shared.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = shared.join(hubs, "signature").select("hub", "doc_id").distinct()
    sketches = rows.where("sketch is not null").select("doc_id", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["doc_id"])
    sketched = scratch.save(groups.join(sketches, "doc_id").select("hub", "doc_id", "n", "sketch"), "sketched")
    blocks = sketched.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SKETCHES).cast("int").alias("blocks"))
    possible = scratch.save(_in_blocks(sketched, blocks, percent), "possible")
    scratch.clear("shared", "sketched")
    nodes = possible.select("u").union(possible.select("v")).distinct()
    clusters = connected_components(nodes, possible).select(F.col("component_id").alias("hub"), F.col("u").alias("doc_id"))
    spokes = scratch.save(clusters.where("doc_id != hub"), "spokes")
    involved = scratch.save(spokes.select("doc_id").union(spokes.select("hub")).distinct(), "involved")
    members = scratch.save(
        join_facts(texts, involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
            _shingle_lists(words), "doc_id long, shingles array<long>"
        ),
        "members",
    )

    hub_sets = members.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    links = scratch.save(
        spokes.join(members, "doc_id").join(hub_sets, "hub")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.size("shingles") + F.size("hub_shingles") - F.col("common")))
        .select(F.col("doc_id").alias("u"), F.col("hub").alias("v")),
        "links",
    )
    # Each document was compared with one hub only, the smallest of its cluster, so the links are the families.
    linked = links.select(F.col("u").alias("doc_id"), F.col("v").alias("family"))
    families = scratch.save(
        join_facts(members.select("doc_id"), linked, "doc_id", "left").select("doc_id", F.coalesce("family", "doc_id").alias("family")),
        "families",
    )

    # Clusters whose members are not all connected yet: compare them in pairs of blocks.
    grouped = spokes.join(families, "doc_id").join(members, "doc_id").select("hub", "doc_id", "family", "shingles")
    open_clusters = (
        grouped.groupBy("hub")
        .agg(F.min("family").alias("low"), F.max("family").alias("high"), F.sum(F.size("shingles")).alias("total"))
        .where("low != high")
        .select("hub", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    more = scratch.save(_in_blocks(grouped, open_clusters, percent), "more")
    if not more.isEmpty():
        # Whole families merge, so the search runs over their labels and not over their members.
        label = lambda end: families.select(F.col("doc_id").alias(end), F.col("family").alias(f"{end}_family"))
        between = more.join(label("u"), "u").join(label("v"), "v").select(F.col("u_family").alias("u"), F.col("v_family").alias("v"))
        labels = between.select("u").union(between.select("v")).distinct()
        merged = scratch.save(
            connected_components(labels, between).select(F.col("u").alias("family"), F.col("component_id").alias("merged")), "merged"
        )
        families = scratch.save(
            join_facts(families, merged, "family", "left").select("doc_id", F.coalesce("merged", "family").alias("family")),
            "all-families",
        )
    scratch.clear("members", "possible")
    known = join_facts(rows.drop("sketch"), copies, ["doc_id", *same_set], "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    return join_facts(known, families.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("family", "first_id").alias("component_id")
    )
