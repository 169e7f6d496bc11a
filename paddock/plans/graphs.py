"""Graph jobs over drivers: team-mate families and a random-walk ranking.

Both are iterative DataFrame jobs. Each round's state is cut from its lineage
with a reliable ``checkpoint()`` into the session's shared checkpoint folder,
so a lost executor recomputes one round, not the whole history of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.current import dedupe_results
from paddock.session import cut_lineage


def teammate_links(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (drivers) and undirected links between team-mates of one race.

    Instead of linking every pair of cars in a (race, team) group, each car is
    linked to the group's smallest driver id: the same components with one
    link per car.
    """
    cars = results.where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()
    ).select("raceId", "constructorId", "driverId")
    hub = cars.groupBy("raceId", "constructorId").agg(F.min("driverId").alias("_hub"))
    links = (
        cars.join(hub, ["raceId", "constructorId"])
        .where(F.col("driverId") != F.col("_hub"))
        .select(F.col("driverId").alias("u"), F.col("_hub").alias("v"))
        .distinct()
    )
    nodes = cars.select(F.col("driverId").alias("u")).distinct()
    return nodes, links


def _all_stars(edges: DataFrame) -> bool:
    """Whether every link (from u down to v) already ends at the smallest node of its component."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    held = ends.groupBy("node").agg(F.sum("down").alias("down"), F.sum("up").alias("up"))
    return not held.agg(F.count_if((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("up") > 0)))).first()[0]


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select("v", "u"))
    return both.groupBy("u").agg(F.min("v").alias("_m"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each node's component (large-star / small-star rounds).

    ``links`` holds undirected edges (u, v). Each round is two aggregations
    and two joins; the number of rounds grows with the log of the component
    diameter, not with the number of nodes. Rounds go on until each component
    is a star around its smallest node, so the answer is always complete, and
    links that are stars from the start need no round at all.
    """
    # Each link is kept once, from its larger end u to its smaller end v.
    edges = cut_lineage(
        links.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    while not _all_stars(edges):
        # Large star: every larger neighbour of a node is attached to that node's smallest neighbour (or the node).
        m = _smallest_neighbour(edges).select(F.col("u").alias("v"), F.least("_m", "u").alias("_m"))
        large = edges.join(m, "v").select("u", F.col("_m").alias("v"))
        # Small star: u and its smaller neighbours are attached to the smallest of them.
        m2 = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = large.join(m2, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).where(F.col("u") != F.col("v"))
        edges = cut_lineage(small.unionByName(m2.select("u", F.col("_m").alias("v"))).distinct())
    return nodes.join(edges, "u", "left").select("u", F.coalesce("v", "u").alias("component_id"))


def teammate_components(results: DataFrame) -> DataFrame:
    nodes, links = teammate_links(results)
    comp = connected_components(nodes, links)
    size = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(size, "component_id").select(
        F.col("u").alias("driverId"), "component_id", "component_size"
    )


def driver_beat_rank(
    results: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Stationary random-walk score over "finished behind" links between drivers.

    A driver a links to every driver b that beat it in a race, weighted by the
    number of such races. The walk never materialises those pairs: within a
    race, what flows into v is the sum of s(a)/W(a) over drivers classified
    behind v, a running sum over the race ordered by position. W(a), the
    number of drivers that beat a summed over races, is a rank per race.

    Every round shrinks the change by the damping factor, so the walk always
    gets below the tolerance and no round limit is needed.
    """
    rows = (
        dedupe_results(results, "position")
        .where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("position").isNotNull())
        .select("raceId", "driverId", "position")
    )
    by_race = Window.partitionBy("raceId").orderBy("position")
    beaten_by = rows.withColumn("_ahead", (F.rank().over(by_race) - 1).cast("long"))
    out_weight = beaten_by.groupBy("driverId").agg(F.sum("_ahead").alias("_w"))
    races = cut_lineage(rows.repartition("raceId"))
    nodes = cut_lineage(out_weight)
    n = nodes.count()
    if n == 0:
        return nodes.select("driverId", F.lit(0.0).alias("score"), F.lit(1).alias("score_rank"))
    scores = cut_lineage(nodes.select("driverId", "_w", F.lit(1.0 / n).alias("s")))
    teleport = (1.0 - damping) / n
    race_total = Window.partitionBy("raceId")
    at_or_ahead = Window.partitionBy("raceId").orderBy("position").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dangling = nodes.where(F.col("_w") == 0).count() / n
    while True:
        share = scores.select("driverId", F.when(F.col("_w") > 0, F.col("s") / F.col("_w")).alias("x"))
        flows = races.join(share, "driverId").select(
            "raceId", "driverId", "position", F.coalesce("x", F.lit(0.0)).alias("x")
        )
        # Flow into v from race r: shares of drivers strictly behind v.
        behind = flows.select(
            "driverId",
            (F.sum("x").over(race_total) - F.sum("x").over(at_or_ahead)).alias("_in"),
        )
        inflow = behind.groupBy("driverId").agg(F.sum("_in").alias("_in"))
        new = scores.join(inflow, "driverId", "left").select(
            "driverId", "_w", "s",
            (F.lit(teleport) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("s_new"),
        )
        new = cut_lineage(new)
        # One pass gives both the change and the mass held by drivers never beaten.
        stats = new.agg(
            F.sum(F.abs(F.col("s_new") - F.col("s"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("_w") == 0, F.col("s_new"))), F.lit(0.0)).alias("dangling"),
        ).first()
        scores = new.select("driverId", "_w", F.col("s_new").alias("s"))
        dangling = stats["dangling"]
        if stats["delta"] < tolerance:
            break
    rank = F.rank().over(Window.orderBy(F.desc("score")))
    # One row per driver: the final ranking window sees the small node table only.
    return scores.select("driverId", F.col("s").alias("score")).withColumn("score_rank", rank)
