"""How much of a finishing record is the driver's, and how much the car's.

Every row's share of beaten cars is explained by one number for its driver and
one for its team's season. Both are kept small by a penalty, which makes the
least-squares solution unique. The normal equations hold one entry for each
driver and team season that met, so they stay far smaller than the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.current import dedupe_results
from paddock.session import cut_lineage


def beaten_shares(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per car and race, the share of the other cars that finished behind it, equal ones counting half."""
    cars = dedupe_results(results, "constructorId").where(
        "raceId is not null and driverId is not null and constructorId is not null and positionOrder is not null"
    )
    race, equal = Window.partitionBy("raceId"), Window.partitionBy("raceId", "positionOrder")
    counted = (
        cars.join(races.where("year is not null").select("raceId", F.col("year").alias("race_year")), "raceId")
        .withColumn("n", F.count(F.lit(1)).over(race))
        .withColumn("level", F.count(F.lit(1)).over(equal))
        .withColumn("place", F.rank().over(race.orderBy("positionOrder")))
        .where("n >= 2")
    )
    behind = F.col("n") - F.col("place") + 1 - F.col("level") + (F.col("level") - 1) / 2
    return counted.select("driverId", "constructorId", "race_year", (behind / (F.col("n") - 1)).alias("share"))


def driver_car_effects(results: DataFrame, races: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Effect of every driver and of every team season, 0.5 being the middle of the field.

    The teams' numbers follow from the drivers', which leaves one equation per
    driver. These are solved by conjugate gradients, each round being two joins
    over the pairs that met. The penalty bounds the error of the solution by the
    norm of what is left over, so rounds end once that is below ``tolerance``.
    """
    team = ["constructorId", "race_year"]
    pairs = cut_lineage(beaten_shares(results, races).groupBy("driverId", *team).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("share") - 0.5).alias("y")
    ))
    teams = cut_lineage(pairs.groupBy(*team).agg(F.sum("n").alias("entries"), F.sum("y").alias("team_y")))

    def passed_on(numbers: DataFrame, column: str) -> DataFrame:
        """What the teams' equations hand back to each driver for ``column`` of the drivers' numbers."""
        sums = pairs.join(numbers.select("driverId", column), "driverId").groupBy(*team).agg(F.sum(F.col("n") * F.col(column)).alias("s"))
        shares = sums.join(teams, team).select(*team, (F.col("s") / (F.col("entries") + 1)).alias("s"))
        return pairs.join(shares, team).groupBy("driverId").agg(F.sum(F.col("n") * F.col("s")).alias("back"))

    from_teams = pairs.join(teams, team).groupBy("driverId").agg(
        F.sum("n").alias("entries"), F.sum(F.col("y") - F.col("n") * F.col("team_y") / (F.col("entries") + 1)).alias("r"),
        (F.sum("n") + 1 - F.sum(F.col("n") * F.col("n") / (F.col("entries") + 1))).alias("scale"),
    )
    state = from_teams.select("driverId", "entries", "scale", F.lit(0.0).alias("d"), "r", (F.col("r") / F.col("scale")).alias("p"))
    while True:
        state = cut_lineage(state)
        stepped = cut_lineage(state.join(passed_on(state, "p"), "driverId").withColumn("q", (F.col("entries") + 1) * F.col("p") - F.col("back")).drop("back"))
        total = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        scaled = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("scale")), F.lit(0.0))
        left, pq, rr, rq, qq = stepped.agg(total("r", "r"), total("p", "q"), scaled("r", "r"), scaled("r", "q"), scaled("q", "q")).first()
        if left <= tolerance**2:
            break
        step = rr / pq
        turn = (rr - 2 * step * rq + step * step * qq) / rr
        r = F.col("r") - step * F.col("q")
        state = stepped.select(
            "driverId", "entries", "scale", (F.col("d") + step * F.col("p")).alias("d"), r.alias("r"), (r / F.col("scale") + turn * F.col("p")).alias("p")
        )
    drivers = state.select(
        F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.lit(None).cast("int").alias("race_year"), "entries", (F.col("d") + 0.5).alias("effect")
    )
    owed = pairs.join(state.select("driverId", "d"), "driverId").groupBy(*team).agg(F.sum(F.col("n") * F.col("d")).alias("s"))
    cars = teams.join(owed, team).select(
        F.lit("team").alias("kind"), F.col("constructorId").alias("id"), "race_year", "entries",
        ((F.col("team_y") - F.col("s")) / (F.col("entries") + 1) + 0.5).alias("effect"),
    )
    return drivers.unionByName(cars)
