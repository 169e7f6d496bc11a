"""A hand-worked season: two races, five drivers, three teams."""

from pyspark.sql import functions as F

from paddock.plans import marts, reports

# (driver, team, race 1 position, race 1 points, race 2 position, race 2 points)
SEASON = [
    ("A", "X", 1, 25.0, None, 0.0),
    ("B", "X", 2, 18.0, 6, 7.0),
    ("C", "Y", 3, 12.5, 11, 0.0),
    ("D", "Y", None, 0.0, 3, 12.5),
    ("E", "Z", 11, 0.0, 10, 1.0),
]


def frames(spark):
    drivers = spark.createDataFrame(
        [(i + 1, name, "N") for i, (name, *_rest) in enumerate(SEASON)], "driver_id bigint, name string, nationality string"
    ).withColumn("number", F.lit(None).cast("int"))
    teams = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z")], "constructor_id bigint, name string")
    team_id = {"X": 1, "Y": 2, "Z": 3}
    rows = []
    for i, (_name, team, p1, pts1, p2, pts2) in enumerate(SEASON):
        rows.append((10 * (i + 1) + 1, 1, i + 1, team_id[team], p1, pts1))
        rows.append((10 * (i + 1) + 2, 2, i + 1, team_id[team], p2, pts2))
    results = spark.createDataFrame(
        rows, "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, position int, points float"
    ).select(
        "*", F.lit(5).alias("grid"), F.lit(None).cast("string").alias("fastest_lap_time"),
        F.lit(None).cast("string").alias("time"), F.lit("2021-03-21").alias("file_date"),
    )
    races = spark.createDataFrame(
        [(1, 2020, "One", 1), (2, 2020, "Two", 1)], "race_id bigint, race_year int, name string, circuit_id bigint"
    ).withColumn("race_timestamp", F.lit(None).cast("timestamp"))
    circuits = spark.createDataFrame([(1, "Town")], "circuit_id bigint, location string")
    return results, races, circuits, drivers, teams


def test_standings(spark):
    results, races, circuits, drivers, teams = frames(spark)
    wide = marts.wide_results(results, races, circuits, drivers, teams)
    got = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"]) for r in marts.driver_standings(wide).collect()}
    assert got == {"A": (25.0, 1, 1), "B": (25.0, 0, 2), "C": (12.5, 0, 3), "D": (12.5, 0, 3), "E": (1.0, 0, 5)}
    got = {r["team"]: (r["total_points"], r["wins"], r["rank"]) for r in marts.constructor_standings(wide).collect()}
    assert got == {"X": (50.0, 1, 1), "Y": (25.0, 0, 2), "Z": (1.0, 0, 3)}


def test_scored_results_and_rankings(spark):
    results, races, _circuits, drivers, teams = frames(spark)
    scored = marts.scored_finishes(results, races, drivers, teams)
    assert scored.count() == 6
    points = {(r["driver_name"], r["race_id"]): r["points"] for r in scored.collect()}
    assert points[("C", 1)] == 12 and points[("D", 2)] == 12
    team_rows = marts.calculated_team_results(results, races, teams)
    assert sorted(r["points"] for r in team_rows.where(F.col("team_name") == "Y").collect()) == [12.5, 12.5]

    ranked = {r["driver_name"]: (r["avg_points"], r["driver_rank"]) for r in reports.driver_ranking(scored, 1).collect()}
    assert ranked == {"A": (10.0, 1), "C": (8.0, 2), "D": (8.0, 2), "B": (7.0, 4), "E": (1.0, 5)}
    assert [(r["driver_name"], r["driver_rank"]) for r in reports.driver_ranking(scored, 2).collect()] == [("B", 1)]
    teams_ranked = {r["team_name"]: (r["avg_points"], r["team_rank"]) for r in reports.team_ranking(team_rows, 1).collect()}
    assert teams_ranked == {"X": (8.0, 1), "Y": (8.0, 1), "Z": (1.0, 3)}


def test_trend_keeps_ties_and_orders(spark):
    results, races, _circuits, drivers, teams = frames(spark)
    scored = marts.scored_finishes(results, races, drivers, teams)
    trend = reports.top_driver_trend(scored, top=2, min_races=1).collect()
    # Ranks 1, 2, 2: the top two are three drivers.
    assert sorted(r["driver_name"] for r in trend) == ["A", "C", "D"]
    means = [r["avg_points"] for r in trend]
    assert means == sorted(means, reverse=True)
