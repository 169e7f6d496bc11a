"""Stored presentation tables: written by their jobs, read by name, and readable when a feed starts empty."""
from paddock.plans import reports
from paddock.sources.feeds import FACT_FEEDS
from paddock.sources.lake import Lake

SCORED = "race_year int, race_id bigint, driver_name string, calculated_points int"


def test_reports_read_stored_tables_by_name(spark, scratch):
    rows = [(2010, 7, "A", 10), (2011, 120, "A", 8), (2011, 120, "B", 10), (2020, None, "B", 6), (2021, 300, "B", 1)]
    lake = Lake(scratch)
    stored = lake.store(spark.createDataFrame(rows, SCORED), "presentation", "scored")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(rows, key=repr)
    lake.publish(spark, "presentation", ["scored"], "season_reports")
    best = spark.sql("SELECT driver_name, sum(calculated_points) AS n FROM season_reports.scored GROUP BY 1 ORDER BY n DESC")
    assert [tuple(r) for r in best.collect()] == [("A", 18), ("B", 17)]
    eras = reports.dominance_by_era(spark.table("season_reports.scored"), "driver_name", 1).collect()
    assert {tuple(r) for r in eras} == {(2011, 2020, "A", 8, 1, 8.0), (2011, 2020, "B", 16, 2, 8.0), (2001, 2010, "A", 10, 1, 10.0)}


def test_an_empty_table_reads_back_empty(spark, scratch):
    assert Lake(scratch).store(spark.createDataFrame([], SCORED), "presentation", "scored").count() == 0
