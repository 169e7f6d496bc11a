"""Deliveries that were applied but not logged before a stop are applied again without effect."""

from collections import Counter

from paddock.operators import shaping
from paddock.sources.tables import FeedArchive
from paddock.streaming import deliveries as live


def apply_and_forget(spark, monkeypatch, handler, batch):
    """Run one batch as if the job had stopped between storing its rows and logging them."""
    with monkeypatch.context() as stopped:
        stopped.setattr(live, "_record", lambda *_: None)
        handler(batch, 0)


def test_results_applied_twice_are_stored_once(spark, small, scratch, monkeypatch):
    results = FeedArchive(spark, small).results
    first = results.limit(1).collect()[0].asDict()
    # Made-up rows: one without a race, which no key can match, and one with a race.
    rows = [first | {"raceId": None, "resultId": 1}, first | {"raceId": 7, "resultId": 2}]
    batch = spark.createDataFrame(rows, results.schema)
    handler = live.results_upsert_handler(scratch)
    older = spark.createDataFrame([r | {"file_date": "2000-01-02"} for r in rows], results.schema)
    handler(older, 0)
    apply_and_forget(spark, monkeypatch, handler, batch)
    handler(batch, 0)
    stored = spark.read.parquet(f"{scratch}/results")
    assert Counter(r[0] for r in stored.select("race_id").collect()) == {None: 2, 7: 1}


def test_corrections_applied_twice_are_reported_once(spark, small, scratch, monkeypatch):
    results = FeedArchive(spark, small).results
    first = results.limit(1).collect()[0].asDict() | {"raceId": 7, "resultId": 2}
    # Made-up versions of one result.
    versions = [first | {"file_date": f"2030-01-0{day}", "position": day} for day in (1, 2, 3)]
    handler = live.result_corrections_handler(scratch)
    handler(spark.createDataFrame(versions[:1], results.schema), 0)
    batch = spark.createDataFrame(versions[1:], results.schema)
    apply_and_forget(spark, monkeypatch, handler, batch)
    handler(batch, 0)
    found = spark.read.parquet(f"{scratch}/corrections").select("old_position", "new_position").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 3)]


def test_first_arrivals_are_stored_in_one_file_for_each_range_of_races(spark, scratch):
    # Made-up laps of 200 races, dealt over many tasks.
    laps = spark.range(2000).selectExpr(
        "id % 200 as raceId", "id as driverId", "1 as lap", "1 as position", "'1:30.0' as time", "90000 as milliseconds", "'2030-01-01' as file_date"
    )
    live.lap_dedupe_handler(scratch)(laps.repartition(8), 0)
    stored = spark.read.parquet(f"{scratch}/first")
    assert stored.count() == 2000 and len(stored.inputFiles()) == 200 // live.STATE_WIDTH


def test_a_delivery_in_one_file_is_dealt_over_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 100)
    laps, tasks = spark.range(1000).selectExpr("id % 200 as raceId", "'2030-01-01' as file_date").coalesce(1), []
    live._per_batch(scratch, lambda _spark, rows, _dates: tasks.append(rows.rdd.getNumPartitions()))(laps, 0)
    assert tasks == [11]


def test_state_is_stored_in_buckets_of_the_given_width(spark, scratch):
    # Made-up laps of 200 races.
    laps = spark.range(200).selectExpr(
        "id as raceId", "id as driverId", "1 as lap", "1 as position", "'1:30.0' as time", "90000 as milliseconds", "'2030-01-01' as file_date"
    )
    live.race_order_handler(scratch, width=100)(laps, 0)
    assert {r[0] for r in spark.read.parquet(f"{scratch}/race_order").select("race_bucket").distinct().collect()} == {0, 1}
