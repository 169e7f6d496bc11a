"""The load log against a replay of deliveries row by row, on small made-up pit stops."""

from collections import Counter

from paddock.operators.replay import shared_keys
from paddock.plans import load_log
from paddock.plans.load_log import feed_outcomes, record_outcomes
from paddock.plans.processed import prepared_deliveries
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import FACT_TABLES, FeedArchive

DAYS = [f"2024-01-0{d}" for d in range(1, 7)]
#: (delivery, race, driver, stop): day 2 repeats a stored key and is refused, so day 3 may repeat what only day 2 brought.
STOPS = [
    (0, 1, 1, "1"), (0, 1, 1, "1"), (0, None, 1, "1"), (1, 1, 1, "1"), (1, 1, 1, "1"), (1, 2, 1, "1"),
    (2, 2, 1, "1"), (2, 2, 1, "1"), (3, 2, 1, "1"), (4, 2, 1, "1"), (4, 2, 1, "1"), (4, None, 9, "1"), (5, 3, 1, "2"),
]


def archive_of(spark, tmp_path, small):
    for name in FACT_TABLES:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        rows = [dict(zip(("raceId", "driverId", "stop", "file_date"), (r, d, s, DAYS[i]))) for i, r, d, s in STOPS]
        made = spark.createDataFrame([[x.get(c) for c in table.columns] for x in rows], table.schema) if name == "pit_stops" else table.limit(0)
        made.write.parquet(f"{tmp_path}/{name}.parquet")
    return FeedArchive(spark, str(tmp_path))


def replayed():
    stored, log = Counter(), []
    for i, day in enumerate(DAYS):
        rows = [x[1:] for x in STOPS if x[0] == i]
        keys = Counter(r for r in rows if None not in r)
        conflicts = sum(n > 1 and stored[k] > 0 for k, n in keys.items())
        if not conflicts:
            for row in rows:
                if None in row or not stored[row] or keys[row] > 1:
                    stored[row] += 1
        log.append((day, len(rows), conflicts, "refused" if conflicts else "loaded", sum(stored.values())))
    return log


def test_log_matches_replay_and_holds_each_outcome_once(spark, tmp_path, small):
    archive = archive_of(spark, tmp_path, small)
    got = sorted(tuple(r)[1:] for r in feed_outcomes(archive, "pit_stops").collect())
    assert got == replayed() and [r[3] for r in got].count("refused") == 2
    log = f"{tmp_path}/log"
    record_outcomes(spark, archive, log, until=DAYS[2])
    assert sorted(tuple(r)[1:] for r in record_outcomes(spark, archive, log).collect()) == got


def test_log_takes_over_the_keys_that_a_load_has_counted(spark, tmp_path, small, monkeypatch):
    archive, spec = archive_of(spark, tmp_path, small), FEEDS["pit_stops"]
    rows = prepared_deliveries(spec, archive.pit_stops)
    counted = rows, shared_keys(rows, spec.keys, "file_date")
    monkeypatch.setattr(load_log, "shared_keys", None)  # counting them again would fail
    assert sorted(tuple(r)[1:] for r in feed_outcomes(archive, "pit_stops", counted).collect()) == replayed()
