"""Mirror, drift profiles and row fates equal a delivery-by-delivery replay in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from test_history import named, null_last
from test_replay_model import load, merge
from paddock.plans import drift, fates
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import FeedArchive


def first_of_each_car(rows):
    """The rows of one delivery that its load keeps, by position in the list."""
    best = {}
    for i, r in enumerate(rows):
        key, rank = (r["raceId"], r["driverId"]), null_last((r["resultId"], r["positionOrder"]))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, i)
    return [rows[i] for _, i in best.values()]


def tables_after_each(root, feed):
    """Yield (delivery, stored rows) of one processed table; a refused delivery changes nothing."""
    spec, rows, table = FEEDS[feed], load(root, feed), []
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["file_date"]].append(r)
    raw_keys = [old for old, new in spec.renames if new in spec.keys]
    for d in sorted(by_day):
        merged = merge(table, first_of_each_car(by_day[d]) if feed == "results" else by_day[d], raw_keys)
        table = table if merged is None else merged
        yield d, table


def content_by_race(table):
    out = defaultdict(Counter)
    for r in table:
        out[r["raceId"]][tuple(v for c, v in r.items() if c != "file_date")] += 1
    return out


def test_drift_is_within_its_error_of_exact_values(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    archive, path = FeedArchive(spark, root), f"{scratch}/profiles"
    drift.add_profiles(spark, archive, path, until="2022-06-30")
    stored = drift.add_profiles(spark, archive, path)
    got = {(r["feed"], r["column_name"], r["file_date"]): r for r in drift.delivery_drift(stored).collect()}
    assert len(got) == stored.count()
    for feed, column in [("results", "points"), ("results", "milliseconds"), ("qualifying", "position"), ("lap_times", "milliseconds")]:
        by_day = defaultdict(list)
        for r in load(root, feed):
            by_day[r["file_date"]].append(r[column])
        earlier = np.array([])
        for d in sorted(by_day):
            now = np.sort([v for v in by_day[d] if v is not None and v == v])
            row, seen = got.pop((feed, column, d)), np.union1d(earlier, now)
            assert row["rows"] == len(by_day[d]) and row["null_share"] == pytest.approx(1 - len(now) / len(by_day[d]))
            assert row["distinct_values"] == pytest.approx(len(seen), rel=0.1)
            if len(now) and len(earlier):
                share = lambda values: np.searchsorted(values, seen, side="right") / len(values)
                assert row["shift"] == pytest.approx(np.abs(share(now) - share(earlier)).max(), abs=0.02)
            else:
                assert row["shift"] is None
            earlier = np.sort(np.concatenate([earlier, now]))


def test_profiles_of_missing_values(spark):
    nan = float("nan")
    rows = [("2024-01-07", nan, None), ("2024-01-14", 0.0, None), ("2024-01-21", -0.0, 1), ("2024-01-21", None, 1), ("2024-01-28", 9.0, 2)]
    profiles = drift.profile_feed(spark.createDataFrame(rows, "file_date string, a float, b int"), "made")
    got = {(r["column_name"], r["file_date"][-2:]): tuple(r)[3:] for r in drift.delivery_drift(profiles).collect()}
    assert got == {
        ("a", "07"): (1, 1.0, 0, None), ("a", "14"): (1, 0.0, 1, None), ("a", "21"): (2, 0.5, 1, 0.0), ("a", "28"): (1, 0.0, 2, 1.0),
        ("b", "07"): (1, 1.0, 0, None), ("b", "14"): (1, 1.0, 0, None), ("b", "21"): (2, 0.0, 1, None), ("b", "28"): (1, 0.0, 2, 1.0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_fate_of_every_results_row(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    races, circuits = {r["raceId"]: r for r in load(root, "races")}, {r["circuitId"] for r in load(root, "circuits")}
    full = lambda n: None if n is None or None in (n["forename"], n["surname"]) else f"{n['forename']} {n['surname']}"
    drivers = {r["driverId"]: (full(r["name"]), None, None) for r in load(root, "drivers")}
    teams = {r["constructorId"]: (r["name"], None, None) for r in load(root, "constructors")}
    by_day = defaultdict(list)
    for i, r in enumerate(load(root, "results")):
        by_day[r["file_date"]].append(dict(r, row=i))
    fate, row_of, processed, wide = {}, {}, [], []
    for d in sorted(by_day):
        kept = first_of_each_car(by_day[d])
        fate |= {r["row"]: "repeated" for r in by_day[d]} | {r["row"]: "unmatched" for r in kept}
        row_of |= {r["row"]: r for r in by_day[d]}
        merged = merge(processed, kept, ["resultId", "raceId"])
        if merged is None:
            fate |= {r["row"]: "refused" for r in kept}
            continue
        processed = merged
        matched = []
        for r in (r for r in processed if r["file_date"] == d):
            matched += [dict(n, row=r["row"]) for n in named([r], races, circuits, drivers, teams)]
        stored = merge(wide, matched, ["race_id", "driver_name"])
        fate |= {r["row"]: "held_back" if stored is None else "replaced" for r in matched}
        wide = wide if stored is None else stored
    fate |= {r["row"]: "shown" for r in wide}
    expected = Counter((r["file_date"], r["resultId"], r["raceId"], r["driverId"], fate[i]) for i, r in row_of.items())
    assert Counter(tuple(r) for r in fates.results_row_fates(FeedArchive(spark, root)).collect()) == expected
