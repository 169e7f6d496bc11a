"""Snapshot history, drift and the standings log equal a delivery-by-delivery replay in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from test_replay_model import load, merge

from paddock.plans import change_log, effects, laps, marts, snapshots
from paddock.sources.tables import FeedArchive


def driver_name(row):
    name = row["name"]
    return None if name is None or None in (name["forename"], name["surname"]) else f"{name['forename']} {name['surname']}"


def null_last(values):
    return tuple(x for v in values for x in (v is None, v if v is not None else 0))


def picked(rows, key, name):
    """{date: {id: (name, number, nationality)}} with the smallest values of a repeated id."""
    out = defaultdict(dict)
    for r in rows:
        values, held = (name(r), r.get("number"), r["nationality"]), out[r["file_date"]].get(r[key])
        if held is None or null_last(values) < null_last(held):
            out[r["file_date"]][r[key]] = values
    return out


def snapshot_tables(root):
    return (
        picked(load(root, "driver_snapshots"), "driverId", driver_name),
        picked(load(root, "constructor_snapshots"), "constructorId", lambda r: r["name"]),
    )


def wide_after_each(root, drivers_at, teams_at):
    """Yield (delivery, wide rows, processed results) after every delivery; an id maps to (name, number, nationality)."""
    races = {r["raceId"]: r for r in load(root, "races")}
    circuits = {r["circuitId"] for r in load(root, "circuits")}
    results, processed, wide = load(root, "results"), [], []
    for d in sorted({r["file_date"] for r in results}):
        best = {}
        for r in (r for r in results if r["file_date"] == d):
            key, rank = (r["raceId"], r["driverId"]), null_last((r["resultId"], r["positionOrder"]))
            if key not in best or rank < best[key][0]:
                best[key] = (rank, r)
        merged = merge(processed, [r for _, r in best.values()], ["resultId", "raceId"])
        if merged is not None:
            processed = merged
            rows = named([r for r in processed if r["file_date"] == d], races, circuits, drivers_at(d), teams_at(d))
            stored = merge(wide, rows, ["race_id", "driver_name"])
            wide = wide if stored is None else stored
        yield d, wide, processed


def named(rows, races, circuits, drivers, teams):
    return [
        {
            "race_id": r["raceId"], "race_year": races[r["raceId"]]["year"], "driver_name": drivers[r["driverId"]][0],
            "driver_nationality": drivers[r["driverId"]][2], "team": teams[r["constructorId"]][0], "points": r["points"], "position": r["position"],
        }
        for r in rows
        if r["raceId"] in races and races[r["raceId"]]["circuitId"] in circuits and r["driverId"] in drivers and r["constructorId"] in teams
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_versions_are_unbroken_runs_of_equal_values(spark, data_dir, folder):
    expected = set()
    for entity, table in zip(("driver", "constructor"), snapshot_tables(f"{data_dir}/{folder}"), strict=True):
        dates, running = sorted(table), {}
        for i, d in enumerate([*dates, None]):
            now = table[d] if d else {}
            for key, (since, values) in list(running.items()):
                if now.get(key) != values:
                    expected.add((entity, key, since, d, *values))
                    del running[key]
            for key, values in now.items():
                running.setdefault(key, (d, values))
        assert i == len(dates)
    got = snapshots.dimension_history(FeedArchive(spark, f"{data_dir}/{folder}")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_repeated_and_returning_rows_of_a_snapshot(spark):
    rows = [("2024-01-07", 1, "b", 2), ("2024-01-07", 1, "a", None), ("2024-01-07", 1, "a", 5), ("2024-01-14", 2, None, 1), ("2024-01-21", 1, "a", 5), ("2024-01-28", 1, "a", 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "file_date string, id long, name string, number int, nationality string")
    assert sorted(tuple(r)[:5] for r in snapshots.versions(snapshots.snapshot_rows(table.withColumnRenamed("id", "key"), "key", table["name"], table["number"])).collect()) == [
        (1, "2024-01-07", "2024-01-14", "a", 5), (1, "2024-01-21", None, "a", 5), (2, "2024-01-14", "2024-01-21", None, 1),
    ]


def test_drift_between_daily_names_and_a_rebuild(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    drivers, teams = snapshot_tables(root)
    at = lambda table: lambda d: table[max((x for x in table if x <= d), default=None)] if min(table) <= d else {}
    *_, (_, wide, processed) = wide_after_each(root, at(drivers), at(teams))
    races, circuits = {r["raceId"]: r for r in load(root, "races")}, {r["circuitId"] for r in load(root, "circuits")}
    rebuilt = named(processed, races, circuits, drivers[max(drivers)], teams[max(teams)])
    key = lambda r: (r["race_id"], r["driver_name"], r["team"])
    a, b = Counter(map(key, wide)), Counter(map(key, rebuilt))
    expected = {(*k, a[k], b[k]) for k in a | b if a[k] != b[k]}
    got = {tuple(r) for r in snapshots.wide_results_drift(FeedArchive(spark, root)).collect()}
    assert got == expected and len(expected) > 100
    assert sum(r[3] - r[4] for r in got) == len(wide) - len(rebuilt)


def standings(wide):
    totals = defaultdict(lambda: [None, 0])
    for r in wide:
        if r["race_year"] is not None:
            t = totals[r["race_year"], r["driver_name"], r["driver_nationality"]]
            t[0] = t[0] if r["points"] is None else (t[0] or 0.0) + r["points"]
            t[1] += r["position"] == 1
    order = lambda t: (t[0] is None, -(t[0] or 0), -t[1])
    return {
        k: (t[0], t[1], 1 + sum(order(o) < order(t) for (year, *_), o in totals.items() if year == k[0])) for k, t in totals.items()
    }


def test_standings_log_lists_every_change(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    drivers = {r["driverId"]: (driver_name(r), r["number"], r["nationality"]) for r in load(root, "drivers")}
    teams = {r["constructorId"]: (r["name"],) for r in load(root, "constructors")}
    before, expected = {}, set()
    for d, wide, _ in wide_after_each(root, lambda _: drivers, lambda _: teams):
        after = standings(wide)
        for key in before.keys() | after.keys():
            old, new = before.get(key, (None,) * 3), after.get(key, (None,) * 3)
            if old != new:
                expected.add((d, *key, *(x for pair in zip(old, new, strict=True) for x in pair)))
        before = after
    archive = FeedArchive(spark, root)
    got = [tuple(r) for r in change_log.standings_change_log(archive).collect()]
    assert len(got) == len(expected) and set(got) == expected
    final = {}
    for row in sorted(got, key=lambda r: r[0]):
        final[row[1:4]] = row[5::2]
    stored = marts.driver_standings(marts.race_results_after_all(archive)).collect()
    assert {k: v for k, v in final.items() if v[1] is not None} == {tuple(r)[:3]: tuple(r)[3:] for r in stored}


def test_a_standings_row_whose_last_result_moves_away_is_closed(spark):
    """A corrected result under another nationality empties the first standings row."""
    rows = [("d1", "d2", "x", 5.0, 1), ("d2", "d2", "y", 5.0, 1)]
    history = spark.createDataFrame(
        [(1, 2024, "A", nat, p, pos, d, last) for d, last, nat, p, pos in rows] + [(1, 2024, "B", "x", 3.0, 2, "d1", "d1")],
        "race_id long, race_year int, driver_name string, driver_nationality string, points float, position int, file_date string, _last_delivery string",
    )
    got = {tuple(r) for r in change_log.change_log(change_log.result_changes(history)).collect()}
    assert got == {
        ("d1", 2024, "A", "x", None, 5.0, None, 1, None, 1), ("d1", 2024, "B", "x", None, 3.0, None, 0, None, 2),
        ("d2", 2024, "A", "x", 5.0, None, 1, None, 1, None), ("d2", 2024, "A", "y", None, 5.0, None, 1, None, 1),
    }


def test_effects_solve_the_penalised_least_squares(spark, data_dir):
    archive = FeedArchive(spark, f"{data_dir}/sf0.001")
    rows = effects.beaten_shares(archive.results, archive.races).collect()
    finishes = {}
    for r in load(f"{data_dir}/sf0.001", "results"):
        key = (r["raceId"], r["driverId"])
        rank = (r["resultId"], -int(r["file_date"].replace("-", "")))
        if key not in finishes or rank < finishes[key][0]:
            finishes[key] = (rank, r)
    years = {r["raceId"]: r["year"] for r in load(f"{data_dir}/sf0.001", "races") if r["year"] is not None}
    fields = defaultdict(list)
    for _, r in finishes.values():
        if r["raceId"] in years and None not in (r["driverId"], r["constructorId"], r["positionOrder"]):
            fields[r["raceId"]].append(r)
    shares = []
    for race, cars in fields.items():
        for car in cars if len(cars) > 1 else []:
            behind = sum((o["positionOrder"] > car["positionOrder"]) + (o["positionOrder"] == car["positionOrder"]) / 2 for o in cars if o is not car)
            shares.append((car["driverId"], (car["constructorId"], years[race]), behind / (len(cars) - 1)))
    assert sorted(round(r["share"], 9) for r in rows) == sorted(round(s, 9) for *_, s in shares)

    drivers, teams = sorted({s[0] for s in shares}), sorted({s[1] for s in shares})
    matrix = np.zeros((len(shares), len(drivers) + len(teams)))
    for i, (d, t, _) in enumerate(shares):
        matrix[i, drivers.index(d)] = matrix[i, len(drivers) + teams.index(t)] = 1
    solved = 0.5 + np.linalg.solve(matrix.T @ matrix + np.eye(matrix.shape[1]), matrix.T @ (np.array([s[2] for s in shares]) - 0.5))
    expected = {("driver", d, None): e for d, e in zip(drivers, solved, strict=False)} | {("team", *t): e for t, e in zip(teams, solved[len(drivers) :], strict=True)}
    got = {tuple(r)[:3]: r["effect"] for r in effects.driver_car_effects(archive.results, archive.races).collect()}
    assert got.keys() == expected.keys() and max(abs(got[k] - expected[k]) for k in got) < 1e-5
    assert effects.driver_car_effects(archive.results.limit(0), archive.races).count() == 0


def test_undercuts_of_made_up_laps(spark):
    """Three cars: 2 stops behind 1 and passes it; 3 stops on the same lap as 2, so only its stop behind nobody else counts."""
    lap = lambda driver, n, place, date="2024-01-07": (1, driver, n, place, "1:30.000", 90000, date)
    order = {1: "123", 2: "123", 3: "132", 4: "213", 5: "213", 6: "231"}
    table = [lap(int(d), n, i + 1) for n, cars in order.items() for i, d in enumerate(cars)]
    stop = lambda driver, number, n: (1, driver, number, n, "12:00:00", "25.000", 25000, "2024-01-07")
    laps_frame = spark.createDataFrame([*table, lap(2, 6, 9, "2024-01-01"), *table[:4]], "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string")
    stops = spark.createDataFrame(
        [stop(2, "1", 3), stop(1, "1", 4), stop(3, "1", 3), stop(3, "1", 3), stop(1, "2", 6), stop(3, "2", None)],
        "raceId long, driverId long, stop string, lap int, time string, duration string, milliseconds int, file_date string",
    )
    # Car 3 was right behind car 2, which stopped on the same lap: no attempt. Car 1 led at its first stop and had no stopper ahead later.
    assert [tuple(r) for r in laps.undercut_outcomes(laps_frame, stops).collect()] == [(1, 2, 1, 3, 4, True)]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_undercuts_match_a_search_over_all_cars(spark, data_dir, folder):
    def current(name, key):
        best = {}
        for r in load(f"{data_dir}/{folder}", name):
            k = (r["raceId"], r["driverId"], r[key])
            rank = (-int(r["file_date"].replace("-", "")), *null_last([r["milliseconds"]]))
            if None not in k and (k not in best or rank < best[k][0]):
                best[k] = (rank, r)
        return {k: r for k, (_, r) in best.items()}
    place = {k: r["position"] for k, r in current("lap_times", "lap").items()}
    cars, stops = defaultdict(set), defaultdict(set)
    for race, driver, _ in place:
        cars[race].add(driver)
    for (race, driver, _), r in current("pit_stops", "stop").items():
        if r["lap"] is not None:
            stops[race, driver].add(r["lap"])
    expected = set()
    for (race, chaser), at in stops.items():
        for c in at:
            for target in cars[race]:
                mine, theirs = place.get((race, chaser, c - 1)), place.get((race, target, c - 1))
                later = [x for x in stops.get((race, target), ()) if x > c]
                if None not in (mine, theirs) and theirs == mine - 1 and c not in stops.get((race, target), ()) and later:
                    ends = [place.get((race, car, min(later) + 1)) for car in (chaser, target)]
                    expected.add((race, chaser, target, c, min(later), None if None in ends else ends[0] < ends[1]))
    archive = FeedArchive(spark, f"{data_dir}/{folder}")
    got = [tuple(r) for r in laps.undercut_outcomes(archive.lap_times, archive.pit_stops).collect()]
    assert len(got) == len(expected) and set(got) == expected and len(got) > 100
