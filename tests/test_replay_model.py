"""The one-pass presentation tables equal a row-by-row replay written in plain Python."""

import math
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from paddock.plans import marts
from paddock.sources.tables import FeedArchive

CLOCK = re.compile(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def merge(table, source, keys, update=None):
    """SQL MERGE of one delivery; returns None when two source rows match one stored row."""
    stored_keys = Counter(tuple(r[k] for k in keys) for r in table if all(r[k] is not None for k in keys))
    src_keys = Counter(tuple(r[k] for k in keys) for r in source if all(r[k] is not None for k in keys))
    if any(n > 1 and k in stored_keys for k, n in src_keys.items()):
        return None
    by_key = {tuple(r[k] for k in keys): r for r in source if all(r[k] is not None for k in keys)}
    out = []
    for row in table:
        key = tuple(row[k] for k in keys)
        if all(v is not None for v in key) and key in by_key:
            new = dict(row)
            new.update({c: by_key[key][c] for c in (update or by_key[key].keys())})
            out.append(new)
        else:
            out.append(row)
    for row in source:
        key = tuple(row[k] for k in keys)
        if not all(v is not None for v in key) or key not in stored_keys:
            out.append(dict(row))
    return out


def race_day(date, time):
    if date is None or time is None or not CLOCK.match(time):
        return None
    try:
        datetime.strptime(time, "%H:%M:%S")
    except ValueError:
        return None
    return date.isoformat()


def replay(root):
    races = {r["raceId"]: r for r in load(root, "races")}
    circuits = {r["circuitId"]: r for r in load(root, "circuits")}
    drivers = {r["driverId"]: r for r in load(root, "drivers")}
    teams = {r["constructorId"]: r for r in load(root, "constructors")}
    results = load(root, "results")
    processed, wide, scored = [], [], []
    for d in sorted({r["file_date"] for r in results}):
        best = {}
        for r in (r for r in results if r["file_date"] == d):
            key = (r["raceId"], r["driverId"])
            rank = (r["resultId"] is None, r["resultId"], r["positionOrder"] is None, r["positionOrder"])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, r)
        delivery = [dict(r, result_id=r["resultId"], race_id=r["raceId"]) for _rank, r in best.values()]
        merged = merge(processed, delivery, ["result_id", "race_id"])
        if merged is None:
            continue
        processed = merged
        current = [r for r in processed if r["file_date"] == d]
        rows, calc = [], []
        for r in current:
            race, drv, team = races.get(r["raceId"]), drivers.get(r["driverId"]), teams.get(r["constructorId"])
            if race is None or drv is None or team is None:
                continue
            name = drv["name"]
            full = None if name is None or None in (name["forename"], name["surname"]) else f"{name['forename']} {name['surname']}"
            circuit = circuits.get(race["circuitId"])
            if circuit is not None:
                rows.append({
                    "race_id": r["raceId"], "race_year": race["year"], "race_name": race["name"],
                    "race_date": race_day(race["date"], race["time"]), "circuit_location": circuit["location"],
                    "driver_name": full, "driver_number": drv["number"], "driver_nationality": drv["nationality"],
                    "team": team["name"], "grid": r["grid"], "fastest_lap_time": r["fastestLapTime"],
                    "race_time": r["time"], "points": r["points"], "position": r["position"], "file_date": d,
                })
            if r["position"] is not None and 1 <= r["position"] <= 10:
                calc.append({
                    "race_year": race["year"], "team_name": team["name"], "driver_id": r["driverId"],
                    "driver_name": full, "race_id": r["raceId"], "position": r["position"],
                    "points": int(r["points"]), "calculated_points": 11 - r["position"], "created": d, "updated": None,
                })
        merged_wide = merge(wide, rows, ["race_id", "driver_name"])
        if merged_wide is not None:
            wide = merged_wide
        for row in calc:
            row["updated"] = d
        merged_calc = merge(scored, calc, ["driver_id", "race_id"], update=["position", "points", "calculated_points", "updated"])
        if merged_calc is not None:
            for row in merged_calc:
                if row["created"] == d:
                    row["updated"] = None
            scored = merged_calc
    return wide, scored


def norm(v):
    if isinstance(v, float):
        return round(v, 4)
    return v


@pytest.fixture(scope="module")
def model(data_dir):
    return replay(f"{data_dir}/sf0.01")


def test_race_results_equal_replay(spark, data_dir, model):
    wide, _ = model
    cols = [c for c in marts.RACE_RESULTS_COLUMNS if c != "created_date"]
    expected = Counter(tuple(norm(r[c]) for c in cols) for r in wide)
    got = marts.race_results_after_all(FeedArchive(spark, f"{data_dir}/sf0.01")).select(*cols).collect()
    assert Counter(tuple(norm(v) for v in r) for r in got) == expected


def test_calculated_results_equal_replay(spark, data_dir, model):
    _, scored = model
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points"]
    expected = Counter(tuple(r[c] for c in cols) + (r["created"], r["updated"]) for r in scored)
    got = marts.calculated_race_results_after_all(FeedArchive(spark, f"{data_dir}/sf0.01")).collect()
    def as_day(ts):
        return None if ts is None else ts.strftime("%Y-%m-%d")

    assert Counter(tuple(r[c] for c in cols) + (as_day(r["created_date"]), as_day(r["updated_date"])) for r in got) == expected


def test_standings_equal_replay(spark, data_dir, model):
    wide, _ = model
    totals = {}
    for r in wide:
        if r["race_year"] is None:
            continue
        key = (r["race_year"], r["driver_name"], r["driver_nationality"])
        pts, wins = totals.get(key, (0.0, 0))
        totals[key] = (pts + r["points"], wins + (1 if r["position"] == 1 else 0))
    got = marts.driver_standings(marts.race_results_after_all(FeedArchive(spark, f"{data_dir}/sf0.01"))).collect()
    assert {(r["race_year"], r["driver_name"], r["driver_nationality"]): (round(r["total_points"], 4), r["wins"]) for r in got} == {
        k: (round(v[0], 4), v[1]) for k, v in totals.items()
    }
    assert all(not math.isnan(r["total_points"]) for r in got)
