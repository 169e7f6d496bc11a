"""Driver graphs against brute-force computations on small built inputs."""

import numpy as np

from paddock.plans.graphs import connected_components, driver_beat_rank, teammate_components

RESULTS = (
    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, position int, "
    "positionOrder int, grid int, file_date string"
)


def test_components_match_union_find(spark):
    # (race, team, driver): chains 1-2-3 through two races, 4-5 alone, 6 without a team-mate,
    # and a row with a NULL team that links nothing.
    cars = [(1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 1, 3), (1, 2, 4), (3, 2, 5), (3, 2, 4), (3, 3, 6), (4, None, 7)]
    rows = [(i, r, d, t, 1, 1, 1, "2021-01-01") for i, (r, t, d) in enumerate(cars)]
    got = {r["driverId"]: (r["component_id"], r["component_size"]) for r in teammate_components(
        spark.createDataFrame(rows, RESULTS)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_beat_rank_matches_power_iteration(spark):
    # Three races; positions by driver. Driver 4 never finishes behind anyone.
    races = {1: {1: 1, 2: 2, 3: 3}, 2: {2: 1, 1: 2, 3: 2}, 3: {4: 1, 3: 2}}
    rows = []
    for race, order in races.items():
        for driver, pos in order.items():
            rows.append((race * 10 + driver, race, driver, 1, pos, pos, 1, "2021-01-01"))
    got = {r["driverId"]: r["score"] for r in driver_beat_rank(spark.createDataFrame(rows, RESULTS)).collect()}

    nodes = sorted({d for order in races.values() for d in order})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for order in races.values():
        for a, pa in order.items():
            for b, pb in order.items():
                if pb < pa:
                    w[idx[a], idx[b]] += 1
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += s[a] * w[a] / out[a]
            else:
                flow += s[a] / n
        new = 0.15 / n + 0.85 * flow
        done = np.abs(new - s).sum() < 1e-12
        s = new
        if done:
            break
    for d in nodes:
        assert abs(got[d] - s[idx[d]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_long_chain_of_team_mates_is_one_component(spark):
    """A chain links 60 drivers only through one another; one family must come out."""
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in range(62)], "u long")
    found = {r["u"]: r["component_id"] for r in connected_components(nodes, links).collect()}
    assert {found[i] for i in range(61)} == {0}
    assert found[61] == 61
