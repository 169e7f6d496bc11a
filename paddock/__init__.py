"""paddock: a Spark-native lakehouse for motor-racing results.

Raw deliveries (circuits, races, constructors, drivers, results, pit stops,
lap times, qualifying) are loaded into a processed layer with keyed upserts
and partition-scoped rewrites, then turned into presentation tables (wide race
results, season standings, scored results) and reports (dominant drivers and
teams, rankings, trends, lap and pit-stop analytics).

Every job is a DataFrame-to-DataFrame function over Spark; I/O sits at the
edges in :mod:`paddock.sources`.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
