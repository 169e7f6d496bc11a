"""Declared schemas and layouts of the eight raw racing feeds.

One :class:`FeedSpec` per feed replaces eight near-identical load scripts: it
names the delivered file format, the schema applied on read (never inferred),
the snake-case projection of the processed table, the merge keys and the
partition layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw schemas as delivered; ids are 64-bit.
CIRCUITS_SCHEMA = T.StructType(
    [
        T.StructField("circuitId", T.LongType()),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

RACES_SCHEMA = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Constructors arrive with a DDL-string schema.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)

DRIVER_NAME_SCHEMA = T.StructType(
    [T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType())]
)

DRIVERS_SCHEMA = T.StructType(
    [
        T.StructField("driverId", T.LongType()),
        T.StructField("driverRef", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", DRIVER_NAME_SCHEMA),
        T.StructField("dob", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("resultId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("positionText", T.StringType()),
        T.StructField("positionOrder", T.IntegerType()),
        T.StructField("points", T.FloatType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("fastestLap", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("fastestLapTime", T.StringType()),
        T.StructField("fastestLapSpeed", T.FloatType()),
        T.StructField("statusId", T.StringType()),
    ]
)

PIT_STOPS_SCHEMA = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("stop", T.StringType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

LAP_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

QUALIFYING_SCHEMA = T.StructType(
    [
        T.StructField("qualifyId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("q1", T.StringType()),
        T.StructField("q2", T.StringType()),
        T.StructField("q3", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is delivered, read and stored.

    ``renames`` maps raw names to processed names in processed column order;
    raw columns absent from it are dropped. ``columns`` is the full processed
    column order including the stamps. ``keys`` are the merge keys of a fact
    (empty for a snapshot that is replaced whole).
    """

    name: str
    schema: T.StructType | str
    file_format: str  # "csv", "json", "json_multiline"
    path: str  # file or folder name inside a delivery folder
    renames: tuple[tuple[str, str], ...]
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    partition: str | None = None
    stamp_column: str = "ingestion_date"
    header: bool = True
    is_folder: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def is_fact(self) -> bool:
        return bool(self.keys)

    @property
    def raw_columns(self) -> list[str]:
        if isinstance(self.schema, str):
            return [part.strip().split(" ")[0] for part in self.schema.split(",")]
        return self.schema.fieldNames()


CIRCUITS = FeedSpec(
    name="circuits",
    schema=CIRCUITS_SCHEMA,
    file_format="csv",
    path="circuits.csv",
    renames=(
        ("circuitId", "circuit_id"),
        ("circuitRef", "circuit_ref"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("lat", "latitude"),
        ("lng", "longitude"),
        ("alt", "altitude"),
    ),
    columns=(
        "circuit_id", "circuit_ref", "name", "location", "country", "latitude",
        "longitude", "altitude", "data_source", "file_date", "ingestion_date",
    ),
)

RACES = FeedSpec(
    name="races",
    schema=RACES_SCHEMA,
    file_format="csv",
    path="races.csv",
    renames=(
        ("raceId", "race_id"),
        ("year", "race_year"),
        ("round", "round"),
        ("circuitId", "circuit_id"),
        ("name", "name"),
    ),
    columns=(
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp",
        "ingestion_date", "file_date",
    ),
    partition="race_year",
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    schema=CONSTRUCTORS_DDL,
    file_format="json",
    path="constructors.json",
    renames=(
        ("constructorId", "constructor_id"),
        ("constructorRef", "constructor_ref"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    columns=(
        "constructor_id", "constructor_ref", "name", "nationality", "ingestion_date",
        "data_source", "file_date",
    ),
)

DRIVERS = FeedSpec(
    name="drivers",
    schema=DRIVERS_SCHEMA,
    file_format="json",
    path="drivers.json",
    renames=(
        ("driverId", "driver_id"),
        ("driverRef", "driver_ref"),
        ("number", "number"),
        ("code", "code"),
        ("name", "name"),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    columns=(
        "driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
        "ingestion_date", "data_source", "file_date",
    ),
)

RESULTS = FeedSpec(
    name="results",
    schema=RESULTS_SCHEMA,
    file_format="json",
    path="results.json",
    renames=(
        ("resultId", "result_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("positionText", "position_text"),
        ("positionOrder", "position_order"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"),
        ("rank", "rank"),
        ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ),
    columns=(
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
        "position", "position_text", "position_order", "points", "laps", "time",
        "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed",
        "data_source", "file_date", "ingestion_date",
    ),
    keys=("result_id", "race_id"),
    partition="race_id",
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    schema=PIT_STOPS_SCHEMA,
    file_format="json_multiline",
    path="pit_stops.json",
    renames=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    columns=(
        "race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
        "ingestion_time", "data_source", "file_date",
    ),
    keys=("race_id", "driver_id", "stop"),
    partition="race_id",
    stamp_column="ingestion_time",
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    schema=LAP_TIMES_SCHEMA,
    file_format="csv",
    path="lap_times",
    renames=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    columns=(
        "race_id", "driver_id", "lap", "position", "time", "milliseconds",
        "ingestion_time", "data_source", "file_date",
    ),
    keys=("race_id", "driver_id", "lap"),
    partition="race_id",
    stamp_column="ingestion_time",
    is_folder=True,
)

QUALIFYING = FeedSpec(
    name="qualifying",
    schema=QUALIFYING_SCHEMA,
    file_format="json_multiline",
    path="qualifying",
    renames=(
        ("qualifyId", "qualify_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    columns=(
        "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
        "q1", "q2", "q3", "data_source", "file_date", "ingestion_date",
    ),
    keys=("qualify_id", "race_id"),
    partition="race_id",
    is_folder=True,
)

DIMENSION_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACT_FEEDS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL_FEEDS = DIMENSION_FEEDS + FACT_FEEDS
FEEDS = {spec.name: spec for spec in ALL_FEEDS}
