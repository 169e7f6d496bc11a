"""Column expressions on odd values."""

from pyspark.sql import functions as F

from paddock.functions.scalars import delivery_clock, full_name, gap_ms, lap_time_ms, race_timestamp, utc_date_text


def test_race_timestamp_and_date(spark):
    df = spark.createDataFrame(
        [("2021-03-21", "14:00:00"), ("2021-03-21", "14:00"), ("2021-03-21", "\\N"), ("2021-03-21", None), (None, "10:00:00")],
        "d string, t string",
    )
    out = df.select(race_timestamp(F.to_date("d"), F.col("t")).alias("ts")).select(
        "ts", utc_date_text(F.col("ts")).alias("day")
    ).collect()
    assert out[0]["day"] == "2021-03-21"
    assert [r["ts"] for r in out[1:]] == [None, None, None, None]


def test_full_name_null_when_a_part_is_null(spark):
    # Invented names for the test; a trailing space in the forename is kept.
    df = spark.createDataFrame(
        [(("Ana ", "Lopa"),), ((None, "Lopa"),), (("Ana", None),), (None,)],
        "name struct<forename string, surname string>",
    )
    assert [r[0] for r in df.select(full_name(F.col("name"))).collect()] == ["Ana  Lopa", None, None, None]


def test_lap_and_gap_times(spark):
    df = spark.createDataFrame([("1:23.456",), ("12:03.100",), ("",), ("\\N",), ("1:63.000",), ("+5.478",), ("+1 Lap",)], "s string")
    got = [(r[0], r[1]) for r in df.select(lap_time_ms(F.col("s")), gap_ms(F.col("s"))).collect()]
    assert got == [(83456, None), (723100, None), (None, None), (None, None), (None, None), (None, 5478), (None, None)]


def test_a_delivery_clock_is_cast_and_takes_only_whole_dates(spark):
    dates = spark.createDataFrame([(d,) for d in ("2024-01-05", "2024-02-30", "2024-1-5", " 2024-1-05", "", None)], "d string")
    stamps = dates.select(F.date_format(delivery_clock(F.col("d")), "yyyy-MM-dd HH:mm:ss").alias("t"))
    assert [r[0] for r in stamps.collect()] == ["2024-01-05 00:00:00", None, None, None, None, None]
    assert "gettimestamp" not in stamps._jdf.queryExecution().optimizedPlan().toString()
