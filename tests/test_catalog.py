"""Both layers by name: dictionary, second run, session views, and names that must not be taken over."""

import duckdb
import pytest

from paddock import jobs
from paddock.sources.feeds import FACT_FEEDS
from paddock.sources.lake import Lake
from paddock.sources.tables import FeedArchive


def test_tables_without_rows_are_listed(spark, small, scratch):
    for name in ("circuits", "races", "constructors", "drivers", *[s.name for s in FACT_FEEDS]):
        rows = FeedArchive(spark, small).table(name)
        (rows.where("stop is null") if name == "pit_stops" else rows.where("file_date = '2021-03-21'") if "file_date" in rows.columns else rows).write.parquet(
            f"{scratch}/archive/{name}.parquet"
        )
    rows = jobs.layer_data_dictionary(spark, f"{scratch}/archive").where("table_name = 'pit_stops'").collect()
    assert len(rows) == 10 and all(r["row_count"] == r["null_count"] == 0 for r in rows)


def test_a_table_with_its_own_files_keeps_its_name(spark, scratch):
    lake, rows = Lake(scratch), spark.createDataFrame([(1, "a")], "race_id long, name string")
    lake.store(rows, "presentation", "owned")
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    rows.write.mode("overwrite").saveAsTable("kept.owned")
    with pytest.raises(ValueError, match="holds its own files"):
        lake.name_table(spark, "presentation", "owned", rows.schema, database="kept")
    assert spark.table("kept.owned").count() == 1
