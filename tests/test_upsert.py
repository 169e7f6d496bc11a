"""Keyed upsert semantics, checked against a row-by-row model of SQL MERGE."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators import upsert
from paddock.operators.replay import repeated_keys, shared_keys, upsert_history
from paddock.operators.upsert import MergeConflict, merge_rows

SCHEMA = "k int, v int, file_date string"


def model(deliveries):
    """Apply deliveries one at a time: match on k (NULL never matches), update all, insert the rest."""
    table = []
    for rows in deliveries:
        counts = {}
        for k, _v in rows:
            if k is not None:
                counts[k] = counts.get(k, 0) + 1
        stored = {k for k, _v in table if k is not None}
        if any(counts.get(k, 0) > 1 for k in stored):
            continue  # the load fails and the table is unchanged
        new_values = {k: v for k, v in rows if k is not None}
        table = [(k, new_values[k]) if k in new_values else (k, v) for k, v in table]
        table += [(k, v) for k, v in rows if k is None or k not in stored]
    return sorted(table, key=repr)


def run(spark, deliveries):
    rows = [(k, v, f"2021-01-{i + 1:02d}") for i, d in enumerate(deliveries) for k, v in d]
    df = spark.createDataFrame(rows, SCHEMA)
    out = merge_rows(None, df, ["k"], fail_on_conflict=False)
    return sorted(((r["k"], r["v"]) for r in out.collect()), key=repr)


delivery = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)), max_size=5)


@settings(max_examples=25, deadline=None)
@given(st.lists(delivery, min_size=1, max_size=4))
def test_closed_form_equals_one_by_one(spark, deliveries):
    assert run(spark, deliveries) == model(deliveries)


def test_null_keys_are_inserted_again(spark):
    assert run(spark, [[(None, 1)], [(None, 1)]]) == [(None, 1), (None, 1)]


def test_duplicate_stored_keys_all_replaced_and_nulls_stored(spark):
    stored = spark.createDataFrame([(1, 5, "a"), (1, 6, "a")], SCHEMA)
    src = spark.createDataFrame([(1, None, "b")], SCHEMA)
    got = sorted((r["k"], r["v"]) for r in merge_rows(stored, src, ["k"]).collect())
    assert got == [(1, None), (1, None)]


def test_two_source_rows_for_one_stored_row_fail(spark):
    stored = spark.createDataFrame([(1, 5, "a")], SCHEMA)
    src = spark.createDataFrame([(1, 6, "b"), (1, 7, "b")], SCHEMA)
    with pytest.raises(MergeConflict):
        merge_rows(stored, src, ["k"])


def test_empty_source_and_self_merge_change_nothing(spark):
    stored = spark.createDataFrame([(1, 5, "a"), (2, 6, "a"), (None, 7, "a")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(merge_rows(stored, empty, ["k"]).collect(), key=repr) == sorted(stored.collect(), key=repr)
    unique = stored.where("k is not null")
    assert sorted(merge_rows(unique, unique, ["k"]).collect(), key=repr) == sorted(unique.collect(), key=repr)


def test_only_keys_that_may_be_repeated_are_counted_by_delivery(spark):
    sent = [(1, "d1"), (2, "d1"), (2, "d2"), (3, "d1"), (3, "d1"), (4, "d1"), (4, "d1"), (4, "d2"), (None, "d1"), (None, "d2"), (None, "d2")]
    rows = spark.createDataFrame(sent, "id long, file_date string")
    assert sorted(map(tuple, repeated_keys(rows, ["id"], "file_date").collect())) == [(4, "d1", 2), (4, "d2", 1)]
    copies = {(r["id"], r["file_date"]): r["_copies"] for r in upsert_history(rows.where("id is not null"), ["id"]).collect()}
    assert copies == {(1, "d1"): 1, (2, "d1"): 1, (2, "d2"): 1, (3, "d1"): 2, (4, "d1"): 2, (4, "d2"): 2}


def test_only_keys_in_several_rows_are_stored_for_later_counts(spark):
    sent = [(1, "d1"), (2, "d1"), (2, "d2"), (3, "d1"), (3, "d1"), (None, "d1"), (None, "d2")]
    rows = spark.createDataFrame(sent, "id long, file_date string")
    assert sorted(map(tuple, shared_keys(rows, ["id"], "file_date").collect())) == [(2, "d1", 1), (2, "d2", 1), (3, "d1", 2)]


def test_only_stored_rows_with_a_delivered_key_take_part_in_a_load(spark, scratch, monkeypatch):
    stored = [(i, i, "a") for i in range(20)] + [(3, 33, "a"), (None, 0, "a")]
    rows = spark.createDataFrame(stored, SCHEMA)
    path, bucket, seen = f"{scratch}/table", F.floor(F.col("k") / 10).cast("long"), []
    upsert.merge_into_path(spark, path, rows, ["k"], "b", bucket, order="file_date")
    merge = upsert.merge_rows
    monkeypatch.setattr(upsert, "merge_rows", lambda old, *a: seen.append(old.count()) or merge(old, *a))
    delivery = spark.createDataFrame([(3, 7, "b"), (12, 8, "b"), (25, 9, "b"), (None, 1, "b")], SCHEMA)
    upsert.merge_into_path(spark, path, delivery, ["k"], "b", bucket, order="file_date")
    assert seen == [3]
    expected = [r for r in stored if r[0] not in (3, 12)] + [(3, 7, "b"), (3, 7, "b"), (12, 8, "b"), (25, 9, "b"), (None, 1, "b")]
    got = spark.read.parquet(path).select("k", "v", "file_date").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
