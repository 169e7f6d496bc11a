"""A rank taken in ranges equals one over the whole table, ties across ranges included."""

import random

from paddock.operators.ordering import global_rank


def test_ranks_equal_a_count_of_smaller_values(spark):
    draw = random.Random(4)
    values = [draw.choice([0.5, 0.5, 1.25, draw.random(), float(draw.randrange(40))]) for _ in range(3000)] + [None, None]
    table = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(7)
    for descending in (False, True):
        order = sorted((v for v in values if v is not None), reverse=descending)
        first = {v: order.index(v) + 1 for v in set(order)} | {None: len(order) + 1}
        got = global_rank(table, "v", "place", descending)
        assert got.columns == ["id", "v", "place"]
        assert {r["id"]: r["place"] for r in got.collect()} == {i: first[v] for i, v in enumerate(values)}
        assert "SinglePartition" not in got._jdf.queryExecution().toString()
    assert global_rank(table.where("id < 0"), "v", "place").count() == 0
