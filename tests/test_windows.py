"""Order buckets spread rows whatever their order values look like."""

from pyspark.sql import functions as F

from ledgerspark.functions.windows import order_edges, running_sums, with_order_bucket


def test_far_off_values_do_not_fill_one_bucket(spark):
    days = [-719_000] + [20_000 + i % 700 for i in range(4000)] + [10**12 + i for i in range(4000)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "day long")
    rows = with_order_bucket(df, F.col("day"), 32).collect()
    sizes = {}
    for r in rows:
        sizes[r["_order_bucket"]] = sizes.get(r["_order_bucket"], 0) + 1
    assert len(sizes) > 20 and max(sizes.values()) < 600
    known = sorted((r["day"], r["_order_bucket"]) for r in rows if r["day"] is not None)
    assert [b for _, b in known] == sorted(b for _, b in known)


def test_running_sums_of_few_and_equal_rows(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, 5, 3), (2, -7, 4)], "k long, o long, id long")
    got = running_sums(df, ["k"], [F.col("o"), F.col("id")], {"s": F.col("id")}, F.col("o")).collect()
    assert {r["id"]: r["s"] for r in got} == {1: 1, 2: 3, 3: 6, 4: 4}
    assert running_sums(df.where("false"), ["k"], [F.col("id")], {"s": F.col("id")}, F.col("id")).collect() == []


def test_given_edges_change_no_sums(spark):
    df = spark.createDataFrame([(i % 3, i * i - 50, i) for i in range(60)] + [(0, None, 60)], "k int, o long, id long")
    found = order_edges(df, F.col("o"))
    assert len(found) == 17 and found == sorted(found) and order_edges(df.where("false"), F.col("o")) == [0] * 17

    def sums(edges):
        out = running_sums(df, ["k"], [F.col("o"), F.col("id")], {"s": F.col("id")}, F.col("o"), edges=edges)
        return sorted(out.select("id", "s").collect())

    assert sums(found) == sums([0] * 17) == sums([-5] * 9 + [900] * 8) == sums(None)
