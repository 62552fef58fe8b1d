"""Generic operators checked against brute force on rows built here, including a hot key,
ties, NULL bounds, zero-length and reversed intervals."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratebook.operators.layout import conform_to_template, order_present_columns
from ratebook.operators.ordinal import number_within
from ratebook.plans.quality import overlapping_intervals


def test_number_within_matches_row_number_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 500), i) for i in range(3000)]
    rows += [(f"k{j}", rnd.randint(0, 5), i) for j in range(200) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "k string, u int, i int")
    order = [F.col("u").asc(), F.col("i").asc()]
    got = number_within(df, ["k"], order, "n", count_name="c", partitions=8)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order))).withColumn(
        "c", F.count(F.lit(1)).over(Window.partitionBy("k"))
    )
    a = sorted(tuple(r) for r in got.select("k", "u", "i", "n", "c").collect())
    b = sorted(tuple(r) for r in want.select("k", "u", "i", "n", "c").collect())
    assert a == b


def brute_overlaps(rows):
    iv = {(g, b, e) for g, b, e in rows if b is not None and e is not None}
    out = set()
    for g, b, e in iv:
        for g2, b2, e2 in iv:
            if g == g2 and (b, e) != (b2, e2) and b < e2 and b2 < e:
                out.add((g, b, e))
    return out


T0 = dt.datetime(2023, 1, 1)
bounds = st.one_of(st.none(), st.integers(0, 12).map(lambda h: T0 + dt.timedelta(hours=h)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), bounds, bounds), min_size=1, max_size=14))
def test_overlaps_match_all_pairs(spark, rows):
    df = spark.createDataFrame(rows, "g string, b timestamp_ntz, e timestamp_ntz")
    got = {tuple(r) for r in overlapping_intervals(df, ["g"], "b", "e").collect()}
    assert got == brute_overlaps(rows)


def test_layouts(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert conform_to_template(df, ["c", "x", "a"]).collect()[0].asDict() == {"c": 3, "x": "", "a": 1}
    assert order_present_columns(df, ["C", "x", "a"]).columns == ["C", "a"]


def test_number_within_without_exchange_reuse(spark):
    rows = [("hot", i % 37, i) for i in range(800)] + [("cold", 1, 1)]
    df = spark.createDataFrame(rows, "k string, u int, i int")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_within(df, ["k"], [F.col("u").asc(), F.col("i").asc()], "n", partitions=6)
        numbers = sorted(r.n for r in got.filter("k = 'hot'").collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert numbers == list(range(1, 801))


def test_numbering_in_pieces_is_exact_whatever_is_sampled(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.choice([None, *range(400)]), i) for i in range(4000)]
    rows += [(f"k{j}", rnd.randint(0, 400), i) for j in range(150) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "k string, u int, i int")
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "2")
    try:
        for descending in (False, True):
            first = F.col("u").desc_nulls_last() if descending else F.col("u").asc_nulls_first()
            order = [first, F.col("i").asc()]
            got = number_within(df, ["k"], order, "n", "c", partitions=8, leading="u", descending=descending)
            group = Window.partitionBy("k")
            want = df.withColumn("n", F.row_number().over(group.orderBy(*order))).withColumn("c", F.count("*").over(group).cast("int"))
            assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.unset(setting)


def test_a_hot_group_is_numbered_in_several_pieces(spark):
    from ratebook.operators.ordinal import _piece

    df = spark.range(1000).select(F.lit("hot").alias("k"), F.col("id").alias("u"))
    sizes = [r["count"] for r in df.groupBy(_piece(df, "u", False, 8).alias("p")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 200
