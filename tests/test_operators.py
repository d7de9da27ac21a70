"""The generic operators against brute-force versions on rows built here."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from quayside.operators.keys import with_dense_key
from quayside.operators.prefix import max_of_earlier
from quayside.operators.ranking import top_n


def _rows(n, seed):
    rnd = random.Random(seed)
    names = ["a", "B", "b", "é", "ø", "z", None, "10", "2"]
    return [(rnd.choice(names), rnd.choice([None, 1, 2, 3]), rnd.choice([0.5, -0.0, 2.25, None])) for _ in range(n)]


def test_dense_key_equals_global_row_number(spark):
    df = spark.createDataFrame(_rows(500, 1), "name string, n int, x double")
    order = ["name", "n", "x"]
    for parts in (1, 3, 7):
        keyed = with_dense_key(df, "k", order, num_partitions=parts)
        got = sorted((r.k, r.name, r.n, r.x) for r in keyed.collect())
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        want = sorted((r.k, r.name, r.n, r.x) for r in df.withColumn("k", F.row_number().over(w)).collect())
        assert [g[0] for g in got] == list(range(1, 501))
        assert got == want


def test_dense_key_does_not_depend_on_input_partitioning(spark):
    df = spark.createDataFrame(_rows(300, 2), "name string, n int, x double").distinct()
    a = {(r.name, r.n, r.x): r.k for r in with_dense_key(df.repartition(5), "k", ["name", "n", "x"]).collect()}
    b = {(r.name, r.n, r.x): r.k for r in with_dense_key(df.coalesce(1), "k", ["name", "n", "x"], 2).collect()}
    assert a == b


def test_max_of_earlier_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i // 3, i % 3, rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "t long, p int, v long")
    got = {(r.t, r.p): r.seen for r in max_of_earlier(df, ["t", "p"], "v", "seen", num_partitions=6).collect()}
    best = None
    for t, p, v in sorted(rows):
        assert got[(t, p)] == best
        best = v if best is None else max(best, v)


def test_top_n_is_total_and_ranked(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "score int, id int")
    got = top_n(df, 5, [F.col("score").desc(), F.col("id").asc()]).collect()
    assert [(r.rank, r.score, r.id) for r in got] == [(1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]


def test_dense_key_with_adaptively_merged_partitions(spark):
    df = spark.createDataFrame(_rows(2000, 5), "name string, n int, x double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2kb")
    try:
        keyed = with_dense_key(df, "k", ["name", "n", "x"])
        got = sorted((r.k, r.name, r.n, r.x) for r in keyed.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ["name", "n", "x"]])
    want = sorted((r.k, r.name, r.n, r.x) for r in df.withColumn("k", F.row_number().over(w)).collect())
    assert got == want
