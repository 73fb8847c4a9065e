import random

from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import keep_first
from ledgerloom.operators.sequence import number_rows


def test_number_rows_equals_sorted_position(spark):
    random.seed(1)
    keys = random.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, None if k % 7 == 0 else k % 13) for k in keys], "k long, g int").repartition(9)
    got = number_rows(df, [F.col("g").asc_nulls_last(), "k"]).collect()
    want = sorted(((g is None, g or 0, k) for k, g in ((r.k, r.g) for r in df.collect())))
    assert [r.seq for r in sorted(got, key=lambda r: r.seq)] == list(range(1, 3001))
    by_seq = [(r.g is None, r.g or 0, r.k) for r in sorted(got, key=lambda r: r.seq)]
    assert by_seq == want


def test_keep_first_takes_smallest_order(spark):
    data = [("a", 3, 1, "x"), ("a", 1, 2, "y"), ("a", 1, 1, "z"), ("b", 5, 5, "w"), ("", 2, 1, "e"), ("", 1, 4, "f")]
    df = spark.createDataFrame(data, "k string, r long, s int, v string")
    got = {r.k: r.v for r in keep_first(df, ["k"], ["r", "s"]).collect()}
    assert got == {"a": "z", "b": "w", "": "f"}
