"""Delimited records, filters, stamping and user-defined window aggregates."""

import pandas as pd

from eventide.operators.records import not_equal_keep_null, split_records, stamp_records, window_udaf
from eventide.sources.files import read_delimited


def test_split_records_drops_malformed(spark):
    # Made-up activity lines; two lack a field and one has a bad number.
    lines = ["u1,a1,2020-01-01,1", "u2,a2,2020-01-02", "u3,a3,2020-01-03,x", "u4,a4,2020-01-04,4", "broken"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in split_records(df, "line", ",", "uid string, aid string, time string, event int").collect()]
    assert sorted(got) == [("u1", "a1", "2020-01-01", 1), ("u4", "a4", "2020-01-04", 4)]


def test_read_delimited_with_header(spark, tmp_path):
    path = tmp_path / "sales.csv"
    # Made-up sales rows, one malformed.
    path.write_text("province,city,money\nP1,C1,10.5\nP1,C2,oops\nP2,C3,3\n")
    got = sorted(tuple(r) for r in read_delimited(spark, str(path), "province string, city string, money double",
                                                  header=True).collect())
    assert got == [("P1", "C1", 10.5), ("P2", "C3", 3.0)]


def test_filters_and_stamps(spark):
    df = spark.createDataFrame([(0, 1, "x"), (0, 2, "  "), (1, 1, None), (1, 2, "y")],
                               "p int, o long, value string")
    assert df.filter(not_equal_keep_null("value", "x")).count() == 3
    stamped = stamp_records(df, "value", ["p", "o"]).collect()
    assert sorted(r.value for r in stamped) == ["x", "y"]
    assert len({r.record_id for r in stamped}) == 2


def test_window_udaf_integer_sum(spark):
    rows = [(s * 1000, "p1", 20) for s in (0, 2, 6, 10, 6, 6, 12, 6, 6, 15, 16)]
    df = spark.createDataFrame(rows, "ms long, product string, price int").selectExpr(
        "timestamp_millis(ms) ts", "product", "price")

    def int_sum(v: pd.Series) -> int:
        return int(v.sum())
    got = {r.window_start.second: r.price_sum for r in
           window_udaf(df, ["product"], "ts", "2 seconds", "price", int_sum, "price_sum", "long").collect()}
    assert got == {0: 20, 2: 20, 6: 100, 10: 20, 12: 20, 14: 20, 16: 20}
