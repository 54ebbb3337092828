"""Column functions and DataFrame operators on small hand-built rows, odd cases included."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import relational as R
from quarry.operators.stats import exact_median


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_flag_and_payment_labels(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,)], "f string")
    assert [r[0] for r in df.select(C.flag_to_boolean("f")).collect()] == [True, False, None, None]
    codes = spark.createDataFrame([(0,), (1,), (6,), (7,), (None,)], "c int")
    assert [r[0] for r in codes.select(C.payment_description("c")).collect()] == [
        None, "Credit Card", "Voided trip", None, None]


def test_round_to_int_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(C.round_to_int("x")).collect()] == [1, 3, -3, None]


def test_surrogate_key_matches_md5_text(spark):
    import hashlib

    ts = dt.datetime(2019, 1, 1, 0, 5, 7)
    df = spark.createDataFrame([(2, ts), (None, ts)], "v bigint, t timestamp")
    got = [r[0] for r in df.select(C.surrogate_key(F.col("v"), C.utc_text("t"))).collect()]
    assert got[0] == hashlib.md5(b"2-2019-01-01 00:05:07+00").hexdigest()
    assert got[1] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2019-01-01 00:05:07+00").hexdigest()


def test_http_timestamps(spark):
    assert one(spark, C.parse_http_timestamp("x"), "Tue, 02 May 2023 21:19:35 GMT") == dt.datetime(2023, 5, 2, 21, 19, 35)
    assert one(spark, C.parse_http_timestamp("x"), "Tue, 02 May 2023 21:19:35 EEST") == dt.datetime(2023, 5, 2, 18, 19, 35)
    assert one(spark, C.parse_http_timestamp("x"), "Tue, 02 May 2023 21:19:35 +0300") == dt.datetime(2023, 5, 2, 18, 19, 35)
    assert one(spark, C.parse_http_timestamp("x"), "yesterday") is None


def test_week_month_and_duration(spark):
    sunday = dt.datetime(2019, 1, 6, 23, 59, 59)
    assert one(spark, C.truncate_week("x"), sunday, "x timestamp") == dt.date(2018, 12, 31)
    assert one(spark, C.truncate_month("x"), sunday, "x timestamp") == dt.date(2019, 1, 1)
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 2), dt.datetime(2019, 1, 1, 1))], "a timestamp, b timestamp")
    assert df.select(C.duration_hours("a", "b")).first()[0] == -1.0


def test_location_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 100, 101, 200, 201, None)], "x int")
    assert [r[0] for r in df.select(C.location_bucket("x")).collect()] == [
        "Tokyo", "Moscow", "Moscow", "London", "London", "Tokyo", None]


def test_classify_by_prefix_is_case_sensitive(spark):
    rules = (("real-estate-to-rent", "rent"), ("real-estate-for-sale", "sale"))
    df = spark.createDataFrame([("real-estate-to-rent/x",), ("Real-estate-to-rent/x",), ("real-estate-for-sale",), (None,)], "u string")
    assert [r[0] for r in df.select(C.classify_by_prefix("u", rules, "other")).collect()] == ["rent", "other", "sale", "other"]


def test_first_or_null_and_entries_to_map(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<bigint>")
    assert [r[0] for r in df.select(C.first_or_null("a")).collect()] == [1, None, None]
    e = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],)], "e array<struct<key:string,value:string>>")
    assert e.select(C.entries_to_map("e")).first()[0] == {"a": "3", "b": "2"}


def test_overlay_increment(spark):
    full = spark.createDataFrame([(1, "old"), (2, "keep"), (2, "keep")], "k bigint, v string")
    inc = spark.createDataFrame([(1, "new"), (3, "added")], "k bigint, v string")
    got = sorted(tuple(r) for r in R.overlay_increment(full, inc, "k").collect())
    assert got == [(1, "new"), (2, "keep"), (2, "keep"), (3, "added")]
    empty = inc.limit(0)
    assert sorted(tuple(r) for r in R.overlay_increment(full, empty, "k").collect()) == sorted(tuple(r) for r in full.collect())
    # Applying the same increment twice changes nothing.
    once = R.overlay_increment(full, inc, "k")
    assert sorted(map(tuple, R.overlay_increment(once, inc, "k").collect())) == sorted(map(tuple, once.collect()))


def test_anti_join_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    other = spark.createDataFrame([(1,)], "k bigint")
    assert sorted(r[0] for r in R.anti_join_not_in(left, other, "k").collect()) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    assert R.anti_join_not_in(left, with_null, "k").count() == 0
    assert R.anti_join_not_in(left, other.limit(0), "k").count() == 3


def test_filter_on_date_keeps_last_microsecond(spark):
    rows = [(dt.datetime(2019, 1, 15, 23, 59, 59, 999999),), (dt.datetime(2019, 1, 16),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert R.filter_on_date(df, ["t"], "2019-01-15").count() == 1
    assert R.filter_date_between(df, "t", "2019-01-01", "2019-01-15").count() == 1


def test_filter_computed_matches_where(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    a = sorted(r["id"] for r in R.filter_computed(df, F.col("v") == 3).collect())
    b = sorted(r["id"] for r in df.where(F.col("v") == 3).collect())
    assert a == b


def test_last_per_key(spark):
    df = spark.createDataFrame([(1, 2, 0, "a"), (1, 10, 0, "b"), (1, 10, 3, "c"), (2, 1, 0, "d")],
                               "k bigint, page int, pos int, v string")
    got = sorted((r["k"], r["v"]) for r in R.last_per_key(df, "k", ["page", "pos"]).collect())
    assert got == [(1, "c"), (2, "d")]


def test_exact_median_against_numpy(spark):
    random.seed(7)
    for n in (1, 2, 7, 1000, 1001):
        xs = [random.uniform(-5, 5) for _ in range(n)] + [None]
        df = spark.createDataFrame([(x,) for x in xs], "x double")
        assert abs(exact_median(df, "x", max_distinct=50) - float(np.median([x for x in xs if x is not None]))) < 1e-12
    assert exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_sized_broadcast_checks_rows(spark):
    small = spark.range(10)
    assert R.fits_broadcast(small, 10) and not R.fits_broadcast(small, 9)


def test_broadcast_guard_also_bounds_bytes(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.range(1000).selectExpr("id", "repeat('x', 1000) AS pad").write.parquet(path)
    wide = spark.read.parquet(path)
    assert R.estimated_bytes(wide) > 10_000
    assert not R.fits_broadcast(wide, max_rows=10_000, max_bytes=10_000)
    assert R.fits_broadcast(wide, max_rows=10_000, max_bytes=10**9)
