"""Edge values that must survive parsing, writing and aggregation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import parse_http_timestamp, strict_json
from quarry.operators.contracts import Field, ListOf, Record, validate
from quarry.operators.stats import exact_median
from quarry.sources.files import scan_csv_typed
from quarry.sources.sinks import sink_csv_gzip


def test_median_of_many_equal_values(spark):
    same = spark.range(300_000).select(F.lit(5.0).alias("x"))
    assert exact_median(same, "x") == 5.0
    halves = spark.range(300_000).select((F.col("id") % 2).alias("x"))
    assert exact_median(halves, "x", max_distinct=10) == 0.5
    spread = spark.range(50_001).select(F.col("id").alias("x")).union(same)
    assert exact_median(spread, "x", max_distinct=100) == 5.0


def test_eest_is_three_hours_ahead_all_year(spark):
    rows = spark.createDataFrame([("Mon, 16 Jan 2023 12:00:00 EEST",), ("Sun, 16 Jul 2023 12:00:00 EEST",)], "t string")
    hours = rows.select(F.hour(parse_http_timestamp("t"))).collect()
    assert [r[0] for r in hours] == [9, 9]


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":1} \n', True), ("[1,2]", True), ("1", True), ('{"a":1} xyz', False), ("1,2", False),
    ('{"a":1}] x', False), ("", False), ("{", False)])
def test_json_is_one_whole_value(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(strict_json("t").isNotNull()).first()[0] is whole


def test_prices_are_numbers(spark):
    texts = ['{"p": 1.5}', '{"p": "1.5"}', '{"p": "NaN"}', '{"p": "1.5d"}', '{"p": true}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", F.try_parse_json("t").alias("v"))
    got = validate(rows, "v", Record("ad", (Field("p", "double"),))).orderBy("i").select(F.size("problems") == 0).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]


def test_csv_reads_back_unchanged(spark, tmp_path):
    rows = [(1, "B001 "), (2, ""), (3, None), (4, ' "x", y'), (5, "plain")]
    sink_csv_gzip(spark.createDataFrame(rows, "i int, t string"), str(tmp_path / "out"))
    assert sorted(map(tuple, scan_csv_typed(spark, str(tmp_path / "out"), "i int, t string").collect())) == rows


def test_integer_fields_reject_fractions(spark):
    cases = {"1": True, "2.0": True, '"830"': True, "9007199254740993": True, "1.5": False, '"830.5"': False, "true": False}
    rows = spark.createDataFrame([(i, f'{{"top": {v}, "list": [{v}]}}') for i, v in enumerate(cases)], "i int, j string").select(
        "i", F.parse_json("j").alias("v"))
    contract = Record("record", (Field("top", "long"), Field("list", ListOf("long"))))
    checked = validate(rows, "v", contract).orderBy("i").select("problems").collect()
    both = ["bad value for top", "bad value for list"]
    assert [r["problems"] for r in checked] == [[] if good else both for good in cases.values()]
