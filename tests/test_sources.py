"""Scans and sinks: every write is read back whole, in a fresh folder per test."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.operators import relational as R
from quarry.sources import files as S
from quarry.sources import sinks as K

ROWS = [(1, "a", dt.datetime(2019, 1, 1, 0, 0, 0, 123456), None), (2, None, dt.datetime(2019, 2, 1), 2.5)]
SCHEMA = "id bigint, name string, ts timestamp, x double"


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_parquet_codecs_round_trip(spark, tmp_path):
    for codec, suffix in (("gzip", ".gz.parquet"), ("snappy", ".snappy.parquet")):
        path = str(tmp_path / codec)
        K.sink_parquet(frame(spark), path, codec)
        assert same(S.scan_parquet(spark, path), frame(spark))
        assert any(p.name.endswith(suffix) for p in (tmp_path / codec).iterdir())


def test_csv_typed_round_trip_keeps_microseconds(spark, tmp_path):
    path = str(tmp_path / "csv")
    K.sink_csv_gzip(frame(spark), path)
    assert same(S.scan_csv_typed(spark, path, SCHEMA), frame(spark))
    inferred = S.scan_csv_inferred(spark, path)
    assert inferred.schema["id"].dataType.simpleString() == "int"
    assert S.scan_csv_strings(spark, path).schema["id"].dataType.simpleString() == "string"


def test_external_tables_and_seed(spark, tmp_path):
    path = str(tmp_path / "csv")
    K.sink_csv_gzip(frame(spark), path)
    t = S.external_table(spark, "ext_csv_test", f"{path}/*.csv.gz", "csv")
    assert t.count() == 2
    seed = S.seed_table(spark, f"{path}/*.csv.gz", {"id": "int"})
    assert seed.schema["id"].dataType.simpleString() == "int"
    pq = str(tmp_path / "pq")
    frame(spark).withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(pq)
    assert S.external_partitioned_table(spark, "ext_pq_test", pq).count() == 2


def test_folder_of_differing_files_stacks_by_name(spark, tmp_path):
    folder = tmp_path / "f"
    frame(spark).select("id", "name").write.parquet(str(folder / "a"))
    frame(spark).select("id", "x").write.parquet(str(folder / "b"))
    stacked = S.scan_parquet_folder(spark, str(folder))
    assert set(stacked.columns) == {"id", "name", "x"} and stacked.count() == 4


def test_path_template_scan(spark, tmp_path):
    for m in (1, 2):
        K.sink_csv_gzip(frame(spark).where(F.month("ts") == m), str(tmp_path / f"green_2019-{m:02d}"))
    got = S.scan_csv_periods(spark, str(tmp_path / "{service}_{year}-{month:02d}"), ["green"], [2019], [1, 2], SCHEMA)
    assert got.count() == 2


def test_repartitioned_files_and_counted_writes(spark, tmp_path):
    path = str(tmp_path / "twelve")
    df = spark.range(1200)
    K.sink_repartitioned(df, path, 12)
    files = [p for p in (tmp_path / "twelve").iterdir() if p.name.endswith(".parquet")]
    assert len(files) == 12
    counts = [spark.read.parquet(str(p)).count() for p in files]
    assert max(counts) - min(counts) <= 1
    counted, rows = K.count_while_writing(df, "rows_test")
    counted.write.parquet(str(tmp_path / "counted"))
    assert rows() == 1200


def test_views_unions_and_semi_joins(spark):
    df = frame(spark)
    K.register_view(df, "frame_view")
    assert spark.sql("SELECT count(*) FROM frame_view").first()[0] == 2
    tagged = R.union_tagged({"A": df, "B": df}, "src")
    assert tagged.columns[0] == "src" and tagged.count() == 4
    assert R.union_distinct(df, df).count() == 2
    assert R.union_by_name([df.select("id"), df.select("name")]).count() == 4
    catalog = spark.createDataFrame([(1,), (1,)], "id bigint")
    assert [r["id"] for r in R.semi_join_catalog(df, catalog, "id").collect()] == [1]


def test_files_of_a_day_have_separate_key_ranges(spark, tmp_path):
    rows = spark.range(20_000).selectExpr(
        "timestamp_seconds(1577836800 + id % 86400 + if(id % 10 = 0, 86400, 0)) AS at",
        "if(id % 3 = 0, 'B00007', format_string('B%05d', id * 7919 % 500)) AS base")  # one base has a third of all rows
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        K.sink_day_partitioned(rows, "clustered_days", str(tmp_path / "days"), "at", "day", cluster_by=["base"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    ranges = []
    for file in (tmp_path / "days" / "day=2020-01-01").glob("*.parquet"):
        groups = pq.ParquetFile(file).metadata
        found = [groups.row_group(g).column(1).statistics for g in range(groups.num_row_groups)]
        ranges.append((min(f.min for f in found), max(f.max for f in found)))
    ranges.sort()
    assert len(ranges) > 4
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
    assert spark.table("clustered_days").count() == 20_000
