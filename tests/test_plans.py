"""Physical plans: partition pruning, broadcast of the zone lookup, pushed filters, no Python UDFs."""

import os

from pyspark.sql import functions as F

from quarry.plans import trips as T
from quarry.runs import trips as RT
from quarry.sources.files import read_table
from quarry.sources.sinks import sink_day_partitioned


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reads_only_its_partitions(spark, data_root, tmp_path):
    fhv = read_table(spark, f"{data_root}/sf0.001", "fhv_trips")
    sink_day_partitioned(fhv, "fhv_days_test", str(tmp_path / "t"), "pickup_datetime", "pickup_day",
                         cluster_by=["Affiliated_base_number"])
    month = spark.table("fhv_days_test").where(
        F.col("pickup_day").between(F.lit("2019-03-01").cast("date"), F.lit("2019-03-31").cast("date")))
    p = plan(T.distinct_base_count(month))
    assert "PartitionFilters: [isnotnull(pickup_day" in p
    days = {d for d in os.listdir(tmp_path / "t") if d.startswith("pickup_day=")}
    assert len(days) > 31


def test_fact_joins_broadcast_the_zone_lookup(spark, data_root):
    p = plan(RT._fact_trips_plan(spark, f"{data_root}/sf0.001"))
    assert p.count("BroadcastHashJoin") == 2  # pickup and drop-off ends, joined once after the union
    assert "SortMergeJoin" not in p


def test_report_pushes_filter_and_prunes_columns(spark, data_root):
    p = plan(RT.trips_started_on(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in p
    assert "ReadSchema: struct<pickup_datetime:timestamp>" in p


def test_no_python_udf_in_registered_plans(spark, data_root):
    d = f"{data_root}/sf0.001"
    for fn in (RT.stg_green_trips, RT.top_pickup_zones, RT.pickup_location_buckets):
        p = plan(fn(spark, d))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
