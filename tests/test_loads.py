"""Trip loads: month-scoped replacement, CSV back-fill round trip, append semantics."""

from pyspark.sql import functions as F

from quarry.plans import loads
from quarry.sources.files import read_table


def test_relanding_a_month_replaces_only_that_month(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    green = read_table(spark, data, "green_trips")
    root = str(tmp_path / "lake")
    landed = loads.land_monthly_trips({"green": green}, root)
    before = {(r["year"], r["month"]): r["rows"] for r in loads.landed_month_counts(spark, landed).collect()}
    march = green.where((F.year("lpep_pickup_datetime") == 2019) & (F.month("lpep_pickup_datetime") == 3))
    loads.land_monthly_trips({"green": march.limit(1)}, root)
    after = {(r["year"], r["month"]): r["rows"] for r in loads.landed_month_counts(spark, landed).collect()}
    assert after[(2019, 3)] == 1
    assert {k: v for k, v in after.items() if k != (2019, 3)} == {k: v for k, v in before.items() if k != (2019, 3)}
    flags = spark.read.parquet(landed["green"]).schema["store_and_fwd_flag"].dataType.simpleString()
    assert flags == "boolean"


def test_backfill_csv_round_trip(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    yellow = read_table(spark, data, "yellow_trips")
    root = str(tmp_path / "csv")
    stats = loads.backfill_trips_csv({"yellow": yellow}, {"yellow": (2019, 2020)}, root)
    total = sum(r["rows"] for r in stats.collect())
    back = spark.read.option("header", "true").option("inferSchema", "true").csv(f"{root}/yellow")
    assert back.count() == total
    assert back.schema["passenger_count"].dataType.simpleString() == "int"
    assert back.where(F.col("passenger_count").isNull()).count() == 0
    assert sum(r["filled_nulls"] for r in stats.collect()) == loads.period_filter(yellow, (2019, 2020)).where(
        F.col("passenger_count").isNull()).count()
    # Microseconds survive the text round trip.
    src = loads.period_filter(yellow, (2019, 2020)).agg(F.max("tpep_pickup_datetime")).first()[0]
    assert back.agg(F.max(F.col("tpep_pickup_datetime").cast("timestamp"))).first()[0] == src


def test_warehouse_append_doubles_on_second_load(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    yellow = read_table(spark, data, "yellow_trips")
    spark.sql("DROP TABLE IF EXISTS yellow_append_test")
    path = str(tmp_path / "wh")
    n1 = loads.load_months_to_warehouse(yellow, "yellow_append_test", (2019,), (2, 3), path)
    n2 = loads.load_months_to_warehouse(yellow, "yellow_append_test", (2019,), (2, 3), path)
    assert n1 == n2 > 0
    assert spark.table("yellow_append_test").count() == 2 * n1


def test_normalise_trip_file_for_database_load(spark):
    raw = spark.createDataFrame(
        [(1, "2019-01-01 00:00:00", "Y"), (2, "2019-01-01 01:00:00", "y"), (3, None, None), (4, "2019-01-02 00:00:00", "N")],
        "VendorID bigint, tpep_pickup_datetime string, Store_And_Fwd_Flag string",
    )
    out = loads.normalise_trip_file(raw)
    assert out.columns == ["vendorid", "tpep_pickup_datetime", "store_and_fwd_flag"]
    assert out.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp"
    assert [r["store_and_fwd_flag"] for r in out.orderBy("vendorid").collect()] == [True, None, None, False]
