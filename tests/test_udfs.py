"""User functions: an Arrow UDF agrees with the built-in bucket; a SQL macro agrees with the column function."""

from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions import udfs as U


def test_python_bucket_udf_matches_builtin(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 100, 101, 200, 201, None)], "x int")
    fn = U.python_udf(U.bucket_by_bounds([(0, 100, "Moscow"), (100, 200, "London")], "Tokyo"), "string")
    rows = df.select(fn("x").alias("u"), C.location_bucket("x").alias("b")).collect()
    assert all(r["u"] == r["b"] for r in rows)


def test_sql_macro_matches_column_function(spark):
    U.register_payment_description(spark)
    df = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 4, 5, 6, 7, None)], "c int")
    rows = df.select(F.expr("payment_type_description(c)").alias("m"), C.payment_description("c").alias("f")).collect()
    assert all(r["m"] == r["f"] for r in rows)
