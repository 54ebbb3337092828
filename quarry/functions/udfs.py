"""User-defined functions: the slow path, kept for logic users bring as Python.

Built-in expressions (``quarry.functions.columns``) are preferred everywhere in the jobs. When a user's
own Python function must run, it is wrapped as an Arrow-optimised UDF so rows cross to Python in
columnar batches rather than one at a time. Parameterised SQL expressions are registered as temporary SQL
functions, which Spark inlines into the plan like any built-in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def python_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a Python function of plain values as an Arrow-optimised UDF; null in gives null out."""

    def safe(*args):
        return None if any(a is None for a in args) else fn(*args)

    return F.udf(safe, return_type, useArrow=True)


def bucket_by_bounds(bounds: Sequence[tuple[float, float, str]], default: str) -> Callable:
    """A plain function that labels a number by the first half-open range ``(lo, hi]`` containing it."""

    def label(x):
        for lo, hi, name in bounds:
            if lo < x <= hi:
                return name
        return default

    return label


def sql_macro(spark: SparkSession, name: str, params: Sequence[tuple[str, str]], return_type: str, body: str) -> None:
    """Register ``name(params)`` as a temporary SQL function whose body is a SQL expression."""
    args = ", ".join(f"{p} {t}" for p, t in params)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {return_type} RETURN {body}")


def register_payment_description(spark: SparkSession, name: str = "payment_type_description") -> None:
    """The payment label as a SQL function, so SQL models can share it."""
    from quarry.functions.columns import PAYMENT_TYPES

    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items())
    sql_macro(spark, name, [("payment_type", "INT")], "STRING", f"CASE payment_type {cases} END")
