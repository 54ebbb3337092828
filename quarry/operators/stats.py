"""Exact order statistics without gathering a column into one task.

``percentile`` keeps every value of a group in one buffer; on a global aggregate that is the whole column
in one task. Here a quantile sketch brackets the wanted ranks until few distinct values are left inside. Those are
counted, not collected row by row, so any number of equal values is one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str, accuracy: int = 10_000, max_distinct: int = 100_000) -> float | None:
    """Median of the non-null values of ``col`` (mean of the two middle values for an even count).

    At most ``max_distinct`` counted values reach the driver; that bounds its memory, not the input.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    n = values.count()
    if n == 0:
        return None
    ranks = (n - 1) // 2, n // 2  # 0-based ranks of the middle values
    inside, below = values, 0  # values in the bracket, and how many are smaller than all of them
    while True:
        counted = inside.groupBy("x").count()
        if counted.limit(max_distinct + 1).count() <= max_distinct:
            break
        size = inside.count()
        shares = [max(0.0, (ranks[0] - below) / size - 2 / accuracy), min(1.0, (ranks[1] - below + 1) / size + 2 / accuracy)]
        low, high = inside.agg(F.percentile_approx("x", shares, accuracy).alias("q")).first()["q"]
        narrowed = inside.where(F.col("x").between(low, high))
        smaller = below + inside.where(F.col("x") < low).count()
        if smaller <= ranks[0] and ranks[1] < smaller + narrowed.count():
            inside, below = narrowed, smaller
        else:
            accuracy *= 10  # the sketch missed a middle value: sharpen it
    middle, seen = [], below
    for row in sorted(counted.collect()):
        middle += [row["x"]] * sum(seen <= r < seen + row["count"] for r in ranks)
        seen += row["count"]
    return sum(middle) / 2.0
