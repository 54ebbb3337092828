"""Relational operators over DataFrames.

Join strategy: a dimension is broadcast only after its size has been checked against a row bound
(``max_broadcast_rows``); past the bound the join is left to the planner, which shuffles both sides on the
key and lets adaptive execution split skewed keys. Nothing here collects data to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows, and an estimated size under the byte cap, is shipped to every
# task instead of shuffling the fact.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


# ---------------------------------------------------------------- projections and filters

def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and drop columns in one projection."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if drop:
        out = out.drop(*drop)
    return out


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def parse_datetime_columns(df: DataFrame, suffix: str = "_datetime") -> DataFrame:
    """Every column whose name ends with ``suffix`` becomes a timestamp (already-typed columns pass)."""
    targets = {c: F.col(c).cast("timestamp") for c in df.columns if c.endswith(suffix)}
    return df.withColumns(targets) if targets else df


def fill_count_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """In every column whose name contains ``count`` (or the given ones), null becomes 0 and the type integer."""
    names = list(columns) if columns is not None else [c for c in df.columns if "count" in c]
    if not names:
        return df
    return df.withColumns({c: F.coalesce(F.round(F.col(c).cast("double"), 0), F.lit(0.0)).cast("int") for c in names})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast chosen columns; integers go through ``double`` and round half away from zero, so ``"1.0"`` works."""
    exprs = {}
    for col, typ in types.items():
        c = F.col(col)
        if typ in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            exprs[col] = F.round(c.cast("double"), 0).cast(typ)
        else:
            exprs[col] = c.cast(typ)
    return df.withColumns(exprs)


def add_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add literal columns, each ``name -> (value, type)``."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in values.items()})


def filter_compare(df: DataFrame, equal: Mapping[str, object] | None = None, not_equal: Mapping[str, object] | None = None) -> DataFrame:
    """``=`` and ``!=`` conditions joined by AND; a null fails both."""
    cond = F.lit(True)
    for k, v in (equal or {}).items():
        cond = cond & (F.col(k) == F.lit(v))
    for k, v in (not_equal or {}).items():
        cond = cond & (F.col(k) != F.lit(v))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_in(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_nulls(df: DataFrame, cols: Sequence[str], keep: str = "none_null") -> DataFrame:
    """Keep rows where none of the columns is null (``none_null``) or all are (``all_null``)."""
    if keep == "none_null":
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
    elif keep == "all_null":
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNull()
    else:
        raise ValueError(f"keep must be none_null or all_null, not {keep!r}")
    return df.where(cond)


def filter_on_date(df: DataFrame, ts_cols: Sequence[str], day: str) -> DataFrame:
    """Rows whose timestamps all fall on one calendar day (written as a range, so it pushes down)."""
    lo = F.lit(day).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    cond = F.lit(True)
    for c in ts_cols:
        cond = cond & (F.col(c) >= lo) & (F.col(c) < hi)
    return df.where(cond)


def filter_date_between(df: DataFrame, ts: str, lo: str, hi: str) -> DataFrame:
    """Rows whose day lies in an inclusive range, the whole last day included."""
    start = F.lit(lo).cast("date").cast("timestamp")
    end = F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp")
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def clean_attribute_name(c: Column) -> Column:
    """Remove every ``attrs__`` from an attribute name and turn ``-`` into ``_``."""
    return F.replace(F.replace(c, F.lit("attrs__"), F.lit("")), F.lit("-"), F.lit("_"))


def clean_attribute_names(df: DataFrame) -> DataFrame:
    """Rename wide attribute columns as :func:`clean_attribute_name` does for a key column."""
    return df.toDF(*[re.sub("-", "_", c.replace("attrs__", "")) for c in df.columns])


# ---------------------------------------------------------------- joins

def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (an upper bound built from file sizes), or None if unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and is not estimated above ``max_bytes``.

    The row count reads at most ``max_rows + 1`` rows; the byte estimate costs no job.
    """
    size = estimated_bytes(df)
    if size is not None and size > max_bytes:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is within the bounds, otherwise ``df`` unchanged (a shuffle join)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact to a lookup table, broadcasting the lookup when its checked size allows."""
    return fact.join(sized_broadcast(dim, max_broadcast_rows), on, how)


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, tuple[str, Mapping[str, str]]],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join one dimension once per role; unmatched rows in any role are dropped.

    ``roles`` maps a role name to ``(fact_key, {dim_column: output_name})``. The dimension is checked once
    and, if small, broadcast once: every role joins the same frame under its own alias, so the planner
    reuses one broadcast for all roles and the fact is never shuffled.
    """
    side = sized_broadcast(dim, max_broadcast_rows)
    out = fact.alias("__fact")
    kept = [F.col(f"__fact.{c}") for c in fact.columns]
    for role, (fact_key, columns) in roles.items():
        alias = f"__{role}"
        out = out.join(side.alias(alias), F.col(f"__fact.{fact_key}") == F.col(f"{alias}.{dim_key}"), "inner")
        kept += [F.col(f"{alias}.{c}").alias(n) for c, n in columns.items()]
    return out.select(*kept)


def anti_join_not_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """``key NOT IN (select other_key from other)`` with SQL null semantics.

    One null in ``other`` empties the result, and a null ``key`` survives only if ``other`` is empty. The two
    facts about ``other`` are read with ``limit(1)`` probes; the anti join itself is an ordinary shuffle
    join on non-null keys, so neither side has to fit in memory.
    """
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("__k"))
    if keys.where(F.col("__k").isNull()).limit(1).count() > 0:
        return df.limit(0)
    if keys.limit(1).count() == 0:
        return df
    present = keys.where(F.col("__k").isNotNull()).distinct()
    return df.where(F.col(key).isNotNull()).join(present, df[key] == present["__k"], "left_anti")


def semi_join_catalog(df: DataFrame, catalog: DataFrame, key: str, catalog_key: str | None = None) -> DataFrame:
    """Keep rows whose key appears in the catalog (no catalog columns added, no duplication)."""
    catalog_key = catalog_key or key
    keys = catalog.select(F.col(catalog_key).alias(key))
    return df.join(sized_broadcast(keys), key, "left_semi")


# ---------------------------------------------------------------- set operations

def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION ALL of like-shaped frames, each tagged with its name in ``tag_col`` (first column)."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.select(F.lit(tag).alias(tag_col), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by column name."""
    return a.unionByName(b).distinct()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def overlay_increment(full: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Upsert on read: every increment row plus the snapshot rows whose key is not in the increment.

    Whole rows are replaced, nothing is deleted and repeated rows are kept. The increment's keys are
    de-duplicated before the anti join so a hot key does not multiply work, and the join is left to the
    planner: the increment grows with the data, so it is not forced into a broadcast.
    """
    keys = increment.select(key).where(F.col(key).isNotNull()).distinct()
    kept = full.join(keys, key, "left_anti")
    return increment.unionByName(kept.select(*increment.columns))


# ---------------------------------------------------------------- aggregates

def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_distinct(df: DataFrame, col: str, alias: str = "distinct_values") -> DataFrame:
    """Exact count of distinct non-null values, computed as a distributed two-level aggregate."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str | Column], alias: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def max_by_group(df: DataFrame, keys: Sequence[str | Column], col: str, alias: str | None = None) -> DataFrame:
    alias = alias or f"max_{col}"
    return (df.groupBy(*keys) if keys else df.groupBy()).agg(F.max(col).alias(alias))


def distinct_values(df: DataFrame, expr: Column, alias: str) -> DataFrame:
    return df.select(expr.alias(alias)).distinct()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (not a de-duplication by key)."""
    return df.dropDuplicates()


def last_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (partial aggregation before the shuffle)."""
    payload = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("__last")
    )
    return agg.select(key, "__last.*")


# ---------------------------------------------------------------- ordering

def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, enabled: bool = True) -> DataFrame:
    """Any ``n`` rows when enabled (a development cap), else every row."""
    return df.limit(n) if enabled else df


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-task top-k followed by a merge of k rows each."""
    return df.orderBy(*order).limit(k)


def filter_computed(df: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """``df.where(condition)`` that keeps the optimizer from re-computing costly columns inside the filter.

    Predicate pushdown moves a filter below the projection that defines its columns by copying their
    expressions into the filter, so a column such as a contract check is evaluated twice. Routing the rows
    through an outer generator pins the filter above the projection: each row becomes a one-element array
    (or an empty one when it fails), and the filter tests a generated flag that cannot be pushed down.
    """
    cols = list(columns) if columns is not None else df.columns
    row = F.struct(F.lit(True).alias("__keep"), *[F.col(c) for c in cols])
    gen = F.when(F.coalesce(condition, F.lit(False)), F.array(row))
    return df.select(F.inline_outer(gen)).where(F.col("__keep")).drop("__keep")
