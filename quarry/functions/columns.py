"""Column expressions shared by the trip, listing and stream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "PAYMENT_TYPES",
    "SURROGATE_NULL",
    "as_column",
    "classify_by_prefix",
    "duration_hours",
    "entries_to_map",
    "extract_month",
    "first_or_null",
    "flag_to_boolean",
    "location_bucket",
    "lower_text",
    "parse_date_text",
    "parse_http_timestamp",
    "payment_description",
    "replace_text",
    "round_to_int",
    "surrogate_key",
    "to_day",
    "truncate_month",
    "truncate_week",
]

# Payment type codes of the trip records and their labels.
PAYMENT_TYPES = {
    1: "Credit Card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Text that stands for a null part of a surrogate key, so null and empty values hash differently.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    return F.lower(as_column(c))


def replace_text(c: str | Column, old: str, new: str) -> Column:
    """Literal, case-sensitive substring replacement of every occurrence."""
    return F.replace(as_column(c), F.lit(old), F.lit(new))


def flag_to_boolean(c: str | Column) -> Column:
    """Store-and-forward flag: exactly ``Y`` is true, exactly ``N`` is false, anything else is null."""
    c = as_column(c)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def round_to_int(c: str | Column) -> Column:
    """A float code or count as int: integral floats exactly, others rounded half away from zero."""
    return F.round(as_column(c).cast("double"), 0).cast("int")


def payment_description(c: str | Column) -> Column:
    """Label of a payment type code; any other code, or null, gives null."""
    c = as_column(c)
    expr = None
    for code, label in PAYMENT_TYPES.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``, a null part written as a sentinel."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss+00`` (the session time zone is UTC)."""
    return F.concat(F.date_format(as_column(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def classify_by_prefix(c: str | Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First rule whose case-sensitive prefix matches gives the class; anything else, null included, ``default``."""
    c = as_column(c)
    expr = None
    for prefix, label in rules:
        cond = F.coalesce(c.startswith(prefix), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def to_day(ts: str | Column) -> Column:
    return F.to_date(as_column(ts))


def truncate_month(ts: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(as_column(ts)), "month")


def truncate_week(ts: str | Column) -> Column:
    """The Monday on or before the day, as a date."""
    return F.trunc(F.to_date(as_column(ts)), "week")


def extract_month(ts: str | Column) -> Column:
    return F.month(as_column(ts))


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Difference of whole epoch seconds divided by 3600; negative when the end precedes the start."""
    return (F.unix_timestamp(as_column(end)) - F.unix_timestamp(as_column(start))) / F.lit(3600.0)


def parse_http_timestamp(c: str | Column) -> Column:
    """Parse ``Tue, 02 May 2023 21:19:35 GMT`` to an instant.

    The weekday is ignored. Zone names (``GMT``) and numeric offsets (``+0300``) are both understood; ``EEST``
    is UTC+3 on any date. Text that matches neither gives null.
    """
    c = as_column(c)
    body = F.trim(F.regexp_replace(c, r"^\s*[A-Za-z]{3},\s*", ""))
    body = F.regexp_replace(body, r"\bEEST$", "+0300")
    return F.coalesce(
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")),
    )


def parse_date_text(c: str | Column) -> Column:
    """Parse a user's ``joined`` text: an ISO date-time with offset, or ``dd.MM.yyyy`` as midnight UTC."""
    c = as_column(c)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("dd.MM.yyyy")),
    )


def first_or_null(arr: str | Column) -> Column:
    """First element of an array, or null for an empty or null array."""
    return F.get(as_column(arr), 0)


def entries_to_map(entries: str | Column, key: str = "key", value: str = "value") -> Column:
    """``[{key, value}]`` to a map in which the last occurrence of a repeated key wins."""
    arr = as_column(entries)
    # Keep an entry only when no later entry has the same key, then build the map.
    indexed = F.transform(arr, lambda e, i: F.struct(e[key].alias("k"), e[value].alias("v"), i.alias("i")))
    last = F.filter(
        indexed,
        lambda x: ~F.exists(indexed, lambda y: (y["k"] == x["k"]) & (y["i"] > x["i"])),
    )
    return F.map_from_entries(F.transform(last, lambda x: F.struct(x["k"], x["v"])))


def location_bucket(c: str | Column) -> Column:
    """Bucket a location id: (0, 100] ``Moscow``, (100, 200] ``London``, any other value ``Tokyo``, null null."""
    c = as_column(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((c > 0) & (c <= 100), F.lit("Moscow"))
        .when((c > 100) & (c <= 200), F.lit("London"))
        .otherwise(F.lit("Tokyo"))
    )


def strict_json(text: str | Column) -> Column:
    """The JSON value that ``text`` consists of; null if it is broken or anything but white space follows the value.

    ``try_parse_json`` stops after the first value. As one element of an array with a marker behind it, the text
    only parses to two elements when it is a single whole value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), as_column(text), F.lit(',"end of value"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(elements) == 2, F.get(elements, F.lit(0)))
