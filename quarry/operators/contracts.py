"""Record contracts checked with Spark's variant type, entirely in JVM expressions.

A contract is a list of named, typed fields; nested records and lists of records are contracts too.
Given a JSON value parsed into a ``variant`` column, :func:`problems` returns the reasons a record breaks
its contract (an empty array when it keeps it) and :func:`convert` returns the typed Spark value.

Rules, as for a strict record loader:

* a required field must be present and non-null; an optional one may be absent or null;
* no key outside the contract may appear, at any depth;
* integers and floats accept JSON numbers and numeric text (``"830"`` loads as 830); booleans are
  never numbers, and a number with a fraction is no integer;
* text must be JSON text, booleans JSON booleans, a map any JSON object, a list a JSON array whose
  elements all keep the element contract.

The type of a JSON value is read with ``schema_of_variant``, so ``"1"`` and ``1`` stay distinct, which a
parse into string columns would lose.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str  # "long", "double", "string", "boolean" or "map" (a JSON object of any values)


@dataclass(frozen=True)
class ListOf:
    element: "FieldType"


@dataclass(frozen=True)
class Record:
    name: str
    fields: tuple["Field", ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass(frozen=True)
class Field:
    name: str
    type: "FieldType"
    optional: bool = False


FieldType = Union[Scalar, ListOf, Record]

_SPARK_SCALARS = {"long": "bigint", "double": "double", "string": "string", "boolean": "boolean",
                  "map": "map<string,string>"}


def spark_type(t: FieldType) -> str:
    """Spark DDL type of a contract type."""
    if isinstance(t, Record):
        return "struct<" + ",".join(f"{f.name}:{spark_type(f.type)}" for f in t.fields) + ">"
    if isinstance(t, ListOf):
        return f"array<{spark_type(t.element)}>"
    return _SPARK_SCALARS[t]


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _is_number(v: Column, kind: Column) -> Column:
    """A JSON number, or text that is one; casts alone also take ``NaN`` and ``1.5d``."""
    text = F.try_variant_get(v, "$", "string")
    return (kind != "BOOLEAN") & ((kind != "STRING") | text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"))


def _is_whole(v: Column, kind: Column, value: Column) -> Column:
    """Whether the integer ``value`` read from ``v`` is all of it: 2.0 is a whole number, 1.5 isn't."""
    return value.isNotNull() & ((kind == "BIGINT") | (F.try_variant_get(v, "$", "double") == value))


def type_ok(v: Column, t: FieldType) -> Column:
    """True when the non-null JSON value ``v`` keeps type ``t``."""
    if isinstance(t, Record):
        return record_ok(v, t)
    if isinstance(t, ListOf):
        arr = F.try_variant_get(v, "$", "array<variant>")
        if isinstance(t.element, Record):
            rec = t.element
            maps = F.transform(arr, lambda e: as_object(e))
            return F.coalesce(F.forall(maps, lambda m: m.isNotNull() & _map_ok(m, rec)), F.lit(False))
        return F.coalesce(F.forall(arr, lambda e: ~_is_null(e) & type_ok(e, t.element)), F.lit(False))
    if t == "string":
        return _kind(v) == "STRING"
    if t == "boolean":
        return _kind(v) == "BOOLEAN"
    if t == "long":
        return _is_number(v, _kind(v)) & _is_whole(v, _kind(v), F.try_variant_get(v, "$", "bigint"))
    if t == "double":
        return _is_number(v, _kind(v)) & F.try_variant_get(v, "$", "double").isNotNull()
    if t == "map":
        return as_object(v).isNotNull()
    raise ValueError(f"unknown contract type {t!r}")


def _unknown_keys(m: Column, rec: Record) -> Column:
    return F.array_except(F.map_keys(m), F.array(*[F.lit(n) for n in rec.names]))


def _map_ok(m: Column, rec: Record) -> Column:
    """``rec`` holds for the object ``m`` (a map column or lambda variable, so reading it is cheap)."""
    ok = F.size(_unknown_keys(m, rec)) == 0
    for f in rec.fields:
        x = m[f.name]
        ok = ok & F.when(_is_null(x), F.lit(f.optional)).otherwise(type_ok(x, f.type))
    return ok


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable (no re-evaluation per use)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def record_ok(v: Column, rec: Record) -> Column:
    """True when ``v`` is a JSON object that keeps the record contract (nested records included)."""
    return F.coalesce(_bind(as_object(v), lambda m: m.isNotNull() & _map_ok(m, rec)), F.lit(False))


def problems(m: Column, rec: Record) -> Column:
    """Reasons the object ``m`` (``map<string, variant>``) breaks ``rec``; an empty array when it keeps it."""
    reasons = [
        F.when(m.isNull(), F.lit("not a JSON object")),
        F.when(F.size(_unknown_keys(m, rec)) > 0,
               F.concat(F.lit("unknown keys: "), F.array_join(_unknown_keys(m, rec), ", "))),
    ]
    for f in rec.fields:
        x = m[f.name]
        present = F.map_contains_key(m, f.name)
        if not f.optional:
            reasons.append(F.when(~present, F.lit(f"missing field {f.name}")))
            reasons.append(F.when(present & F.is_variant_null(x), F.lit(f"null field {f.name}")))
        reasons.append(F.when(~_is_null(x) & ~type_ok(x, f.type), F.lit(f"bad value for {f.name}")))
    return F.array_compact(F.array(*reasons))


def _text_value(x: Column) -> Column:
    """A JSON value as text: strings unquoted, everything else as its JSON text, null as null."""
    return (
        F.when(_is_null(x), F.lit(None).cast("string"))
        .when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def _map_convert(m: Column, rec: Record) -> Column:
    return F.struct(*[convert(m[f.name], f.type).alias(f.name) for f in rec.fields])


def convert(v: Column, t: FieldType) -> Column:
    """The typed Spark value of a JSON value that keeps ``t``; absent or null gives null."""
    if isinstance(t, Record):
        return F.when(_is_null(v), F.lit(None)).otherwise(_bind(as_object(v), lambda m: _map_convert(m, t)))
    if isinstance(t, ListOf):
        arr = F.try_variant_get(v, "$", "array<variant>")
        if isinstance(t.element, Record):
            rec = t.element
            return F.transform(arr, lambda e: _bind(as_object(e), lambda m: _map_convert(m, rec)))
        return F.transform(arr, lambda e: convert(e, t.element))
    if t == "map":
        return F.transform_values(as_object(v), lambda k, x: _text_value(x))
    return F.when(_is_null(v), F.lit(None).cast(_SPARK_SCALARS[t])).otherwise(
        F.try_variant_get(v, "$", _SPARK_SCALARS[t])
    )


def convert_fields(m: Column, rec: Record) -> list[Column]:
    """One typed column per field of ``rec``, read from the object ``m``."""
    return [convert(m[f.name], f.type).alias(f.name) for f in rec.fields]


def validate(df, column: str, rec: Record, problems_col: str = "problems", record_col: str = "record"):
    """Check and type the JSON object in variant column ``column`` against ``rec``, one pass per field.

    Adds ``problems`` (reasons, empty when the record keeps the contract) and ``record`` (the typed struct).
    Each top-level field is looked up once and its JSON kind read once, in their own projections, so the
    checks and the conversion reuse them instead of re-reading the variant.
    """
    obj = "__obj"
    staged = df.withColumn(obj, as_object(F.col(column)))
    fields = list(rec.fields)
    raw = {f.name: f"__raw_{i}" for i, f in enumerate(fields)}
    staged = staged.select("*", *[F.col(obj)[f.name].alias(raw[f.name]) for f in fields])
    kind = {f.name: f"__kind_{i}" for i, f in enumerate(fields)}
    val = {f.name: f"__val_{i}" for i, f in enumerate(fields)}
    staged = staged.select(
        "*",
        *[_kind(F.col(raw[f.name])).alias(kind[f.name]) for f in fields],
        *[convert(F.col(raw[f.name]), f.type).alias(val[f.name]) for f in fields],
    )
    reasons = [
        F.when(F.col(obj).isNull(), F.lit("not a JSON object")),
        F.when(F.size(_unknown_keys(F.col(obj), rec)) > 0,
               F.concat(F.lit("unknown keys: "), F.array_join(_unknown_keys(F.col(obj), rec), ", "))),
    ]
    for f in fields:
        k, v, x = F.col(kind[f.name]), F.col(val[f.name]), F.col(raw[f.name])
        if not f.optional:
            reasons.append(F.when(k.isNull() & F.col(obj).isNotNull(), F.lit(f"missing field {f.name}")))
            reasons.append(F.when(k == "VOID", F.lit(f"null field {f.name}")))
        reasons.append(F.when(k.isNotNull() & (k != "VOID") & ~_typed_ok(k, v, x, f.type),
                              F.lit(f"bad value for {f.name}")))
    keep = [c for c in df.columns]
    return staged.select(
        *keep,
        F.array_compact(F.array(*reasons)).alias(problems_col),
        F.struct(*[F.col(val[f.name]).alias(f.name) for f in fields]).alias(record_col),
    )


def _typed_ok(k: Column, v: Column, x: Column, t: FieldType) -> Column:
    """Type check of a non-null field from its kind ``k``, converted value ``v`` and raw variant ``x``."""
    if t == "string":
        return k == "STRING"
    if t == "boolean":
        return k == "BOOLEAN"
    if t == "long":
        return _is_number(x, k) & _is_whole(x, k, v)
    if t == "double":
        return _is_number(x, k) & v.isNotNull()
    if t == "map":
        return k.startswith("OBJECT")
    return F.coalesce(type_ok(x, t), F.lit(False))
