"""Trip staging, the zone dimension, the two fact tables and the trip reports.

Shape of the plans: every staging step is one projection over the raw scan (no shuffle); facts add two
joins to the zone dimension, which is broadcast after a size check; reports are partial aggregates, so
each task reduces its rows before anything is shuffled, and skewed keys (a zone or base holding a large
share of trips) collapse map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import (
    duration_hours,
    location_bucket,
    payment_description,
    round_to_int,
    surrogate_key,
    truncate_month,
    truncate_week,
    utc_text,
)
from quarry.operators.relational import (
    filter_date_between,
    filter_on_date,
    join_roles,
    sized_broadcast,
    top_k,
    union_tagged,
)

MONEY = "decimal(38,9)"

# Columns of the staged street-hail trip shape, in order.
STAGED_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "ratecode_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "trip_type", "trip_distance",
    "passenger_count", "payment_type", "payment_type_description", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "congestion_surcharge",
    "total_amount",
]

CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "total_amount"]


# ---------------------------------------------------------------- staging

def _stage_street_hail(raw: DataFrame, prefix: str, trip_type: Column, ehail_fee: Column) -> DataFrame:
    pickup = F.col(f"{prefix}_pickup_datetime")
    payment = round_to_int("payment_type")
    cols = {
        "trip_id": surrogate_key(F.col("vendorid"), utc_text(pickup)),
        "vendor_id": round_to_int("vendorid"),
        "ratecode_id": round_to_int("ratecodeid"),
        "pickup_location_id": round_to_int("pulocationid"),
        "dropoff_location_id": round_to_int("dolocationid"),
        "pickup_datetime": pickup.cast("timestamp"),
        "dropoff_datetime": F.col(f"{prefix}_dropoff_datetime").cast("timestamp"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "trip_type": trip_type,
        "trip_distance": F.col("trip_distance").cast(MONEY),
        "passenger_count": round_to_int("passenger_count"),
        "payment_type": payment,
        "payment_type_description": payment_description(payment),
        "ehail_fee": ehail_fee,
    }
    for c in CHARGES:
        cols[c] = F.col(c).cast(MONEY)
    return raw.select(*[cols[c].alias(c) for c in STAGED_TRIP_COLUMNS])


def stg_green_trips(raw: DataFrame) -> DataFrame:
    """Raw green trips typed into the staged shape, with the surrogate ``trip_id`` and payment label."""
    return _stage_street_hail(raw, "lpep", round_to_int("trip_type"), F.col("ehail_fee").cast(MONEY))


def stg_yellow_trips(raw: DataFrame) -> DataFrame:
    """Raw yellow trips in the staged shape; yellow trips are all street hails and carry no e-hail fee."""
    return _stage_street_hail(raw, "tpep", F.lit(1).cast("int"), F.lit(0).cast(MONEY))


def stg_fhv_trips(raw: DataFrame) -> DataFrame:
    """Raw for-hire trips renamed and typed; text keeps its case and white space."""
    return raw.select(
        F.col("dispatching_base_num").alias("dispatching_base_number"),
        round_to_int("PULocationID").alias("pickup_location_id"),
        round_to_int("DOLocationID").alias("dropoff_location_id"),
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


# ---------------------------------------------------------------- dimension and facts

def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with ``Boro`` renamed ``Green`` in the service zone; every zone kept."""
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough"),
        F.col("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones a fact may point at: borough present and not ``Unknown``."""
    return dim.where(F.col("borough").isNotNull() & (F.col("borough") != "Unknown"))


def _zone_roles() -> Mapping[str, tuple[str, Mapping[str, str]]]:
    return {
        "pickup": ("pickup_location_id", {"zone": "pickup_zone", "borough": "pickup_borough"}),
        "dropoff": ("dropoff_location_id", {"zone": "dropoff_zone", "borough": "dropoff_borough"}),
    }


FACT_TRIP_COLUMNS = ["service_type", *STAGED_TRIP_COLUMNS, "pickup_zone", "pickup_borough", "dropoff_zone",
                     "dropoff_borough"]


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one table with zone and borough of both ends, known zones only."""
    trips = union_tagged({"Green": green, "Yellow": yellow}, "service_type")
    zones = known_zones(dim).select("location_id", "zone", "borough")
    return join_roles(trips, zones, "location_id", _zone_roles()).select(*FACT_TRIP_COLUMNS)


FACT_FHV_COLUMNS = [
    "dispatching_base_number", "affiliated_base_number", "sr_flag", "pickup_datetime", "dropoff_datetime",
    "pickup_location_id", "pickup_zone", "pickup_borough", "dropoff_location_id", "dropoff_zone",
    "dropoff_borough",
]


def fact_fhv_trips(fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips with both ends present and in known zones, with their names."""
    both = fhv.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    zones = known_zones(dim).select("location_id", "zone", "borough")
    return join_roles(both, zones, "location_id", _zone_roles()).select(*FACT_FHV_COLUMNS)


# ---------------------------------------------------------------- street-hail reports

def same_day_trip_count(trips: DataFrame, day: str, pickup: str, dropoff: str) -> DataFrame:
    """Trips that both start and end on ``day``."""
    return filter_on_date(trips.select(pickup, dropoff), [pickup, dropoff], day).agg(
        F.count(F.lit(1)).alias("trips")
    )


def day_of_longest_distance(trips: DataFrame, pickup: str) -> DataFrame:
    """The pickup day of the longest trip by distance; the earliest such day on a tie."""
    rows = trips.where(F.col("trip_distance").isNotNull()).select(
        F.to_date(F.col(pickup)).alias("pickup_day"), F.col("trip_distance").alias("max_trip_distance")
    )
    return top_k(rows, [F.col("max_trip_distance").desc(), F.col("pickup_day").asc_nulls_last()], 1)


def trips_by_passenger_count(trips: DataFrame, pickup: str, day: str, counts: Sequence[int]) -> DataFrame:
    """Trips picked up on ``day`` per passenger count, for the listed counts that occur."""
    on_day = filter_on_date(trips.select(pickup, "passenger_count"), [pickup], day)
    wanted = on_day.where(F.col("passenger_count").isin([float(c) for c in counts]))
    return (
        wanted.groupBy(F.col("passenger_count").cast("bigint").alias("passenger_count"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("passenger_count")
    )


def largest_tip_from_zone(trips: DataFrame, zones: DataFrame, zone: str) -> DataFrame:
    """The best-tipped trip picked up in the named zone, with the drop-off zone's name."""
    z = sized_broadcast(zones.select(F.col("locationid").cast("bigint").alias("id"), "zone"))
    pick = z.where(F.col("zone") == zone).select(F.col("id").alias("pu_id"), F.col("zone").alias("pickup_zone"))
    drop = z.select(F.col("id").alias("do_id"), F.col("zone").alias("dropoff_zone"))
    joined = (
        trips.select("pulocationid", "dolocationid", "tip_amount")
        .where(F.col("tip_amount").isNotNull())
        .join(pick, F.col("pulocationid") == F.col("pu_id"))
        .join(drop, F.col("dolocationid") == F.col("do_id"))
    )
    return top_k(
        joined.select("pickup_zone", "dropoff_zone", "tip_amount"),
        [F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last()],
        1,
    )


REVENUE = ["fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge", "total_amount"]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Trips, revenue and averages per service, pickup month and pickup zone; refunds subtract."""
    keys = ["service_type", truncate_month("pickup_datetime").alias("month_start"), "pickup_location_id", "pickup_zone",
            "pickup_borough"]
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).cast(MONEY).alias(c) for c in REVENUE],
        F.avg("passenger_count").alias("avg_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance"))


# ---------------------------------------------------------------- for-hire reports

def months_loaded(fhv: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Distinct pickup months, as the first day of each, sorted: a load check."""
    return (
        fhv.where(F.col(ts).isNotNull())
        .select(truncate_month(ts).alias("month_start"))
        .distinct()
        .orderBy("month_start")
    )


def loaded_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per loaded table, every row counted."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def distinct_base_count(fhv: DataFrame, col: str = "Affiliated_base_number") -> DataFrame:
    """Distinct non-null affiliated bases, compared as exact text."""
    return (
        fhv.select(col).where(F.col(col).isNotNull()).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_bases"))
    )


def trips_missing_both_locations(fhv: DataFrame) -> DataFrame:
    return fhv.where(F.col("PULocationID").isNull() & F.col("DOLocationID").isNull()).agg(
        F.count(F.lit(1)).alias("trips")
    )


def fact_count_in_period(facts: Mapping[str, DataFrame], lo: str, hi: str, ts: str = "pickup_datetime") -> DataFrame:
    """Rows of each fact table with pickup date in ``[lo, hi]``."""
    out = None
    for name, df in facts.items():
        one = filter_date_between(df.select(ts), ts, lo, hi).agg(F.count(F.lit(1)).alias("trips")).select(
            F.lit(name).alias("fact"), "trips"
        )
        out = one if out is None else out.unionByName(one)
    return out


def service_type_share(fact: DataFrame, lo: str, hi: str) -> DataFrame:
    """Trips per service in ``[lo, hi]`` and their percentage of all trips in the range."""
    counts = (
        filter_date_between(fact.select("service_type", "pickup_datetime"), "pickup_datetime", lo, hi)
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # The grouped result has one row per service; the window over it is a handful of rows.
    total = F.sum("trips").over(_whole())
    return counts.select("service_type", "trips", (F.lit(100.0) * F.col("trips") / total).alias("share_percent"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def busiest_months(fact_fhv: DataFrame, lo: str, hi: str) -> DataFrame:
    """Fact trips per calendar month number, years pooled, most first."""
    return (
        filter_date_between(fact_fhv.select("pickup_datetime"), "pickup_datetime", lo, hi)
        .groupBy(F.month("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("month"))
    )


def trips_started_on(fhv: DataFrame, day: str, ts: str = "pickup_datetime") -> DataFrame:
    """Trips by pickup day alone, whatever the drop-off."""
    return filter_on_date(fhv.select(ts), [ts], day).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(fhv: DataFrame) -> DataFrame:
    """Largest duration in hours (whole epoch seconds); rows missing a time are ignored."""
    return fhv.select(duration_hours("pickup_datetime", "dropoff_datetime").alias("d")).agg(
        F.max("d").alias("longest_hours")
    )


def top_pickup_zones(fhv: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone names with most pickups; zones sharing a name pool their trips."""
    z = sized_broadcast(zones.select(F.col("locationid").cast("int").alias("__loc"), "zone"))
    counts = (
        fhv.select("PULocationID")
        .join(z, F.col("PULocationID") == F.col("__loc"))
        .where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return top_k(counts, [F.col("trips").desc(), F.col("zone").asc()], k)


def weekly_unshared_trips(fhv: DataFrame) -> DataFrame:
    """Trips per week (Monday start) whose shared-ride flag is exactly ``N``."""
    return (
        fhv.where(F.col("SR_Flag") == "N")
        .groupBy(truncate_week("pickup_datetime").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("week_start")
    )


def pickup_location_buckets(fhv: DataFrame) -> DataFrame:
    """Every for-hire trip with a named bucket of its pickup location id."""
    return fhv.withColumn("location_bucket", location_bucket("PULocationID"))


# ---------------------------------------------------------------- data quality

def trip_quality_counts(raw: DataFrame, service: str, zones: DataFrame, prefix: str | None) -> DataFrame:
    """Rows failing each quality check of one service's raw trips: ``service, check, rows``.

    All checks but one are conditional sums in a single aggregate (one pass, combined map-side); repeated
    rows are counted as rows minus distinct rows, which needs one distinct aggregate.
    """
    pickup = F.col(f"{prefix}_pickup_datetime" if prefix else "pickup_datetime")
    dropoff = F.col(f"{prefix}_dropoff_datetime" if prefix else "dropoff_datetime")
    pu = F.col("pulocationid" if prefix else "PULocationID")
    do = F.col("dolocationid" if prefix else "DOLocationID")
    known = sized_broadcast(known_zones(dim_zones(zones)).select(F.col("location_id").alias("__known")))
    flagged = (
        raw.join(known.withColumnRenamed("__known", "__pu_known"), pu == F.col("__pu_known"), "left")
        .join(known.withColumnRenamed("__known", "__do_known"), do == F.col("__do_known"), "left")
    )
    checks = {
        "dropoff_not_after_pickup": dropoff <= pickup,
        "longer_than_a_day": (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)) > 86400,
        "pickup_outside_2019_2020": ~F.year(pickup).between(2019, 2020),
        "pickup_zone_missing_or_unknown": F.col("__pu_known").isNull(),
        "dropoff_zone_missing_or_unknown": F.col("__do_known").isNull(),
    }
    if prefix:
        checks.update({
            "meter_fields_null": F.col("vendorid").isNull(),
            "zero_distance": F.col("trip_distance") == 0,
            "negative_total": F.col("total_amount") < 0,
        })
    sums = flagged.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(F.coalesce(c, F.lit(False)).cast("bigint")).alias(name) for name, c in checks.items()],
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    names = list(checks)
    stacked = sums.select(
        F.lit(service).alias("service"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in names])).alias("c"),
    ).select("service", "c.check", "c.rows")
    both = sums.select(F.col("__rows").alias("n"), F.lit(0).cast("bigint").alias("d")).unionByName(
        distinct_rows.select(F.lit(0).cast("bigint").alias("n"), F.col("__distinct").alias("d")))
    copies = both.agg((F.sum("n") - F.sum("d")).alias("rows")).select(
        F.lit(service).alias("service"), F.lit("repeated_row_copies").alias("check"), "rows")
    return stacked.unionByName(copies)
