"""Trip jobs and reports over a data folder holding the raw trip tables and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import SURROGATE_NULL
from quarry.plans import loads, trips
from quarry.session import run_folder
from quarry.sources.files import read_table
from quarry.sources.sinks import materialize_table, register_view, sink_day_partitioned, sink_repartitioned

# Report parameters.
PERIOD = ("2019-01-01", "2020-12-31")
SAME_DAY = "2019-01-15"
PASSENGER_DAY = "2019-01-01"
PASSENGER_COUNTS = (2, 3)
TIP_ZONE = "Fenvik Square"
STARTED_ON = "2019-06-15"
BASE_MONTH = ("2019-03-01", "2019-03-31")
WAREHOUSE_YEAR, WAREHOUSE_MONTHS = 2019, (2, 3)
BACKFILL_PLAN = {"yellow": (2019, 2020), "green": (2019, 2020), "fhv": (2019,)}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- staging and dimension

def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.stg_green_trips(_t(spark, data_dir, "green_trips"))


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.stg_yellow_trips(_t(spark, data_dir, "yellow_trips"))


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.stg_fhv_trips(_t(spark, data_dir, "fhv_trips"))


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, materialised as a table."""
    dim = trips.dim_zones(_t(spark, data_dir, "taxi_zones"))
    return materialize_table(dim, "dim_zones", run_folder(spark, "dim_zones"))


def _fact_trips_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = trips.dim_zones(_t(spark, data_dir, "taxi_zones"))
    return trips.fact_trips(stg_green_trips(spark, data_dir), stg_yellow_trips(spark, data_dir), dim)


def _fact_fhv_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = trips.dim_zones(_t(spark, data_dir, "taxi_zones"))
    return trips.fact_fhv_trips(stg_fhv_trips(spark, data_dir), dim)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow fact trips, written as a table partitioned by pickup day."""
    table = sink_day_partitioned(_fact_trips_plan(spark, data_dir), "fact_trips",
                                 run_folder(spark, "fact_trips"), "pickup_datetime")
    return table.select(*trips.FACT_TRIP_COLUMNS)


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire fact trips, written as a table partitioned by pickup day."""
    table = sink_day_partitioned(_fact_fhv_plan(spark, data_dir), "fact_fhv_trips",
                                 run_folder(spark, "fact_fhv_trips"), "pickup_datetime")
    return table.select(*trips.FACT_FHV_COLUMNS)


# ---------------------------------------------------------------- street-hail reports

def same_day_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.same_day_trip_count(_t(spark, data_dir, "green_trips"), SAME_DAY,
                                     "lpep_pickup_datetime", "lpep_dropoff_datetime")


def day_of_longest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.day_of_longest_distance(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trips_by_passenger_count(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime",
                                          PASSENGER_DAY, PASSENGER_COUNTS)


def largest_tip_from_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.largest_tip_from_zone(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "taxi_zones"),
                                       TIP_ZONE)


# ---------------------------------------------------------------- fact reports

def fact_count_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = {"fact_trips": _fact_trips_plan(spark, data_dir), "fact_fhv_trips": _fact_fhv_plan(spark, data_dir)}
    return trips.fact_count_in_period(facts, *PERIOD)


def service_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.service_type_share(_fact_trips_plan(spark, data_dir), *PERIOD)


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.busiest_months(_fact_fhv_plan(spark, data_dir), *PERIOD)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per service and pickup zone. SQL can query the staged trips as views of their names."""
    green = register_view(stg_green_trips(spark, data_dir), "stg_green_trips")
    yellow = register_view(stg_yellow_trips(spark, data_dir), "stg_yellow_trips")
    dim = trips.dim_zones(_t(spark, data_dir, "taxi_zones"))
    return trips.monthly_zone_revenue(trips.fact_trips(green, yellow, dim))


# ---------------------------------------------------------------- for-hire reports

def months_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.months_loaded(_t(spark, data_dir, "fhv_trips"))


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("yellow_trips", "green_trips", "fhv_trips")
    return trips.loaded_row_counts({n: _t(spark, data_dir, n) for n in names})


def distinct_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.distinct_base_count(_t(spark, data_dir, "fhv_trips"))


def trips_missing_both_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trips_missing_both_locations(_t(spark, data_dir, "fhv_trips"))


def trips_started_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trips_started_on(_t(spark, data_dir, "fhv_trips"), STARTED_ON)


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.longest_trip_hours(_t(spark, data_dir, "fhv_trips"))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.top_pickup_zones(_t(spark, data_dir, "fhv_trips"), _t(spark, data_dir, "taxi_zones"), 10)


def weekly_unshared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly unshared trips, saved as Parquet and read back."""
    path = run_folder(spark, "weekly_unshared_trips")
    trips.weekly_unshared_trips(_t(spark, data_dir, "fhv_trips")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pickup_location_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.pickup_location_buckets(_t(spark, data_dir, "fhv_trips"))


def fhv_repartitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The for-hire trips rewritten as twelve even Parquet files, read back."""
    path = run_folder(spark, "fhv_repartitioned_parquet")
    sink_repartitioned(_t(spark, data_dir, "fhv_trips"), path, 12)
    return spark.read.parquet(path)


def fhv_partitioned_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store for-hire trips by pickup day, clustered by affiliated base; count one month's distinct bases.

    The count filters on the stored day column, so only that month's partitions are listed and read.
    """
    fhv = _t(spark, data_dir, "fhv_trips")
    name = "fhv_trips_by_day"
    sink_day_partitioned(fhv, name, run_folder(spark, name), "pickup_datetime", "pickup_day",
                         cluster_by=["Affiliated_base_number"])
    lo, hi = BASE_MONTH
    month = spark.table(name).where(F.col("pickup_day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return trips.distinct_base_count(month)


# ---------------------------------------------------------------- loads

def land_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = {s: _t(spark, data_dir, f"{s}_trips") for s in ("yellow", "green", "fhv")}
    landed = loads.land_monthly_trips(frames, run_folder(spark, "land_monthly_trips"))
    return loads.landed_month_counts(spark, landed)


def backfill_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = {s: _t(spark, data_dir, f"{s}_trips") for s in BACKFILL_PLAN}
    return loads.backfill_trips_csv(frames, BACKFILL_PLAN, run_folder(spark, "backfill_trips_csv"))


def load_months_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append February and March 2019 of the yellow trips to ``yellow_taxi_trips``, starting empty."""
    table = "yellow_taxi_trips"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loads.load_months_to_warehouse(_t(spark, data_dir, "yellow_trips"), table, (WAREHOUSE_YEAR,),
                                   WAREHOUSE_MONTHS, run_folder(spark, table))
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)
# Each constant states what the query of the same name returns; tests compare the two.

def _utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


SAME_DAY_TRIP_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE {_utc_day('lpep_pickup_datetime')} = DATE '{SAME_DAY}'
  AND {_utc_day('lpep_dropoff_datetime')} = DATE '{SAME_DAY}'
"""

DAY_OF_LONGEST_DISTANCE_SQL = f"""
SELECT {_utc_day('lpep_pickup_datetime')} AS pickup_day, trip_distance AS max_trip_distance
FROM green_trips WHERE trip_distance IS NOT NULL
ORDER BY trip_distance DESC, pickup_day ASC LIMIT 1
"""

TRIPS_BY_PASSENGER_COUNT_SQL = f"""
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, CAST(count(*) AS BIGINT) AS trips
FROM green_trips
WHERE {_utc_day('lpep_pickup_datetime')} = DATE '{PASSENGER_DAY}'
  AND passenger_count IN ({', '.join(str(c) for c in PASSENGER_COUNTS)})
GROUP BY 1 ORDER BY 1
"""

LARGEST_TIP_FROM_ZONE_SQL = f"""
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, g.tip_amount
FROM green_trips g
JOIN taxi_zones pz ON g.pulocationid = pz.locationid
JOIN taxi_zones dz ON g.dolocationid = dz.locationid
WHERE pz.zone = '{TIP_ZONE}' AND g.tip_amount IS NOT NULL
ORDER BY g.tip_amount DESC, dz.zone ASC NULLS LAST LIMIT 1
"""

MONTHS_LOADED_SQL = """
SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS month_start
FROM fhv_trips WHERE pickup_datetime IS NOT NULL ORDER BY 1
"""

LOADED_ROW_COUNTS_SQL = """
SELECT 'yellow_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips
UNION ALL SELECT 'green_trips', CAST(count(*) AS BIGINT) FROM green_trips
UNION ALL SELECT 'fhv_trips', CAST(count(*) AS BIGINT) FROM fhv_trips
"""

DISTINCT_BASE_COUNT_SQL = """
SELECT CAST(count(DISTINCT Affiliated_base_number) AS BIGINT) AS distinct_bases FROM fhv_trips
"""

TRIPS_MISSING_BOTH_LOCATIONS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM fhv_trips WHERE PULocationID IS NULL AND DOLocationID IS NULL
"""

_KNOWN_ZONES = "(SELECT locationid, zone, borough FROM taxi_zones WHERE borough IS NOT NULL AND borough <> 'Unknown')"

_FACT_TRIPS_PICKUPS = f"""
SELECT t.service_type, t.pickup_datetime FROM (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup_datetime, pulocationid, dolocationid FROM green_trips
  UNION ALL
  SELECT 'Yellow', tpep_pickup_datetime, pulocationid, dolocationid FROM yellow_trips
) t
JOIN {_KNOWN_ZONES} pz ON t.pulocationid = pz.locationid
JOIN {_KNOWN_ZONES} dz ON t.dolocationid = dz.locationid
"""

_FACT_FHV_PICKUPS = f"""
SELECT f.pickup_datetime FROM fhv_trips f
JOIN {_KNOWN_ZONES} pz ON f.PULocationID = pz.locationid
JOIN {_KNOWN_ZONES} dz ON f.DOLocationID = dz.locationid
"""

_IN_PERIOD = f"{_utc_day('pickup_datetime')} BETWEEN DATE '{PERIOD[0]}' AND DATE '{PERIOD[1]}'"

FACT_COUNT_IN_PERIOD_SQL = f"""
SELECT 'fact_trips' AS fact, CAST(count(*) AS BIGINT) AS trips FROM ({_FACT_TRIPS_PICKUPS}) WHERE {_IN_PERIOD}
UNION ALL
SELECT 'fact_fhv_trips', CAST(count(*) AS BIGINT) FROM ({_FACT_FHV_PICKUPS}) WHERE {_IN_PERIOD}
"""

SERVICE_TYPE_SHARE_SQL = f"""
SELECT service_type, CAST(count(*) AS BIGINT) AS trips,
       100.0 * count(*) / sum(count(*)) OVER () AS share_percent
FROM ({_FACT_TRIPS_PICKUPS}) WHERE {_IN_PERIOD}
GROUP BY service_type
"""

BUSIEST_MONTHS_SQL = f"""
SELECT CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips
FROM ({_FACT_FHV_PICKUPS}) WHERE {_IN_PERIOD}
GROUP BY 1 ORDER BY trips DESC, month
"""

TRIPS_STARTED_ON_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS trips FROM fhv_trips WHERE {_utc_day('pickup_datetime')} = DATE '{STARTED_ON}'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 3600.0) AS longest_hours FROM fhv_trips
"""

TOP_PICKUP_ZONES_SQL = """
SELECT z.zone, CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = z.locationid
WHERE z.zone IS NOT NULL
GROUP BY z.zone ORDER BY trips DESC, z.zone ASC LIMIT 10
"""

WEEKLY_UNSHARED_TRIPS_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', pickup_datetime)) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips WHERE SR_Flag = 'N' GROUP BY 1 ORDER BY 1
"""

FHV_PARTITIONED_BASE_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT Affiliated_base_number) AS BIGINT) AS distinct_bases FROM fhv_trips
WHERE {_utc_day('pickup_datetime')} BETWEEN DATE '{BASE_MONTH[0]}' AND DATE '{BASE_MONTH[1]}'
"""

FHV_REPARTITIONED_PARQUET_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, SR_Flag,
       Affiliated_base_number
FROM fhv_trips
"""

PICKUP_LOCATION_BUCKETS_SQL = """
SELECT *, CASE WHEN PULocationID IS NULL THEN NULL
               WHEN PULocationID > 0 AND PULocationID <= 100 THEN 'Moscow'
               WHEN PULocationID > 100 AND PULocationID <= 200 THEN 'London'
               ELSE 'Tokyo' END AS location_bucket
FROM fhv_trips
"""

STG_FHV_TRIPS_SQL = """
SELECT dispatching_base_num AS dispatching_base_number, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id, pickup_datetime, dropoff_datetime,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
"""


def _staged_trips_sql(table: str, prefix: str, yellow: bool) -> str:
    def to_int(c: str) -> str:
        return f"CAST(round(CAST({c} AS DOUBLE)) AS INTEGER)"

    money = "DECIMAL(38,9)"
    pickup = f"{prefix}_pickup_datetime"
    null = f"'{SURROGATE_NULL}'"
    trip_id = (
        f"md5(coalesce(CAST(vendorid AS VARCHAR), {null}) || '-' || "
        f"coalesce(strftime(timezone('UTC', {pickup}), '%Y-%m-%d %H:%M:%S') || '+00', {null}))"
    )
    labels = " ".join(f"WHEN {code} THEN '{label}'" for code, label in (
        (1, "Credit Card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")))
    trip_type = "CAST(1 AS INTEGER)" if yellow else to_int("trip_type")
    ehail = f"CAST(0 AS {money})" if yellow else f"CAST(ehail_fee AS {money})"
    return f"""
SELECT {trip_id} AS trip_id, {to_int('vendorid')} AS vendor_id, {to_int('ratecodeid')} AS ratecode_id,
       {to_int('pulocationid')} AS pickup_location_id, {to_int('dolocationid')} AS dropoff_location_id,
       {pickup} AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, {trip_type} AS trip_type, CAST(trip_distance AS {money}) AS trip_distance,
       {to_int('passenger_count')} AS passenger_count, {to_int('payment_type')} AS payment_type,
       CASE {to_int('payment_type')} {labels} END AS payment_type_description,
       CAST(fare_amount AS {money}) AS fare_amount, CAST(extra AS {money}) AS extra,
       CAST(mta_tax AS {money}) AS mta_tax, CAST(tip_amount AS {money}) AS tip_amount,
       CAST(tolls_amount AS {money}) AS tolls_amount, {ehail} AS ehail_fee,
       CAST(improvement_surcharge AS {money}) AS improvement_surcharge,
       CAST(congestion_surcharge AS {money}) AS congestion_surcharge,
       CAST(total_amount AS {money}) AS total_amount
FROM {table}
"""


STG_GREEN_TRIPS_SQL = _staged_trips_sql("green_trips", "lpep", yellow=False)
STG_YELLOW_TRIPS_SQL = _staged_trips_sql("yellow_trips", "tpep", yellow=True)

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
SELECT t.service_type, t.* EXCLUDE (service_type),
       pz.zone AS pickup_zone, pz.borough AS pickup_borough, dz.zone AS dropoff_zone, dz.borough AS dropoff_borough
FROM (
  SELECT 'Green' AS service_type, * FROM ({STG_GREEN_TRIPS_SQL})
  UNION ALL
  SELECT 'Yellow' AS service_type, * FROM ({STG_YELLOW_TRIPS_SQL})
) t
JOIN {_KNOWN_ZONES} pz ON t.pickup_location_id = pz.locationid
JOIN {_KNOWN_ZONES} dz ON t.dropoff_location_id = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT service_type, CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS month_start,
       pickup_location_id, pickup_zone, pickup_borough, CAST(count(*) AS BIGINT) AS trips,
       {', '.join(f'sum({c}) AS {c}' for c in trips.REVENUE)},
       avg(passenger_count) AS avg_passenger_count, avg(CAST(trip_distance AS DOUBLE)) AS avg_trip_distance
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

FACT_FHV_TRIPS_SQL = f"""
SELECT f.dispatching_base_number, f.affiliated_base_number, f.sr_flag, f.pickup_datetime, f.dropoff_datetime,
       f.pickup_location_id, pz.zone AS pickup_zone, pz.borough AS pickup_borough,
       f.dropoff_location_id, dz.zone AS dropoff_zone, dz.borough AS dropoff_borough
FROM ({STG_FHV_TRIPS_SQL}) f
JOIN {_KNOWN_ZONES} pz ON f.pickup_location_id = pz.locationid
JOIN {_KNOWN_ZONES} dz ON f.dropoff_location_id = dz.locationid
"""

LOAD_MONTHS_TO_WAREHOUSE_SQL = f"""
SELECT * FROM yellow_trips
WHERE year(timezone('UTC', tpep_pickup_datetime)) = {WAREHOUSE_YEAR}
  AND month(timezone('UTC', tpep_pickup_datetime)) IN ({', '.join(str(m) for m in WAREHOUSE_MONTHS)})
"""

LAND_MONTHLY_TRIPS_SQL = """
SELECT service, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT 'yellow' AS service, year(timezone('UTC', tpep_pickup_datetime)) AS year,
         month(timezone('UTC', tpep_pickup_datetime)) AS month FROM yellow_trips
  UNION ALL
  SELECT 'green', year(timezone('UTC', lpep_pickup_datetime)), month(timezone('UTC', lpep_pickup_datetime)) FROM green_trips
  UNION ALL
  SELECT 'fhv', year(timezone('UTC', pickup_datetime)), month(timezone('UTC', pickup_datetime)) FROM fhv_trips
) GROUP BY 1, 2, 3
"""

BACKFILL_TRIPS_CSV_SQL = """
SELECT service, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(nulls) AS BIGINT) AS filled_nulls
FROM (
  SELECT 'yellow' AS service, year(timezone('UTC', tpep_pickup_datetime)) AS year,
         month(timezone('UTC', tpep_pickup_datetime)) AS month,
         CAST(passenger_count IS NULL AS INTEGER) AS nulls FROM yellow_trips
  UNION ALL
  SELECT 'green', year(timezone('UTC', lpep_pickup_datetime)), month(timezone('UTC', lpep_pickup_datetime)),
         CAST(passenger_count IS NULL AS INTEGER) FROM green_trips
  UNION ALL
  SELECT 'fhv', year(timezone('UTC', pickup_datetime)), month(timezone('UTC', pickup_datetime)), 0 FROM fhv_trips
) WHERE (service IN ('yellow', 'green') AND year IN (2019, 2020)) OR (service = 'fhv' AND year = 2019)
GROUP BY 1, 2, 3
"""


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of dirty trip records per service and check, to watch the raw feeds."""
    zones = _t(spark, data_dir, "taxi_zones")
    parts = [
        trips.trip_quality_counts(_t(spark, data_dir, "yellow_trips"), "yellow", zones, "tpep"),
        trips.trip_quality_counts(_t(spark, data_dir, "green_trips"), "green", zones, "lpep"),
        trips.trip_quality_counts(_t(spark, data_dir, "fhv_trips"), "fhv", zones, None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_sql(table: str, service: str, prefix: str | None) -> str:
    pickup = f"{prefix}_pickup_datetime" if prefix else "pickup_datetime"
    dropoff = f"{prefix}_dropoff_datetime" if prefix else "dropoff_datetime"
    pu, do = ("pulocationid", "dolocationid") if prefix else ("PULocationID", "DOLocationID")
    checks = {
        "dropoff_not_after_pickup": f"{dropoff} <= {pickup}",
        "longer_than_a_day": f"floor(epoch({dropoff})) - floor(epoch({pickup})) > 86400",
        "pickup_outside_2019_2020": f"year(timezone('UTC', {pickup})) NOT BETWEEN 2019 AND 2020",
        "pickup_zone_missing_or_unknown": f"{pu} IS NULL OR {pu} NOT IN (SELECT locationid FROM {_KNOWN_ZONES})",
        "dropoff_zone_missing_or_unknown": f"{do} IS NULL OR {do} NOT IN (SELECT locationid FROM {_KNOWN_ZONES})",
    }
    if prefix:
        checks.update({
            "meter_fields_null": "vendorid IS NULL",
            "zero_distance": "trip_distance = 0",
            "negative_total": "total_amount < 0",
        })
    rows = [f"SELECT '{service}' AS service, '{name}' AS \"check\", "
            f"CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS rows FROM {table}"
            for name, cond in checks.items()]
    rows.append(f"SELECT '{service}', 'repeated_row_copies', "
                f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)")
    return "\nUNION ALL\n".join(rows)


TRIP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality_sql("yellow_trips", "yellow", "tpep"),
    _quality_sql("green_trips", "green", "lpep"),
    _quality_sql("fhv_trips", "fhv", None),
])
