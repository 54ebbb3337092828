"""Each query with reference SQL agrees with it, on the small data and on the odd rows."""

import pytest

from quarry.runs import fetching, listings, streams, trips
from tests.compare import diff, duck

CASES = {
    "stg_green_trips": (trips.stg_green_trips, trips.STG_GREEN_TRIPS_SQL),
    "stg_yellow_trips": (trips.stg_yellow_trips, trips.STG_YELLOW_TRIPS_SQL),
    "stg_fhv_trips": (trips.stg_fhv_trips, trips.STG_FHV_TRIPS_SQL),
    "dim_zones": (trips.dim_zones, trips.DIM_ZONES_SQL),
    "fact_trips": (trips.fact_trips, trips.FACT_TRIPS_SQL),
    "fact_fhv_trips": (trips.fact_fhv_trips, trips.FACT_FHV_TRIPS_SQL),
    "land_monthly_trips": (trips.land_monthly_trips, trips.LAND_MONTHLY_TRIPS_SQL),
    "backfill_trips_csv": (trips.backfill_trips_csv, trips.BACKFILL_TRIPS_CSV_SQL),
    "load_months_to_warehouse": (trips.load_months_to_warehouse, trips.LOAD_MONTHS_TO_WAREHOUSE_SQL),
    "fhv_partitioned_base_count": (trips.fhv_partitioned_base_count, trips.FHV_PARTITIONED_BASE_COUNT_SQL),
    "fhv_repartitioned_parquet": (trips.fhv_repartitioned_parquet, trips.FHV_REPARTITIONED_PARQUET_SQL),
    "same_day_trip_count": (trips.same_day_trip_count, trips.SAME_DAY_TRIP_COUNT_SQL),
    "day_of_longest_distance": (trips.day_of_longest_distance, trips.DAY_OF_LONGEST_DISTANCE_SQL),
    "trips_by_passenger_count": (trips.trips_by_passenger_count, trips.TRIPS_BY_PASSENGER_COUNT_SQL),
    "largest_tip_from_zone": (trips.largest_tip_from_zone, trips.LARGEST_TIP_FROM_ZONE_SQL),
    "months_loaded": (trips.months_loaded, trips.MONTHS_LOADED_SQL),
    "loaded_row_counts": (trips.loaded_row_counts, trips.LOADED_ROW_COUNTS_SQL),
    "distinct_base_count": (trips.distinct_base_count, trips.DISTINCT_BASE_COUNT_SQL),
    "trips_missing_both_locations": (trips.trips_missing_both_locations, trips.TRIPS_MISSING_BOTH_LOCATIONS_SQL),
    "fact_count_in_period": (trips.fact_count_in_period, trips.FACT_COUNT_IN_PERIOD_SQL),
    "service_type_share": (trips.service_type_share, trips.SERVICE_TYPE_SHARE_SQL),
    "monthly_zone_revenue": (trips.monthly_zone_revenue, trips.MONTHLY_ZONE_REVENUE_SQL),
    "busiest_months": (trips.busiest_months, trips.BUSIEST_MONTHS_SQL),
    "trips_started_on": (trips.trips_started_on, trips.TRIPS_STARTED_ON_SQL),
    "longest_trip_hours": (trips.longest_trip_hours, trips.LONGEST_TRIP_HOURS_SQL),
    "top_pickup_zones": (trips.top_pickup_zones, trips.TOP_PICKUP_ZONES_SQL),
    "weekly_unshared_trips": (trips.weekly_unshared_trips, trips.WEEKLY_UNSHARED_TRIPS_SQL),
    "pickup_location_buckets": (trips.pickup_location_buckets, trips.PICKUP_LOCATION_BUCKETS_SQL),
    "trip_quality_report": (trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    "landed_trips_table": (fetching.landed_trips_table, fetching.LANDED_TRIPS_TABLE_SQL),
    "stg_rubrics": (listings.stg_rubrics, listings.STG_RUBRICS_SQL),
    "stg_cities": (listings.stg_cities, listings.STG_CITIES_SQL),
    "stg_districts": (listings.stg_districts, listings.STG_DISTRICTS_SQL),
    "land_listing_pages": (listings.land_listing_pages, listings.LAND_LISTING_PAGES_SQL),
    "signup_stream_with_metadata": (streams.signup_stream_with_metadata, streams.SIGNUP_STREAM_WITH_METADATA_SQL),
    "signup_stream_typed": (streams.signup_stream_typed, streams.SIGNUP_STREAM_TYPED_SQL),
    "signup_stream_to_table": (streams.signup_stream_to_table, streams.SIGNUP_STREAM_TO_TABLE_SQL),
    "signup_stream_rejects": (streams.signup_stream_rejects, streams.SIGNUP_STREAM_REJECTS_SQL),
    "signups_per_hour": (streams.signups_per_hour, streams.SIGNUPS_PER_HOUR_SQL),
    "latest_signup_per_user": (streams.latest_signup_per_user, streams.LATEST_SIGNUP_PER_USER_SQL),
}

# The smallest generated folder and the folder of odd rows (nulls, repeats, repeated keys).
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data = f"{data_root}/{folder}"
    problem = diff(fn(spark, data), duck(data), sql)
    assert problem is None, problem
