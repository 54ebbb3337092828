"""The refresh modes rebuild the same mart as the direct plan, and a repeated refresh changes nothing."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import listings as L
from quarry.plans import refresh
from quarry.sources.files import read_table


def test_refresh_mart_equals_direct_plan_and_is_repeatable(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    t = {n: read_table(spark, data, n) for n in ("listing_pages", "rubric_catalog", "city_catalog", "district_catalog")}
    args = (t["listing_pages"], t["rubric_catalog"], t["city_catalog"], t["district_catalog"])
    root = str(tmp_path / "listings")
    for mode in refresh.MODES:
        refresh.refresh_listings(spark, root, mode, *args)
    mart = refresh.read_table(spark, root, "analytic/advertisement").select(*L.MART_COLUMNS)

    valid = L.valid_ads(L.checked_ads(t["listing_pages"], t["rubric_catalog"]))
    direct = L.analytic_advertisement(
        L.core_advertisement(L.clean_advertisements(valid)), L.stg_cities(t["city_catalog"]),
        L.stg_rubrics(t["rubric_catalog"]), L.core_user(L.listing_users(valid)), L.stg_districts(t["district_catalog"]),
    )
    got = sorted(map(tuple, mart.collect()), key=repr)
    assert got == sorted(map(tuple, direct.collect()), key=repr)

    refresh.refresh_listings(spark, root, "incremental", *args)
    again = sorted(map(tuple, refresh.read_table(spark, root, "analytic/advertisement").select(*L.MART_COLUMNS).collect()), key=repr)
    assert again == got


def test_full_refresh_alone_builds_a_mart(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    t = [read_table(spark, data, n) for n in ("listing_pages", "rubric_catalog", "city_catalog", "district_catalog")]
    root = str(tmp_path / "listings")
    refresh.refresh_listings(spark, root, "masterdata", *t)
    counts = {r["table"]: r["rows"] for r in refresh.refresh_listings(spark, root, "full", *t).collect()}
    assert counts["advertisement"] > 0


def test_second_full_crawl_replaces_the_first(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    pages, *catalogs = [read_table(spark, data, n)
                        for n in ("listing_pages", "rubric_catalog", "city_catalog", "district_catalog")]
    root = str(tmp_path / "listings")
    refresh.refresh_listings(spark, root, "masterdata", pages, *catalogs)
    refresh.refresh_listings(spark, root, "full", pages, *catalogs)
    raw = L.stored_ads(refresh.read_table(spark, root, "raw/full"))
    rubric = raw.groupBy("rubric").count().orderBy("count").first()["rubric"]
    before = refresh.read_table(spark, root, "analytic/advertisement").count()
    refresh.refresh_listings(spark, root, "full", pages.where(f"rubric_id = {rubric}"), *catalogs)
    left = {r["rubric"] for r in L.stored_ads(refresh.read_table(spark, root, "raw/full")).select("rubric").distinct().collect()}
    assert left == {rubric}
    assert refresh.read_table(spark, root, "analytic/advertisement").count() < before


def test_a_crawl_without_pages_gives_empty_tables(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    pages, *catalogs = [read_table(spark, data, n)
                        for n in ("listing_pages", "rubric_catalog", "city_catalog", "district_catalog")]
    root = str(tmp_path / "listings")
    refresh.refresh_listings(spark, root, "masterdata", pages, *catalogs)
    counts = refresh.refresh_listings(spark, root, "full", pages.where("false"), *catalogs).collect()
    assert len(counts) == 11 and not any(r["rows"] for r in counts)
