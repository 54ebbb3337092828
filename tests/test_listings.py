"""Listing validation, extracts, overlays and the mart on small hand-built pages.

All ads, users and phone numbers below are made up for the tests.
"""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import listings as L
from quarry.plans.listing_contract import ADVERTISEMENT
from quarry.runs import listings as runs

CATALOG_SCHEMA = (
    "id bigint, parent_id bigint, name string, slug string, path string, "
    "rubric_features array<struct<feature_name:string,feature_verbose_name:string,feature_type:string,"
    "feature_type_id:bigint,feature_choices:array<struct<key:string,value:string>>,filter_feature:boolean,"
    "required:boolean,measure_unit:string>>"
)
PAGES_SCHEMA = "page_id bigint, load string, rubric_id bigint, page int, fetched_at timestamp, status int, body string"


def ad(i, **changes):
    base = {
        "id": i, "title": f"t{i}", "slug": f"s{i}", "rubric": 2191, "description": "d", "city": 1,
        "city_districts": [10], "user": {"id": 7, "phone": None, "name": "u", "joined": "01.02.2020",
                                          "has_email": True, "verified": False, "type_new": None},
        "images": [{"id": 100 + i, "url": "c", "orig": "o", "is_flatplan": False}],
        "attrs": {"attrs__status": "1", "attrs__room-count": 2, "attrs__area": 55},
        "price": 10.5, "hit_count": 3, "phone_hitcount": 1, "currency": "EUR",
        "created_dt": "Tue, 02 May 2023 21:19:35 GMT", "raise_dt": "Tue, 02 May 2023 21:19:35 EEST",
        "owner_advert_count": 1, "phone_hide": False, "coordinates": None, "zoom": None,
        "negotiable_price": False, "exchange": False, "imei_checked": False, "price_description": None,
        "in_top": False, "in_premium": False, "is_editable": False, "is_favorite": False, "video_link": None,
        "cloudinary_video": None, "all_images": ["c"], "templated_title": "t", "credit_type": None,
        "credit_attrs": None, "credit_link": None, "flatplan": False, "virtual_tour_link": None,
        "is_carcheck": False, "new_in_stock_label": False, "new_to_order_label": False, "price_from": False,
        "price_short": None,
    }
    base.update(changes)
    return base


def page_body(*ads):
    return json.dumps({"count": len(ads), "results": list(ads)})


@pytest.fixture(scope="module")
def catalog(spark):
    features = [
        ("attrs__status", "Status", "String choices", 4, [("1", "Resale"), ("2", "New")], True, False, None),
        ("attrs__room-count", "Rooms", "Integer choices", 3, [("2", "two"), ("2", "2 rooms")], True, False, None),
        ("attrs__area", "Area", "Integer", 1, [], True, True, "m2"),
    ]
    rows = [
        (19, None, "Real estate", "re", "real-estate/", []),
        (2191, 19, "Flats to rent", "flats", "real-estate-to-rent/flats/", features),
        (2191, 19, "Flats to rent", "flats", "real-estate-to-rent/flats/", features),
        (141, 140, "Phones", "phones", "electronics/phones/", []),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


T0 = dt.datetime(2023, 6, 3, 1, 0, 0)


def test_contract_has_42_fields():
    assert len(ADVERTISEMENT.fields) == 42


def test_valid_and_rejected_partition_every_ad(spark, catalog):
    bad = [
        ad(2, price="12.5"),                      # quoted number: valid, converted
        {k: v for k, v in ad(3).items() if k != "slug"},  # missing required field
        ad(4, title=None),                        # null required field
        ad(5, extra_key=1),                       # unknown key
        ad(6, images=[{"id": "img-1", "url": "c", "orig": "o", "is_flatplan": False}]),  # bad nested id
        ad(7, phone_hide="false"),                # a boolean as text is not a boolean
        ad(8, user={"id": 7, "name": "u", "joined": "x", "has_email": True, "verified": True}),  # optional absent
        5,                                        # not an object
    ]
    rows = [
        (1, "full", 2191, 1, T0, 200, page_body(ad(1), *bad)),
        (2, "full", 2191, 2, T0, 200, '{"count": 1, "results": [{"id": 1'),   # truncated
        (3, "full", 2191, 3, T0, 200, '{"count": 0}'),                       # no results
        (4, "full", 2191, 4, T0, 200, '{"count": 0, "results": []}'),        # empty page
        (5, "full", 141, 1, T0, 200, page_body(ad(9))),                      # not a crawl rubric
        (6, "full", 2191, 5, T0, 502, "<html>bad gateway</html>"),          # failed fetch
    ]
    pages = pages_df(spark, rows)
    checked = L.checked_ads(pages, catalog)
    valid = L.raw_advertisements(checked).collect()
    assert sorted(r["id"] for r in valid) == [1, 2, 8]
    assert next(r for r in valid if r["id"] == 2)["price"] == 12.5
    attrs = next(r for r in valid if r["id"] == 1)["attrs"]
    assert attrs == {"attrs__status": "1", "attrs__room-count": "2", "attrs__area": "55"}
    rejects = L.rejected_ad_records(pages, catalog).collect()
    by_pos = {(r["page_id"], r["position"]): r["reason"] for r in rejects}
    assert "missing field slug" in by_pos[(1, 2)]
    assert "null field title" in by_pos[(1, 3)]
    assert "unknown keys: extra_key" in by_pos[(1, 4)]
    assert "images" in by_pos[(1, 5)]
    assert "phone_hide" in by_pos[(1, 6)]
    assert "not a JSON object" in by_pos[(1, 8)]
    assert (2, None) in by_pos and (3, None) in by_pos
    # Valid plus rejected ads equal all elements of parsable crawl pages.
    assert len(valid) + sum(1 for r in rejects if r["position"] is not None) == 9


def test_latest_fetch_wins_and_dates_parse(spark, catalog):
    rows = [
        (1, "full", 2191, 1, T0, 200, page_body(ad(1, hit_count=1))),
        (2, "full", 2191, 1, T0 + dt.timedelta(minutes=5), 200, page_body(ad(1, hit_count=2))),
        (3, "full", 2191, 1, T0 + dt.timedelta(minutes=9), 502, "{\"detail\": \"Upstream error.\"}"),
    ]
    ads = L.raw_advertisements(L.checked_ads(pages_df(spark, rows), catalog)).collect()
    assert [r["hit_count"] for r in ads] == [2]
    core = L.core_advertisement(L.clean_advertisements(L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))))
    r = core.collect()[0]
    assert r["created_dt"] == dt.datetime(2023, 5, 2, 21, 19, 35)
    assert r["raise_dt"] == dt.datetime(2023, 5, 2, 18, 19, 35)


def test_overlay_increment_wins_and_keeps_links(spark, catalog):
    rows = [
        (1, "full", 2191, 1, T0, 200, page_body(ad(1, price=1.0), ad(2, price=2.0), ad(2, price=2.0))),
        (2, "incremental", 2191, 1, T0, 200, page_body(ad(1, price=9.0, images=[]), ad(3))),
    ]
    valid = L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))
    core = L.core_advertisement(L.clean_advertisements(valid)).collect()
    assert sorted((r["advertisement_id"], r["price"]) for r in core) == [(1, 9.0), (2, 2.0), (2, 2.0), (3, 10.5)]
    links = L.core_image_links(L.listing_image_links(valid)).collect()
    assert sorted((r["image_id"], r["advertisement_id"]) for r in links) == [(101, 1), (102, 2), (103, 3)]


def test_empty_increment_leaves_snapshot(spark, catalog):
    rows = [(1, "full", 2191, 1, T0, 200, page_body(ad(1), ad(2)))]
    valid = L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))
    clean = L.clean_advertisements(valid)
    core = L.core_advertisement(clean)
    full = clean.where(F.col("load") == "full").count()
    assert core.count() == full == 2


def test_users_keep_versions_and_parse_joined(spark, catalog):
    u1 = {"id": 7, "phone": "1", "name": "a", "joined": "2016-02-08T01:19:54+03:00", "has_email": True,
          "verified": False, "type_new": True}
    u2 = dict(u1, name="b", joined="08.02.2016")
    rows = [(1, "full", 2191, 1, T0, 200, page_body(ad(1, user=u1), ad(2, user=u1), ad(3, user=u2)))]
    users = L.listing_users(L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))).collect()
    got = sorted((r["name"], r["registration_date"]) for r in users)
    assert got == [("a", dt.datetime(2016, 2, 7, 22, 19, 54)), ("b", dt.datetime(2016, 2, 8, 0, 0))]


def test_decoded_attributes(spark, catalog):
    rows = [
        (1, "full", 2191, 2, T0, 200, page_body(ad(1, attrs={"attrs__status": "1"}))),
        (2, "full", 2191, 10, T0, 200, page_body(
            ad(1, attrs={"attrs__status": "P", "attrs__room-count": 2, "attrs__area": 70, "attrs__x-y": "q"}),
            ad(4, attrs={}))),
    ]
    valid = L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))
    decoded = L.decoded_attributes_long(valid, L.stg_rubric_features(catalog)).collect()
    got = sorted((r["advertisement_id"], r["attribute"], r["value"]) for r in decoded)
    # Page 10 beats page 2; unknown code gives null; the last duplicate choice wins; no feature passes through.
    assert got == [(1, "area", "70"), (1, "room_count", "2 rooms"), (1, "status", None), (1, "x_y", "q")]


def test_rubric_features_last_choice_wins(spark, catalog):
    feats = {r["feature_name"]: r for r in L.stg_rubric_features(catalog).collect()}
    assert feats["attrs__room-count"]["feature_choices"] == {"2": "2 rooms"}
    assert feats["attrs__area"]["feature_choices"] == {}
    assert len(feats) == 3


def test_mart_drops_unmatched_and_classifies(spark, catalog):
    rows = [(1, "full", 2191, 1, T0, 200, page_body(ad(1), ad(2, city_districts=[]), ad(3, city=99)))]
    valid = L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))
    cities = spark.createDataFrame([(1, "C", "c", None)], "city_id bigint, name string, slug string, "
                                   "coordinates struct<latitude:double,longitude:double>")
    districts = spark.createDataFrame([(10, "D", "d", 1)], "district_id bigint, name string, slug string, city_id bigint")
    mart = L.analytic_advertisement(
        L.core_advertisement(L.clean_advertisements(valid)), cities, L.stg_rubrics(catalog),
        L.core_user(L.listing_users(valid)), districts,
    ).collect()
    assert [(r["advertisement_id"], r["advertisement_type"], r["rubric_url"]) for r in mart] == [
        (1, "rent", "real-estate-to-rent/flats/")
    ]
    assert L.MART_COLUMNS == list(mart[0].asDict().keys())


@pytest.mark.parametrize("small", [True, False])
def test_arranged_mart_repeats_ads_per_user_version_after_the_shuffle(spark, tmp_path, monkeypatch, small):
    """Users 1, 2 and 3 have 1, 3 and 41 versions, two of the last equal; user 4 is unknown."""
    versions = {1: ["a"], 2: ["b", "c", None], 3: [f"v{i}" for i in range(40)] + ["v0"]}
    day = dt.datetime(2023, 5, 2)
    users = spark.createDataFrame([(u, name, day) for u, names in versions.items() for name in names] + [(None, "n", day)] * 9,
                                  "user_id long, name string, registration_date timestamp")
    ads = spark.range(200).selectExpr(
        "id AS advertisement_id", "timestamp_seconds(1683000000 + id % 3 * 86400) AS created_dt", "current_timestamp() AS raise_dt",
        "'t' AS title", "'d' AS description", "1D AS price", "1L AS hit_count", "id % 7 AS city_id", "10L AS district_id",
        "id % 2 AS rubric_id", "nullif(id % 5, 0) AS user_id")
    tables = (spark.range(7).selectExpr("id AS city_id", "concat('C', id) AS name"),
              spark.range(2).selectExpr("id AS rubric_id", "concat('R', id) AS name", "'u' AS url"), users,
              spark.range(10, 11).selectExpr("id AS district_id", "'D' AS name"))
    if not small:
        monkeypatch.setattr(L, "DEFAULT_BROADCAST_BYTES", 1000)
    shuffled = []

    def arrange(rows):
        shuffled.append(rows.count())
        return L.by_creation_day(rows)

    mart = L.analytic_advertisement(ads, *tables, arrange=arrange)
    mart.write.partitionBy("created_day").parquet(str(tmp_path / "mart"))
    got = spark.read.parquet(str(tmp_path / "mart")).select("advertisement_id", "user_name", "user_registration_date").collect()
    expected = [(i, name, day) for i in range(200) for name in versions.get(i % 5, [])]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert shuffled == [40 + 3 * 40 + 40 if small else len(expected)]
    for file in (tmp_path / "mart").glob("*/*.parquet"):
        rows = pq.read_table(file, columns=["city_name", "rubric_name"], partitioning=None).to_pylist()
        assert rows == sorted(rows, key=lambda r: (r["city_name"], r["rubric_name"]))


def test_price_changes_compare_last_records(spark, catalog):
    rows = [
        (1, "full", 2191, 1, T0, 200, page_body(ad(1, price=5.0), ad(2, price=0), ad(3, price="7.0"), ad(4))),
        (2, "full", 2191, 2, T0, 200, page_body(ad(1, price=8.0))),
        (3, "incremental", 2191, 1, T0, 200, page_body(ad(1, price=6.0, city=2), ad(2, price=4.0), ad(3, price=7), ad(5))),
    ]
    changes = L.listing_price_changes(L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))).collect()
    assert sorted(changes) == [(1, 2191, 2, "t1", 8.0, 6.0, -25.0), (2, 2191, 1, "t2", 0.0, 4.0, None)]


def test_trimmed_ads_give_the_same_mart_fields(spark, catalog):
    rows = [(1, "full", 2191, 1, T0, 200, page_body(ad(1), ad(2, city_districts=[])))]
    ads = L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog))
    trimmed = L.core_advertisement(L.clean_advertisements(ads.select("load", *L.MART_FIELDS)))
    whole = L.core_advertisement(L.clean_advertisements(ads)).select(*trimmed.columns)
    assert sorted(trimmed.collect()) == sorted(whole.collect())


def test_price_per_square_metre_takes_current_ads(spark, catalog):
    def flat(i, price, area, **other):
        return ad(i, price=price, attrs={"attrs__area": area}, **other)

    rows = [
        (1, "full", 2191, 1, T0, 200, page_body(
            flat(1, 900.0, "10"), flat(2, 100.0, 50), flat(3, 300.0, "100"), flat(4, 5.0, "0"), flat(5, 5.0, "NaN"),
            flat(6, 5.0, 1, city=99), ad(7, attrs={}), flat(8, 40.0, 10, city=2))),
        (2, "incremental", 2191, 1, T0, 200, page_body(flat(1, 80.0, "10"), flat(9, 40.0, 20.0))),
    ]
    cities = spark.createDataFrame([(1, "C"), (2, "D")], "id bigint, name string")
    names = {r["id"]: r["name"] for r in catalog.collect()}
    got = L.price_per_square_metre(L.valid_ads(L.checked_ads(pages_df(spark, rows), catalog)), cities, catalog).collect()
    # City 1 has 8, 2, 3 and 2 a square metre: the middle ones are 2 and 3.
    assert sorted(got) == [(1, "C", 2191, names[2191], 4, 2.5), (2, "D", 2191, names[2191], 1, 4.0)]


def test_each_rubric_has_its_own_attribute_columns(spark, tmp_path):
    """Attribute names that differ by case only, or that an id column has, get columns of their own."""
    assert L.attribute_columns(["area", "Area", "rubric_id", "area_2", "", "floor"]) == {
        "": "unnamed", "Area": "Area", "area": "area_3", "area_2": "area_2", "floor": "floor", "rubric_id": "rubric_id_2"}
    catalog = spark.createDataFrame([(i, 19, "n", "s", "p", []) for i in (1, 2)], CATALOG_SCHEMA)
    ads = [ad(1, rubric=1, attrs={"attrs__area": "5", "attrs__Area": 6, "attrs__rubric-id": "x"}),
           ad(2, rubric=2, attrs={"attrs__floor": "3"}), ad(3, rubric=2, attrs={})]
    pages_df(spark, [(1, "full", 1, 1, T0, 200, page_body(ads[0])),
                     (2, "full", 2, 1, T0, 200, page_body(*ads[1:]))]
             ).write.parquet(str(tmp_path / "listing_pages.parquet"))
    catalog.write.parquet(str(tmp_path / "rubric_catalog.parquet"))
    got = runs.advertisement_attributes(spark, str(tmp_path))
    assert {tuple(r.asDict().items()) for r in got.collect()} == {
        (("advertisement_id", i), ("rubric_id", r), ("Area", a), ("area_2", b), ("floor", c), ("rubric_id_2", d))
        for i, r, a, b, c, d in [(1, 1, "6", "5", None, "x"), (2, 2, None, None, "3", None), (3, 2, None, None, None, None)]}
    files = {re.search(r"rubric_part=(\d)", f)[1]: spark.read.parquet(f).columns for f in got.inputFiles()}
    assert files == {"1": ["advertisement_id", "rubric_id", "Area", "area_2", "rubric_id_2"],
                     "2": ["advertisement_id", "rubric_id", "floor"]}
