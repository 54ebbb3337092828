"""Listing validation and extracts against a plain-Python reading of the same pages.

The Python side parses every page with ``json`` and applies the contract rules one record at a time;
the Spark jobs must find the same valid ads, rejects, users, images, links and current ads.
"""

import json
import math
from collections import Counter

import pytest

from quarry.operators.contracts import ListOf, Record
from quarry.plans import listings as L
from quarry.plans.listing_contract import ADVERTISEMENT
from quarry.sources.files import read_table


def ok(value, t) -> bool:
    if isinstance(t, Record):
        if not isinstance(value, dict) or set(value) - set(t.names):
            return False
        for f in t.fields:
            v = value.get(f.name)
            if v is None:
                if not f.optional:
                    return False
            elif not ok(v, f.type):
                return False
        return True
    if isinstance(t, ListOf):
        return isinstance(value, list) and all(v is not None and ok(v, t.element) for v in value)
    if t == "string":
        return isinstance(value, str)
    if t == "boolean":
        return isinstance(value, bool)
    if t == "map":
        return isinstance(value, dict)
    if isinstance(value, bool):
        return False
    if t == "long":
        if isinstance(value, str):
            try:
                value = int(value.strip())
            except ValueError:
                return False
        return isinstance(value, (int, float)) and math.isfinite(value) and -2**63 <= value < 2**63
    if t == "double":
        if isinstance(value, str):
            try:
                value = float(value)
            except ValueError:
                return False
        return isinstance(value, (int, float))
    raise ValueError(t)


def python_reading(spark, data):
    pages = read_table(spark, data, "listing_pages").toPandas()
    catalog = read_table(spark, data, "rubric_catalog").toPandas()
    crawl = set(catalog[catalog.parent_id.isin([19, 3527])].id)
    good = pages[(pages.status == 200) & pages.rubric_id.isin(crawl)]
    good = good.sort_values(["fetched_at", "page_id"]).groupby(["load", "rubric_id", "page"]).tail(1)
    valid, rejected = [], []
    for p in good.itertuples():
        try:
            doc = json.loads(p.body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            rejected.append((p.page_id, None))
            continue
        for pos, a in enumerate(doc["results"]):
            if ok(a, ADVERTISEMENT):
                valid.append((p.load, p.page_id, pos, a))
            else:
                rejected.append((p.page_id, pos))
    return valid, rejected


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def both(request, spark, data_root):
    data = f"{data_root}/{request.param}"
    pages, catalog = read_table(spark, data, "listing_pages"), read_table(spark, data, "rubric_catalog")
    checked = L.checked_ads(pages, catalog)
    return python_reading(spark, data), L.valid_ads(checked), L.rejected_ad_records(pages, catalog, checked)


def test_same_valid_and_rejected(both):
    (valid, rejected), spark_valid, spark_rejects = both
    assert sorted((v[1], v[2]) for v in valid) == sorted((r["page_id"], r["position"]) for r in spark_valid.collect())
    assert sorted(rejected, key=repr) == sorted(((r["page_id"], r["position"]) for r in spark_rejects.collect()), key=repr)


def test_same_users_images_links(both):
    (valid, _), spark_valid, _ = both
    users = {(load, a["user"]["id"], a["user"].get("phone"), a["user"]["name"], a["user"]["joined"],
              a["user"]["has_email"], a["user"]["verified"], a["user"].get("type_new")) for load, _, _, a in valid}
    assert L.listing_users(spark_valid).count() == len(users)
    images = {(load, im["id"], im["url"], im["orig"], im["is_flatplan"]) for load, _, _, a in valid for im in a["images"]}
    assert L.listing_images(spark_valid).count() == len(images)
    links = Counter((load, int(im["id"]), a["id"]) for load, _, _, a in valid for im in a["images"])
    got = Counter((r["load"], r["image_id"], r["advertisement_id"]) for r in L.listing_image_links(spark_valid).collect())
    assert got == links


def test_same_current_ads(both):
    (valid, _), spark_valid, _ = both
    inc = Counter(a["id"] for load, _, _, a in valid if load == "incremental")
    full = Counter(a["id"] for load, _, _, a in valid if load == "full" and a["id"] not in inc)
    got = Counter(r["advertisement_id"] for r in L.core_advertisement(L.clean_advertisements(spark_valid)).collect())
    assert got == inc + full


def test_load_report_reconciles(spark, data_root):
    data = f"{data_root}/odd"
    pages, catalog = read_table(spark, data, "listing_pages"), read_table(spark, data, "rubric_catalog")
    (valid, rejected) = python_reading(spark, data)
    rows = L.listing_load_report(pages, catalog).collect()
    assert all(r["valid_ads"] + r["rejected_ads"] == r["ads"] for r in rows)
    assert sum(r["valid_ads"] for r in rows) == len(valid)
    assert sum(r["rejected_ads"] for r in rows) + sum(r["unparsable_pages"] for r in rows) == len(rejected)
    assert sum(r["fetches"] for r in rows) >= sum(r["pages"] for r in rows)


def _text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v)


def python_features(catalog_pdf):
    crawl = catalog_pdf[catalog_pdf.parent_id.isin([19, 3527])].drop_duplicates("id")
    out = {}
    for r in crawl.itertuples():
        for f in r.rubric_features:
            choices = {}
            for c in f["feature_choices"]:
                choices[c["key"]] = c["value"]  # a later duplicate key wins
            out[(r.id, f["feature_name"])] = (f["feature_type"], choices)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decoded_attributes_match_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    pages, catalog = read_table(spark, data, "listing_pages"), read_table(spark, data, "rubric_catalog")
    valid, _ = python_reading(spark, data)
    best = {}
    page_of = {r.page_id: r.page for r in pages.select("page_id", "page").toPandas().itertuples()}
    for load, page_id, pos, a in valid:
        if load != "full":
            continue
        key = (page_of[page_id], pos, page_id)
        if a["id"] not in best or key > best[a["id"]][0]:
            best[a["id"]] = (key, a)
    features = python_features(catalog.toPandas())
    want = set()
    for ad_id, (_, a) in best.items():
        for k, v in a["attrs"].items():
            text = _text(v)
            ftype, choices = features.get((a["rubric"], k), (None, {}))
            value = choices.get(text) if ftype in ("Integer choices", "String choices") else text
            want.add((ad_id, a["rubric"], k.replace("attrs__", "").replace("-", "_"), value))
    checked = L.checked_ads(pages, catalog)
    got = {tuple(r) for r in L.decoded_attributes_long(L.valid_ads(checked), L.stg_rubric_features(catalog)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_ad_per_id_matches_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    pages_pdf = read_table(spark, data, "listing_pages").toPandas()
    catalog_pdf = read_table(spark, data, "rubric_catalog").toPandas()
    crawl = set(catalog_pdf[catalog_pdf.parent_id.isin([19, 3527])].id)
    good = pages_pdf[(pages_pdf.status == 200) & pages_pdf.rubric_id.isin(crawl) & (pages_pdf.load == "full")]
    good = good.sort_values(["fetched_at", "page_id"]).groupby(["load", "rubric_id", "page"]).tail(1)
    best = {}
    for p in good.itertuples():
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, a in enumerate(doc["results"]):
            if not isinstance(a, dict) or not isinstance(a.get("id"), int) or isinstance(a.get("id"), bool):
                continue
            key = (p.page, pos, p.page_id)
            if a["id"] not in best or key > best[a["id"]][0]:
                hc = a.get("hit_count")
                best[a["id"]] = (key, hc if isinstance(hc, int) and not isinstance(hc, bool) else None)
    want = {(i, k[0], k[1], hc) for i, (k, hc) in best.items()}
    got = {tuple(r) for r in L.latest_ad_per_id(read_table(spark, data, "listing_pages"),
                                                read_table(spark, data, "rubric_catalog")).collect()}
    assert got == want


def test_rubric_features_match_python(spark, data_root):
    catalog = read_table(spark, f"{data_root}/odd", "rubric_catalog")
    want = {k: v[1] for k, v in python_features(catalog.toPandas()).items()}
    got = {(r["rubric_id"], r["feature_name"]): r["feature_choices"] for r in L.stg_rubric_features(catalog).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_and_popularity_matches_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    t = {n: read_table(spark, data, n) for n in ("listing_pages", "rubric_catalog", "city_catalog", "district_catalog")}
    valid, _ = python_reading(spark, data)
    inc_ids = {a["id"] for load, _, _, a in valid if load == "incremental"}
    current = [a for load, _, _, a in valid if load == "incremental" or a["id"] not in inc_ids]
    users = {}
    for load in ("full", "incremental"):
        for ld, _, _, a in valid:
            if ld == load:
                u = a["user"]
                users.setdefault(load, set()).add((u["id"], u["name"], u.get("phone"), u["joined"], u["has_email"],
                                                   u["verified"], u.get("type_new")))
    inc_users = {u[0] for u in users.get("incremental", set())}
    core_users = list(users.get("incremental", set())) + [u for u in users.get("full", set()) if u[0] not in inc_users]
    versions = Counter(u[0] for u in core_users)
    cities = {r["id"]: r["name"] for r in t["city_catalog"].collect()}
    districts = {r["id"] for r in t["district_catalog"].collect()}
    cat = t["rubric_catalog"].toPandas()
    rubrics = {r.id: r.path for r in cat[cat.parent_id.isin([19, 3527])].itertuples()}
    groups = {}
    for a in current:
        district = a["city_districts"][0] if a["city_districts"] else None
        if a["city"] not in cities or a["rubric"] not in rubrics or district not in districts:
            continue
        path = rubrics[a["rubric"]]
        kind = "rent" if path.startswith("real-estate-to-rent") else "sale" if path.startswith("real-estate-for-sale") else "other"
        for _ in range(versions.get(a["user"]["id"], 0)):
            g = groups.setdefault((cities[a["city"]], kind), [0, [], 0])
            g[0] += 1
            g[1].append(float(a["price"]))
            g[2] += a["hit_count"] if not isinstance(a["hit_count"], str) else int(a["hit_count"])
    want = {k: (n, sum(p) / len(p), h) for k, (n, p, h) in groups.items()}
    checked = L.checked_ads(t["listing_pages"], t["rubric_catalog"])
    v = L.valid_ads(checked)
    mart = L.analytic_advertisement(
        L.core_advertisement(L.clean_advertisements(v)), L.stg_cities(t["city_catalog"]), L.stg_rubrics(t["rubric_catalog"]),
        L.core_user(L.listing_users(v)), L.stg_districts(t["district_catalog"]))
    got = {(r["city_name"], r["advertisement_type"]): (r["ads"], r["avg_price"], r["total_hits"])
           for r in L.price_and_popularity(mart).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][2] == want[k][2]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)
