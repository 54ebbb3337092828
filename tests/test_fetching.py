"""Fetch jobs against serial Python versions of the same work."""

import csv
import gzip
import io
import json
from collections import Counter, defaultdict

import pytest

from quarry.plans import fetching
from quarry.plans import listings as L
from quarry.runs import fetching as runs
from quarry.sources.files import read_table

REPLIES = "reply_id long, crawl_id long, load string, rubric_id long, page int, status int, body string"


def _crawl(replies, rubrics, attempts=3):
    """What a crawler lands that asks for one page after the other."""
    site = defaultdict(list)
    for r in sorted(replies, key=lambda r: r["reply_id"]):
        site[r["crawl_id"], r["load"], r["rubric_id"], r["page"]].append(r)
    landed = set()
    for crawl in {k[:3] for k in site if k[2] in rubrics}:
        page = 1
        while True:
            for attempt, reply in enumerate(site[(*crawl, page)][:attempts], start=1):
                try:
                    data = json.loads(reply["body"] or "")
                except ValueError:
                    continue
                if isinstance(data, dict) and (data.get("detail") == "Invalid page." and reply["status"] in (200, 404)
                                               or reply["status"] == 200):
                    break
            else:
                break
            if data.get("detail") == "Invalid page.":
                break
            landed.add((*crawl, page, attempt, reply["reply_id"], reply["body"]))
            page += 1
            if crawl[1] != "full":
                break
    return landed


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_crawls_land_what_a_serial_crawler_gets(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rubrics = {r["rubric_id"] for r in L.crawl_rubric_ids(read_table(spark, data, "rubric_catalog")).collect()}
    want = _crawl(read_table(spark, data, "page_replies").collect(), rubrics)
    got = runs.fetch_listing_pages(spark, data).collect()
    assert len(got) == len(want) > 20
    assert set(map(tuple, got)) == want


def test_crawl_stops_where_it_should(spark):
    """Made-up sites: a long one with a gap, one whose first page never comes, and one that ends at once."""
    good, end = json.dumps({"results": []}), json.dumps({"detail": "Invalid page."})
    rows = [(i, 1, "full", 1, i, 200, good) for i in range(1, 2000) if i != 1500]
    rows += [(3000 + i, 1, "full", 2, 1, 502, good) for i in range(3)] + [(3003, 1, "full", 2, 1, 200, good)]
    rows += [(3100, 1, "full", 3, 1, 200, end), (3101, 1, "full", 3, 1, 200, good)]
    rows += [(3200, 1, "full", 4, 1, 200, good[:-1]), (3201, 1, "full", 4, 1, 200, good), (3202, 1, "full", 4, 2, None, None)]
    rows += [(3300, 1, "full", 5, 2, 200, good), (3301, 2, "incremental", 1, 1, 200, good), (3302, 2, "incremental", 1, 2, 200, good)]
    rubrics = spark.createDataFrame([(i,) for i in range(1, 6)], "rubric_id long")
    got = fetching.fetch_listing_pages(spark.createDataFrame(rows, REPLIES), rubrics).collect()
    assert sorted((r["crawl_id"], r["rubric_id"], r["page"], r["attempt"]) for r in got) == [
        *((1, 1, i, 1) for i in range(1, 1500)), (1, 4, 1, 2), (2, 1, 1, 1)]
    assert fetching.fetch_listing_pages(spark.createDataFrame([], REPLIES), rubrics).count() == 0


def _whole(body):
    try:
        return gzip.decompress(body)
    except (EOFError, OSError, TypeError):
        return None


def _trip_files(replies):
    tries, paths = defaultdict(list), set(fetching.monthly_paths())
    for r in sorted(replies, key=lambda r: r["reply_id"]):
        if r["path"] in paths:
            tries[r["site_id"], r["path"]].append(r)
    first = {k: next((r for r in t[:4] if r["status"] == 200 and _whole(r["body"]) is not None), None) for k, t in tries.items()}
    return {k: r for k, r in first.items() if r}


def test_trip_files_land_byte_for_byte_and_stack_by_name(spark, data_root):
    data = f"{data_root}/sf0.01"
    files = _trip_files(read_table(spark, data, "file_replies").collect())
    got = runs.fetch_monthly_trip_files(spark, data).collect()
    assert {(r["site_id"], r["path"]): (r["reply_id"], bytes(r["body"])) for r in got} == {
        k: (r["reply_id"], bytes(r["body"])) for k, r in files.items()}

    want = Counter()
    for (site, path), r in files.items():
        for record in csv.DictReader(io.StringIO(_whole(r["body"]).decode())):
            row = {k.lower().removeprefix("tpep_").removeprefix("lpep_"): v or None for k, v in record.items()}
            value = lambda c, kind: None if row.get(c) is None else int(float(row[c])) if kind == "bigint" else (
                float(row[c]) if kind == "double" else row[c])
            want[site, path, path.split("/")[0], *(value(c, k) for c, k in fetching.TRIP_COLUMNS.items())] += 1
    table = runs.trip_files_to_table(spark, data)
    assert Counter(tuple(str(v) if hasattr(v, "year") else v for v in r) for r in table.collect()) == want


def test_odd_trip_files(spark):
    """Made-up files: quoted commas, whole numbers with a fraction, unknown columns, only a header, nothing, and damage."""
    text = 'PULocationID,extra,lpep_pickup_datetime,SR_Flag,total_amount\n222.0,"a,b",2019-01-02 03:04:05," N,""x",1.50\n1.5,,,,oops\n'
    whole = gzip.compress(text.encode())
    bodies = {1: whole, 2: gzip.compress(b"VendorID,trip_type\n"), 3: gzip.compress(b""), 4: whole[:-3], 5: whole + b"more",
              6: whole + gzip.compress(b"7,,,,\n"), 7: b"", 8: None, 9: b"plain text"}
    assert {k for k, b in bodies.items() if b and fetching.is_whole_gzip(b, 16)} == {1, 2, 3, 6}
    path = "green/green_tripdata_2019-01.csv.gz"
    replies = spark.createDataFrame([(k, k, path, 200, b) for k, b in bodies.items()],
                                    "reply_id long, site_id long, path string, status int, body binary")
    files = fetching.fetch_monthly_trip_files(replies, [path])
    rows = [(r["site_id"], r["service"], r["pulocationid"], str(r["pickup_datetime"]), r["sr_flag"], r["total_amount"])
            for r in fetching.trip_records(files).collect()]
    pair = lambda k: [(k, "green", 222, "2019-01-02 03:04:05", ' N,"x', 1.5), (k, "green", None, "None", None, None)]
    assert sorted(rows, key=repr) == sorted([*pair(1), *pair(6), (6, "green", 7, "None", None, None)], key=repr)


def test_masterdata_comes_from_one_whole_run(spark, data_root):
    data = f"{data_root}/sf0.001"
    documents = fetching.newest_catalog_run(read_table(spark, data, "catalog_replies"))
    records = fetching.catalog_records(documents)
    valid, rejected = L.masterdata(records)
    rubrics = [r["id"] for r in valid["rubric"].select("id").collect()]
    assert len(rubrics) == len(set(rubrics)) > 0
    listed = {e: records.where(f"entity = '{e}'").select(L.F.expr("try_variant_get(record, '$.id', 'long')")).distinct().count()
              for e in valid}
    assert all(0 <= listed[e] - table.count() <= rejected.where(f"entity = '{e}'").count() for e, table in valid.items())
    assert rejected.where("reason IS NULL OR reason = ''").count() == 0
    assert rejected.where("reason LIKE '%bad value%'").count() > 0

    older = read_table(spark, data, "catalog_replies").where("endpoint <> 'cities/' OR reply_id < 6")
    before = fetching.newest_catalog_run(older).where("endpoint = 'cities/'").count()
    assert before == 1  # the newer run lacks its cities, so the older one counts
    assert {r["id"] for r in L.masterdata(fetching.catalog_records(fetching.newest_catalog_run(older)))[0]["rubric"].collect()} != set(rubrics)
