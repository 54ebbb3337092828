"""Jobs that fetch from the web, over a table of replies: one row for each answer of a site to one request.

Requests for the same thing are answered in the order of ``reply_id``, so a job is free to work out which replies a crawler
gets to see, for all crawls at once, instead of asking for one page after the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from gzip import GzipFile
from io import BytesIO

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import sized_broadcast

# ---------------------------------------------------------------- paged listings

END_OF_PAGES = "Invalid page."


def _answer(status: Column, body: Column) -> Column:
    """What a reply means to a crawler: ``page``, ``end``, or null for a failure, after which it asks again."""
    parsed = F.try_parse_json(body)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    end = F.try_variant_get(parsed, "$.detail", "string") == END_OF_PAGES
    return F.when(status.isin(200, 404) & is_object & end, "end").when((status == 200) & is_object, "page")


def first_replies(replies: DataFrame, request: Sequence[str], attempts: int) -> DataFrame:
    """``replies`` with their ``attempt`` number, without those that come after the last attempt at a request."""
    order = Window.partitionBy(*request).orderBy("reply_id")
    return replies.withColumn("attempt", F.row_number().over(order)).where(F.col("attempt") <= attempts)


def fetch_listing_pages(replies: DataFrame, rubrics: DataFrame, attempts: int = 3) -> DataFrame:
    """The pages that each crawl lands: ``crawl_id, load, rubric_id, page, attempt, reply_id, body``.

    A crawl asks for the pages of each of the ``rubrics`` from 1 on, each up to ``attempts`` times. It stops at the end of
    the pages, or when a page fails for good. An incremental crawl takes the first page only. A reply is a page if it has
    status 200 and a JSON object, whatever that says. Pages count up to the first one that stops the crawl, whose number is
    a minimum over all page numbers that are missing or no page. So a long crawl is spread over tasks like any other rows.
    """
    crawl = ["crawl_id", "load", "rubric_id"]
    asked = replies.join(sized_broadcast(rubrics.select("rubric_id").distinct()), "rubric_id", "left_semi").where(
        (F.col("page") >= 1) & ((F.col("load") == "full") | (F.col("page") == 1)))
    tried = first_replies(asked.select(*crawl, "page", "reply_id", _answer(F.col("status"), F.col("body")).alias("answer")),
                          [*crawl, "page"], attempts)
    settled = tried.where("answer IS NOT NULL").groupBy(*crawl, "page").agg(
        F.min_by(F.struct("answer", "attempt", "reply_id"), "attempt").alias("r")).select(*crawl, "page", "r.*")
    pages = settled.where("answer = 'page'")
    reached = pages.select(*crawl, F.explode(F.array(F.lit(1), "page", F.col("page") + 1)).alias("page"), F.lit(0).alias("held"))
    held = reached.union(pages.select(*crawl, "page", F.lit(1))).groupBy(*crawl, "page").agg(F.max("held").alias("held"))
    stops = held.where("held = 0").groupBy(*crawl).agg(F.min("page").alias("stop"))
    landed = pages.join(stops, crawl).where(F.col("page") < F.col("stop")).select(*crawl, "page", "attempt", "reply_id")
    return landed.join(replies.select("reply_id", "body"), "reply_id").select(*crawl, "page", "attempt", "reply_id", "body")


# ---------------------------------------------------------------- master data

ENDPOINTS = {"rubrics/": "rubric", "rubrics/19/": "rubric", "rubrics/3527/": "rubric", "cities/": "city",
             "all_cities_districts/": "district"}


def newest_catalog_run(replies: DataFrame) -> DataFrame:
    """``endpoint, document`` of the newest run in which every endpoint answered, as parsed JSON.

    A run starts with a good answer of the first endpoint and lasts until the next one; retries belong to it. Answers of
    different runs are never mixed, so rubrics, cities and districts fit together.
    """
    parsed = F.when(F.col("status") == 200, F.try_parse_json("body"))
    good = replies.where(F.col("endpoint").isin(*ENDPOINTS)).withColumn("document", parsed).where("document IS NOT NULL")
    so_far = Window.orderBy("reply_id")  # a handful of documents
    runs = good.withColumn("run", F.sum((F.col("endpoint") == next(iter(ENDPOINTS))).cast("int")).over(so_far)).where("run > 0")
    whole = runs.groupBy("run").agg(F.count_distinct("endpoint").alias("n")).where(F.col("n") == len(ENDPOINTS)).agg(F.max("run").alias("run"))
    return runs.join(F.broadcast(whole), "run").groupBy("endpoint").agg(F.max_by("document", "reply_id").alias("document"))


def catalog_records(documents: DataFrame) -> DataFrame:
    """``endpoint, entity, record``: the records of arrays, of objects with ``results``, lone ones, and cities' districts."""
    document = F.col("document")
    get = lambda path, kind: F.try_variant_get(document, path, kind)
    records = F.coalesce(get("$.results", "array<variant>"), get("$", "array<variant>"), F.array(document))
    entity = F.element_at(F.create_map(*(F.lit(x) for pair in ENDPOINTS.items() for x in pair)), F.col("endpoint"))
    each = documents.select("endpoint", entity.alias("entity"), F.explode(records).alias("record"))
    nested = F.try_variant_get("record", "$.city_districts", "array<variant>")
    return each.select("endpoint", "entity", F.explode(F.when(F.col("entity") == "district", F.coalesce(nested, F.array("record")))
                                                       .otherwise(F.array("record"))).alias("record"))


# ---------------------------------------------------------------- monthly trip files

PUBLISHED = {"yellow": (2019, 2020), "green": (2019, 2020), "fhv": (2019,)}


def monthly_paths(published: dict[str, Sequence[int]] = PUBLISHED) -> list[str]:
    return [f"{service}/{service}_tripdata_{year}-{month:02d}.csv.gz"
            for service, years in published.items() for year in years for month in range(1, 13)]


def is_whole_gzip(body: bytes, block: int = 1 << 20) -> bool:
    """Whether ``body`` is an undamaged gzip file. No more than ``block`` bytes are unpacked at a time."""
    rest, unpacker = body, None
    while rest or (unpacker and not unpacker.eof):
        if unpacker is None or unpacker.eof:
            unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            out = unpacker.decompress(rest, block)
        except zlib.error:
            return False
        rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
        if not out and not rest and not unpacker.eof:
            return False
    return unpacker is not None


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = [is_whole_gzip(body.as_buffer()) for body in batch["body"]]
        yield batch.select(["site_id", "path", "attempt", "reply_id"]).filter(pa.array(whole, pa.bool_()))


def fetch_monthly_trip_files(replies: DataFrame, paths: Sequence[str], attempts: int = 4) -> DataFrame:
    """``site_id, path, attempt, reply_id, body``: the first good reply to at most ``attempts`` requests for each file.

    A reply is good if it has status 200 and an undamaged gzip file, which is kept byte for byte. Files that never arrive
    whole have no row.
    """
    wanted = replies.where(F.col("path").isin(list(paths)))
    tried = first_replies(wanted.select("site_id", "path", "reply_id", "status"), ["site_id", "path"], attempts).where("status = 200")
    bodies = wanted.where("body IS NOT NULL").select("reply_id", "body")
    whole = tried.drop("status").join(bodies, "reply_id").mapInArrow(_whole_files, "site_id long, path string, attempt int, reply_id long")
    first = whole.groupBy("site_id", "path").agg(F.min_by(F.struct("attempt", "reply_id"), "attempt").alias("r"))
    return first.select("site_id", "path", "r.*").join(bodies, "reply_id").select("site_id", "path", "attempt", "reply_id", "body")


# Columns of the table of all trips, with their types.
TRIP_COLUMNS = {
    "vendorid": "bigint", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp", "pulocationid": "bigint",
    "dolocationid": "bigint", "passenger_count": "bigint", "trip_distance": "double", "payment_type": "bigint",
    "trip_type": "bigint", "total_amount": "double", "congestion_surcharge": "double", "dispatching_base_num": "string",
    "affiliated_base_number": "string", "sr_flag": "string",
}
MOST_FIELDS = 200  # of a file


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each file as text, its columns found by their names in the header. Files are unpacked as they are read."""
    text = csv.ConvertOptions(column_types={f"f{i}": pa.string() for i in range(MOST_FIELDS)}, strings_can_be_null=True, null_values=[""])
    for batch in batches:
        for site_id, path, body in zip(*(batch[c] for c in ("site_id", "path", "body"))):
            stream, header = GzipFile(fileobj=BytesIO(body.as_buffer())), None
            if not stream.peek(1):
                continue
            for part in csv.open_csv(stream, csv.ReadOptions(autogenerate_column_names=True),
                                     csv.ParseOptions(newlines_in_values=True), text):
                if header is None and part.num_rows:
                    names = [(column[0].as_py() or "").strip().lower().lstrip("\ufeff") for column in part.columns]
                    header = {name.removeprefix("tpep_").removeprefix("lpep_"): i for i, name in enumerate(names)}
                    part = part.slice(1)
                if part.num_rows:
                    yield pa.record_batch(
                        [pa.repeat(site_id, part.num_rows), pa.repeat(path, part.num_rows),
                         *(part.column(header[c]) if c in header else pa.nulls(part.num_rows, pa.string()) for c in TRIP_COLUMNS)],
                        ["site_id", "path", *TRIP_COLUMNS])


def trip_records(files: DataFrame) -> DataFrame:
    """All records of monthly trip files, one row each, with their ``site_id``, ``path`` and ``service`` and the same types.

    Columns are found by name, whatever their order and letter case, without the prefixes that two services give their
    times. A column that a file lacks is null, as are empty fields and values that don't fit the type. Whole numbers may be
    written with a fraction of zero. Text stays as it is.
    """
    def typed(name: str, kind: str) -> Column:
        value = F.col(name)
        if kind == "bigint":
            number = value.try_cast("decimal(28,6)")
            value = F.when(number == F.floor(number), number.cast("bigint"))
        elif kind == "timestamp":
            value = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
        elif kind == "double":
            value = value.try_cast("double")
        return value.alias(name)

    raw = files.select("site_id", "path", "body").mapInArrow(
        _records, ", ".join(["site_id long", "path string", *(f"{c} string" for c in TRIP_COLUMNS)]))
    return raw.select("site_id", "path", F.split_part("path", F.lit("/"), F.lit(1)).alias("service"),
                      *(typed(c, k) for c, k in TRIP_COLUMNS.items()))
