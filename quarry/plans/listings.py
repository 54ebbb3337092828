"""Listings: crawled API pages to validated ads, their users, images and links, the overlay of an
incremental crawl on the full snapshot, the master-data dimensions and the analytic mart.

Plan shape. Pages are filtered (status 200, crawl rubrics) before the one shuffle that picks the latest
fetch of each page; each surviving body is parsed once into a variant and exploded into ads, so parsing
work is spread over pages, not concentrated per rubric. Distinct users and images are partial aggregates,
so a user with a tenth of all ads collapses map-side. Master data (rubrics, cities, districts) is a fixed
catalogue and is broadcast after a size check; the user dimension grows with the ads and is joined by
shuffle, with adaptive execution splitting a hot user.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import (
    classify_by_prefix,
    entries_to_map,
    first_or_null,
    parse_date_text,
    strict_json,
    parse_http_timestamp,
)
from quarry.operators.contracts import as_object, validate
from quarry.operators.relational import (
    DEFAULT_BROADCAST_BYTES,
    clean_attribute_name,
    filter_computed,
    overlay_increment,
    sized_broadcast,
)
from quarry.plans.listing_contract import ADVERTISEMENT, CITY, DISTRICT, RAW_AD_COLUMNS, RUBRIC
from quarry.sources.sinks import arrange_by_day

# Parent categories whose child rubrics are crawled: real estate and holiday homes.
CRAWL_PARENTS = (19, 3527)

# Rubric URL prefixes that classify an ad as a rental or a sale.
AD_TYPE_RULES = (("real-estate-to-rent", "rent"), ("real-estate-for-sale", "sale"))

# Feature types whose attribute values are codes to be replaced by their labels.
CHOICE_TYPES = ("Integer choices", "String choices")

FULL, INCREMENTAL = "full", "incremental"


# ---------------------------------------------------------------- master data

def stg_rubrics(catalog: DataFrame, parents: Sequence[int] = CRAWL_PARENTS) -> DataFrame:
    """Children of the crawled parents, one row per rubric id (catalogue copies collapse)."""
    return (
        catalog.where(F.col("parent_id").isin(list(parents)))
        .select(F.col("id").alias("rubric_id"), "name", "slug", F.col("path").alias("url"))
        .dropDuplicates(["rubric_id"])
    )


def crawl_rubric_ids(catalog: DataFrame, parents: Sequence[int] = CRAWL_PARENTS) -> DataFrame:
    return catalog.where(F.col("parent_id").isin(list(parents))).select(F.col("id").alias("rubric_id")).distinct()


def stg_rubric_features(catalog: DataFrame, parents: Sequence[int] = CRAWL_PARENTS) -> DataFrame:
    """One row per feature of each crawled rubric; choices become a code-to-label map, last key wins."""
    rubrics = (
        catalog.where(F.col("parent_id").isin(list(parents)))
        .select(F.col("id").alias("rubric_id"), "rubric_features")
        .dropDuplicates(["rubric_id"])
    )
    features = rubrics.select("rubric_id", F.inline("rubric_features"))
    return features.select(
        "rubric_id", "feature_name", "feature_verbose_name", "feature_type", "feature_type_id",
        F.coalesce(entries_to_map("feature_choices"), F.create_map().cast("map<string,string>"))
        .alias("feature_choices"),
        "filter_feature", "required", "measure_unit",
    )


def stg_cities(cities: DataFrame) -> DataFrame:
    return cities.select(F.col("id").alias("city_id"), "name", "slug", "coordinates")


def stg_districts(districts: DataFrame) -> DataFrame:
    return districts.select(
        F.col("id").alias("district_id"), "name", "slug", F.col("city.id").alias("city_id"), "post_codes",
        "coordinates",
    )


# ---------------------------------------------------------------- pages

def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch per (load, rubric, page): greatest ``fetched_at``, then ``page_id``.

    An aggregate rather than a window: each task keeps one candidate per page before the shuffle, so a
    page fetched many times costs one row of shuffle per task, not all its copies in one task.
    """
    ok = pages.where(F.col("status") == 200)
    keys = ["load", "rubric_id", "page"]
    rest = [c for c in ok.columns if c not in keys]
    best = ok.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("__best")
    )
    return best.select(*keys, "__best.*").select(*ok.columns)


def land_listing_pages(pages: DataFrame) -> DataFrame:
    """Raw page replies to land: latest successful fetch per page, body byte for byte, every rubric."""
    return latest_pages(pages).select("load", "rubric_id", "page", "fetched_at", "body")


def crawl_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest successful fetches of crawl rubrics only (pages of other rubrics are skipped)."""
    crawl = sized_broadcast(crawl_rubric_ids(catalog))
    return latest_pages(pages.join(crawl, "rubric_id", "left_semi"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once; ``results`` is the page's array of elements, null when the body has none."""
    parsed = pages.withColumn("__doc", strict_json("body"))
    return parsed.withColumn("results", F.try_variant_get(F.col("__doc"), "$.results", "array<variant>")).drop("__doc")


def page_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each parsed page's results, with its 0-based position.

    A page whose body has no results array stays as one row with a null position and its body in
    ``page_body``, so the quarantine comes from the same pass; an empty results array gives no row.
    """
    exploded = parsed.select(
        "page_id", "load", "rubric_id", "page",
        F.when(F.col("results").isNull(), F.col("body")).alias("page_body"),
        F.posexplode_outer("results").alias("position", "element"),
    )
    # Filtering on generated columns keeps the planner from re-parsing bodies for an inferred filter.
    return exploded.where(F.col("position").isNotNull() | F.col("page_body").isNotNull())


# ---------------------------------------------------------------- validation

def checked_ads(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every element of every crawl page with its contract problems and typed fields.

    Unparsable pages ride along as rows with a null position; they fail the check (no object), so valid
    ads and the quarantine both come from this one pass.
    """
    elements = page_elements(parse_pages(crawl_pages(pages, catalog)))
    return validate(elements, "element", ADVERTISEMENT, "problems", "ad")


def valid_ads(checked: DataFrame) -> DataFrame:
    """Ads that keep the contract: load, page coordinates and the 42 typed fields."""
    valid = filter_computed(checked, F.size("problems") == 0, ["load", "page_id", "rubric_id", "page", "position", "ad"])
    return valid.select(
        "load", "page_id", F.col("rubric_id").alias("page_rubric_id"), "page", "position",
        *[F.col(f"ad.{c}").alias(c) for c in RAW_AD_COLUMNS],
    )


def raw_advertisements(checked: DataFrame) -> DataFrame:
    """Valid ads of both loads with their 42 fields; an ad repeated within a load stays repeated."""
    return valid_ads(checked).select("load", *RAW_AD_COLUMNS)


def _reject_fields() -> list:
    """The rejected record as text and why it was rejected."""
    page_reason = (F.when(F.try_parse_json("page_body").isNull(), F.lit("body is not valid JSON"))
                   .otherwise(F.lit("body has no results array")))
    return [
        F.coalesce(F.col("page_body"), F.to_json("element")).alias("record"),
        F.when(F.col("page_body").isNotNull(), page_reason).otherwise(F.array_join("problems", "; ")).alias("reason"),
    ]


def rejected_ad_records(pages: DataFrame, catalog: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Invalid ads (with their position) and crawl pages whose body has no results array (position null)."""
    checked = checked if checked is not None else checked_ads(pages, catalog)
    bad = filter_computed(checked, F.size("problems") > 0,
                          ["page_id", "load", "rubric_id", "page", "position", "page_body", "element", "problems"])
    return bad.select("page_id", "load", "rubric_id", "page", F.col("position").cast("int").alias("position"), *_reject_fields())


# How the outcomes of a contract check are stored: valid ads apart from rejects, each by load and rubric.
OUTCOME_FOLDERS = ("outcome", "load", "rubric_part")


def ad_outcomes(checked: DataFrame) -> DataFrame:
    """Valid and rejected records in one table to be written by ``OUTCOME_FOLDERS``, so that one check gives both.

    A valid record has its typed fields in ``ad``, a rejected one its text and reason in ``reject``.
    """
    valid = F.size("problems") == 0
    return checked.select(
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"), "load",
        F.when(valid, F.col("ad.rubric")).otherwise(F.col("rubric_id")).alias("rubric_part"),
        "page_id", "rubric_id", "page", "position", F.when(valid, F.col("ad")).alias("ad"),
        F.when(~valid, F.struct(*_reject_fields())).alias("reject"))


def stored_ads(outcomes: DataFrame) -> DataFrame:
    """The valid ads of stored outcomes, as :func:`valid_ads` returns them; no file of rejects is read."""
    return outcomes.where("outcome = 'valid'").select(
        "load", "page_id", F.col("rubric_id").alias("page_rubric_id"), "page", "position",
        *[F.col(f"ad.{c}").alias(c) for c in RAW_AD_COLUMNS])


def stored_rejects(outcomes: DataFrame) -> DataFrame:
    """The rejects of stored outcomes, as :func:`rejected_ad_records` returns them."""
    return outcomes.where("outcome = 'rejected'").select(
        "page_id", "load", "rubric_id", "page", F.col("position").cast("int").alias("position"), "reject.*")


# ---------------------------------------------------------------- extracts of valid ads

def listing_users(ads: DataFrame) -> DataFrame:
    """Distinct embedded users per load; two versions of one user are two rows."""
    users = ads.select("load", "user.*").distinct()
    return users.select(
        "load", F.col("id").alias("user_id"), "phone", "name",
        parse_date_text("joined").alias("registration_date"), "has_email", "verified", "type_new",
    )


def listing_images(ads: DataFrame) -> DataFrame:
    """Distinct image records per load over the ads' image lists."""
    images = ads.select("load", F.inline("images")).distinct()
    return images.select(
        "load", F.col("id").alias("image_id"), F.col("url").alias("compressed_url"),
        F.col("orig").alias("original_url"), "is_flatplan",
    )


def listing_image_links(ads: DataFrame) -> DataFrame:
    """``(image_id, advertisement_id)`` per image of each ad, duplicates kept."""
    return ads.select("load", F.explode("images.id").alias("image_id"), F.col("id").alias("advertisement_id"))


CLEAN_AD_COLUMNS = [
    "advertisement_id", "title", "slug", "rubric_id", "description", "city_id", "price", "hit_count",
    "phone_hitcount", "currency", "created_dt", "raise_dt", "owner_advert_count", "phone_hide", "coordinates",
    "zoom", "negotiable_price", "exchange", "imei_checked", "price_description", "in_top", "in_premium",
    "is_editable", "is_favorite", "video_link", "cloudinary_video", "all_images", "templated_title",
    "credit_type", "credit_attrs", "credit_link", "virtual_tour_link", "price_short", "flatplan",
    "is_carcheck", "new_in_stock_label", "new_to_order_label", "price_from", "user_id", "district_id",
]


def clean_advertisements(ads: DataFrame) -> DataFrame:
    """Valid ads with ids renamed, user and first district as keys, nested users/images/districts dropped.

    Fields that ``ads`` was trimmed of stay out of the result.
    """
    renamed = ads.select(
        "*",
        F.col("id").alias("advertisement_id"), F.col("rubric").alias("rubric_id"), F.col("city").alias("city_id"),
        F.col("user.id").alias("user_id"), first_or_null("city_districts").alias("district_id"),
    )
    return renamed.select("load", *[c for c in [*CLEAN_AD_COLUMNS, "attrs"] if c in renamed.columns])


# ---------------------------------------------------------------- overlay of the increment on the snapshot

def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("load") == FULL).drop("load"), df.where(F.col("load") == INCREMENTAL).drop("load")


def core_advertisement(clean: DataFrame) -> DataFrame:
    """Increment over snapshot by advertisement id; creation and raise dates parsed to instants."""
    full, inc = _split(clean.drop("attrs"))
    current = overlay_increment(full, inc, "advertisement_id")
    return current.withColumns({
        "created_dt": parse_http_timestamp("created_dt"),
        "raise_dt": parse_http_timestamp("raise_dt"),
    })


def core_user(users: DataFrame) -> DataFrame:
    full, inc = _split(users)
    return overlay_increment(full, inc, "user_id")


def core_image(images: DataFrame) -> DataFrame:
    full, inc = _split(images)
    return overlay_increment(full, inc, "image_id")


def core_image_links(links: DataFrame) -> DataFrame:
    """Set union of both loads' pairs, so an increment never removes a link."""
    return links.select("image_id", "advertisement_id").distinct()


# ---------------------------------------------------------------- mart

MART_COLUMNS = [
    "advertisement_id", "advertisement_type", "created_time", "published_time", "title", "description", "price",
    "hit_count", "city_id", "city_name", "district_id", "district_name", "rubric_id", "rubric_name",
    "rubric_url", "user_id", "user_name", "user_registration_date",
]

# Fields of an ad from which the mart is made.
MART_FIELDS = [
    "id", "rubric", "city", "user", "city_districts", "title", "description", "price", "hit_count", "created_dt", "raise_dt",
]


# Versions of a user up to which each of them is joined to the user's ads before these are arranged for a write.
FEW_VERSIONS = 4


def analytic_advertisement(
    core_ads: DataFrame, cities: DataFrame, rubrics: DataFrame, users: DataFrame, districts: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Current ads joined to city, rubric, user and district; a row unmatched in any is dropped.

    An ad has a row for each version of its user. ``arrange`` shuffles and sorts the rows for a write. An agency with
    thousands of ads and versions has millions of rows, so its ads are arranged once each and repeated where they lie.
    """
    c = sized_broadcast(cities.select("city_id", F.col("name").alias("city_name")))
    r = sized_broadcast(rubrics.select("rubric_id", F.col("name").alias("rubric_name"), F.col("url").alias("rubric_url")))
    d = sized_broadcast(districts.select("district_id", F.col("name").alias("district_name")))
    u = users.select("user_id", F.col("name").alias("user_name"), F.col("registration_date").alias("user_registration_date"))
    ads = core_ads.join(c, "city_id").join(r, "rubric_id").join(d, "district_id")
    if arrange is None:
        return _mart_rows(ads.join(u, "user_id"))
    many = u.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FEW_VERSIONS).select("user_id")
    versions = u.join(many, "user_id", "left_semi")
    # Summed up, as Spark's estimate is that of all ads.
    size = versions.agg(F.sum(F.coalesce(F.octet_length("user_name"), F.lit(0)) + 64)).first()[0]
    if (size or 0) > DEFAULT_BROADCAST_BYTES:
        return arrange(_mart_rows(ads.join(u, "user_id")))
    once = u.join(many, "user_id", "left_anti").unionByName(many, allowMissingColumns=True)
    return _repeat_per_version(arrange(_mart_rows(ads.join(once, "user_id"))), versions)


def _repeat_per_version(arranged: DataFrame, versions: DataFrame) -> DataFrame:
    """Repeat the rows of users in ``versions`` for each version, without a shuffle and in the order they have.

    The optimizer drops a sort below a join, but not below an observation.
    """
    details = ["user_name", "user_registration_date"]
    v = F.broadcast(versions.select(F.col("user_id").alias("__id"), F.struct(*details).alias("__version")))
    placed = arranged.observe("arranged_ads", F.count(F.lit(1)).alias("rows"))
    return placed.join(v, F.col("user_id") == F.col("__id"), "left").withColumns({
        c: F.when(F.col("__id").isNotNull(), F.col("__version")[c]).otherwise(F.col(c)) for c in details
    }).drop("__id", "__version")


def _mart_rows(joined: DataFrame) -> DataFrame:
    return joined.select(
        "advertisement_id",
        classify_by_prefix("rubric_url", AD_TYPE_RULES, "other").alias("advertisement_type"),
        F.col("created_dt").alias("created_time"), F.col("raise_dt").alias("published_time"),
        "title", "description", "price", "hit_count", "city_id", "city_name", "district_id", "district_name",
        "rubric_id", "rubric_name", "rubric_url", "user_id", "user_name", "user_registration_date",
    )


def by_creation_day(mart: DataFrame) -> DataFrame:
    """Arrange the mart for a write by creation day, clustered by city and rubric name."""
    return arrange_by_day(mart, "created_time", "created_day", ["city_name", "rubric_name"])


def price_and_popularity(mart: DataFrame) -> DataFrame:
    """Ads, mean price and total views per city and listing type."""
    return mart.groupBy("city_name", "advertisement_type").agg(
        F.count(F.lit(1)).alias("ads"), F.avg("price").alias("avg_price"),
        F.sum("hit_count").cast("bigint").alias("total_hits"),
    )


# ---------------------------------------------------------------- attributes

def _highest_record_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id: the record on the highest page number, then the highest position in the page.

    A ``max_by`` aggregate, combined in each task before the shuffle, so many copies of one id stay cheap.
    """
    rest = [c for c in df.columns if c != id_col]
    order = ["page", "position"] + (["page_id"] if "page_id" in df.columns else [])  # page_id: repeatable ties
    best = df.groupBy(id_col).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("__best"))
    return best.select(id_col, "__best.*").select(*df.columns)


def latest_ad_per_id(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Last record of each ad id in the full crawl, by page number then position; any element with an integer id."""
    elements = page_elements(parse_pages(crawl_pages(pages.where(F.col("load") == FULL), catalog)))
    obj = elements.withColumn("__obj", as_object(F.col("element")))
    ided = obj.where(F.schema_of_variant(F.col("__obj")["id"]) == "BIGINT").select(
        F.try_variant_get(F.col("__obj")["id"], "$", "bigint").alias("advertisement_id"),
        F.col("page").cast("int").alias("page"), F.col("position").cast("int").alias("position"),
        F.when(F.schema_of_variant(F.col("__obj")["hit_count"]) == "BIGINT",
               F.try_variant_get(F.col("__obj")["hit_count"], "$", "bigint")).alias("hit_count"),
        "page_id",
    )
    return _highest_record_per_id(ided, "advertisement_id").drop("page_id")


def decoded_attributes_long(ads: DataFrame, features: DataFrame, keep_bare: bool = False) -> DataFrame:
    """Per full-load ad (its last record), one row per attribute with choice codes replaced by labels.

    The feature table is a catalogue (rubrics x features), broadcast after a size check; codes are looked
    up in the feature's choice map, so an unknown code gives null and non-choice types pass through. With
    ``keep_bare`` an ad without attributes has one row, with a null attribute.
    """
    full = ads.where(F.col("load") == FULL).select(
        F.col("id").alias("advertisement_id"), F.col("rubric").alias("rubric_id"), "page", "position", "page_id",
        "attrs",
    )
    last = _highest_record_per_id(full, "advertisement_id").drop("page_id")
    entries = last.select("advertisement_id", "rubric_id", (F.explode_outer if keep_bare else F.explode)("attrs")
                          .alias("raw_name", "raw_value"))
    f = sized_broadcast(
        features.select("rubric_id", F.col("feature_name").alias("raw_name"), "feature_type", "feature_choices")
    )
    decoded = entries.join(f, ["rubric_id", "raw_name"], "left")
    value = F.when(F.col("feature_type").isin(list(CHOICE_TYPES)),
                   F.try_element_at(F.col("feature_choices"), F.col("raw_value"))).otherwise(F.col("raw_value"))
    return decoded.select(
        "advertisement_id", "rubric_id", clean_attribute_name(F.col("raw_name")).alias("attribute"),
        value.alias("value"),
    )


def attribute_columns(names: Sequence[str]) -> dict[str, str]:
    """A column for each attribute name, none of them equal but for case to another or to the id columns.

    In code-point order, the first of several such names keeps it; the others get ``_2``, ``_3`` and so on, the first
    that is free. An empty name becomes ``unnamed``.
    """
    columns, used = {}, {"advertisement_id", "rubric_id"}
    given = {n.lower() for n in names}
    for name in sorted(names):
        column, k = name or "unnamed", 1
        while column.lower() in used or (column != name and column.lower() in given):
            k += 1
            column = f"{name or 'unnamed'}_{k}"
        columns[name] = column
        used.add(column.lower())
    return columns


def advertisement_attributes(decoded: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Wide attributes: one row per ad and one column for each attribute in ``columns`` (see :func:`attribute_columns`).

    Attributes are null where an ad has none. An ad's attributes become one small map (bounded by the attributes of one
    ad) and are read out by name, so the width is a projection rather than a pivot over the whole table.
    """
    named = F.when(F.col("attribute").isNotNull(), F.struct("attribute", "value"))  # null for an ad without attributes
    per_ad = decoded.groupBy("advertisement_id", "rubric_id").agg(F.collect_list(named).alias("__attrs"))
    return per_ad.select("advertisement_id", "rubric_id",
                         *[_attribute_value("__attrs", n).alias(c) for n, c in columns.items()])


def _attribute_value(entries: str, name: str):
    return F.get(F.filter(entries, lambda x: x["attribute"] == name), 0)["value"]


# ---------------------------------------------------------------- master data from the web API

def masterdata(records: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Validated ``rubric``, ``city`` and ``district`` tables from variant records, and the rejected ones with their reasons.

    ``records`` needs ``endpoint``, ``entity`` and ``record``. Records listed by several endpoints appear once.
    """
    valid, rejected = {}, None
    for entity, contract in {"rubric": RUBRIC, "city": CITY, "district": DISTRICT}.items():
        checked = validate(records.where(F.col("entity") == entity), "record", contract, "problems", "typed")
        valid[entity] = filter_computed(checked, F.size("problems") == 0, ["typed"]).select("typed.*").dropDuplicates(["id"])
        bad = filter_computed(checked, F.size("problems") > 0).select(
            "entity", "endpoint", F.to_json("record").alias("record"), F.array_join("problems", "; ").alias("reason"))
        rejected = bad if rejected is None else rejected.unionByName(bad)
    valid["rubric"] = valid["rubric"].withColumn("is_service_rubric", F.coalesce("is_service_rubric", F.lit(False)))
    return valid, rejected


# ---------------------------------------------------------------- crawl reconciliation

def listing_load_report(pages: DataFrame, catalog: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Per load and crawl rubric: fetches, failed fetches, pages, unparsable pages, ads, valid, rejected.

    Fetches and pages are counted without their bodies; everything else comes from one contract check.
    """
    crawl = sized_broadcast(crawl_rubric_ids(catalog))
    fetched = pages.join(crawl, "rubric_id", "left_semi").groupBy("load", "rubric_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum((F.col("status") != 200).cast("bigint")).alias("failed_fetches"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("page"))).alias("pages"),
    )
    checked = checked if checked is not None else checked_ads(pages, catalog)
    is_ad, valid = F.col("position").isNotNull(), F.size("problems") == 0
    outcome = checked.groupBy("load", "rubric_id").agg(
        F.count_if(~is_ad).alias("unparsable_pages"), F.count_if(is_ad).alias("ads"),
        F.count_if(is_ad & valid).alias("valid_ads"), F.count_if(is_ad & ~valid).alias("rejected_ads"),
        F.count_distinct(F.when(valid, F.col("ad.id"))).alias("distinct_valid_ids"),
    )
    counted = ["unparsable_pages", "ads", "valid_ads", "rejected_ads", "distinct_valid_ids"]
    return fetched.join(outcome, ["load", "rubric_id"], "left").fillna(0, counted).select(
        "load", "rubric_id", "fetches", "failed_fetches", "pages", *counted)


# ---------------------------------------------------------------- price changes

PRICE_FIELDS = ["id", "rubric", "city", "title", "price", "page", "position", "page_id"]


def listing_price_changes(ads: DataFrame) -> DataFrame:
    """Ads whose price differs between the full and the incremental crawl, each by its last record of either."""
    def last(load: str) -> DataFrame:
        return _highest_record_per_id(ads.where(F.col("load") == load).select(*PRICE_FIELDS), "id")

    old = last(FULL).select("id", F.col("price").alias("old_price"))
    return last(INCREMENTAL).join(old, "id").where(F.col("price") != F.col("old_price")).select(
        F.col("id").alias("advertisement_id"), F.col("rubric").alias("rubric_id"), F.col("city").alias("city_id"), "title",
        "old_price", F.col("price").alias("new_price"),
        F.try_divide(100 * (F.col("price") - F.col("old_price")), F.col("old_price")).alias("change_percent"))


# ---------------------------------------------------------------- price per area

AREA_FIELDS = ["id", "rubric", "city", "price", "attrs", "page", "position", "page_id"]


def price_per_square_metre(ads: DataFrame, cities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Median price per square metre of each city and rubric, over the current record of every ad.

    An ad's record of the incremental crawl is the current one, if there is any. Ads without a positive area or a known
    city are left out. Equal prices are counted first and the median is found by running counts, so a group of any size
    needs no more memory than a sort.
    """
    newest = F.struct(F.col("load") == INCREMENTAL, "page", "position", "page_id")
    current = ads.groupBy("id").agg(F.max_by(F.struct("rubric", "city", "price", "attrs"), newest).alias("r")).select("r.*")
    area = F.col("attrs")["attrs__area"]
    number = F.when(area.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), area.try_cast("double"))
    group = ["city_id", "rubric_id"]
    counted = (current.select(F.col("city").alias("city_id"), F.col("rubric").alias("rubric_id"), "price", number.alias("area"))
               .where("area > 0").groupBy(*group, (F.col("price") / F.col("area")).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("value"))
    totals = counted.groupBy(*group).agg(F.sum("n").alias("ads"))
    placed = counted.withColumn("upto", upto).join(totals, group)
    middle = [F.floor((F.col("ads") - k) / 2) for k in (1, 0)]  # places of the two middle values, from 0
    holds = [((F.col("upto") - F.col("n") <= at) & (at < F.col("upto"))).cast("int") for at in middle]
    medians = placed.withColumn("times", holds[0] + holds[1]).where("times > 0").groupBy(*group, "ads").agg(
        (F.sum(F.col("value") * F.col("times")) / 2).alias("median_price_per_m2"))
    city_names = sized_broadcast(cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name")))
    rubric_names = sized_broadcast(
        catalog.select(F.col("id").alias("rubric_id"), F.col("name").alias("rubric_name")).dropDuplicates(["rubric_id"]))
    return medians.join(city_names, "city_id").join(rubric_names, "rubric_id", "left").select(
        "city_id", "city_name", "rubric_id", "rubric_name", "ads", "median_price_per_m2")
