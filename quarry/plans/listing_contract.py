"""The listing API's record contracts: advertisement, user, image, coordinates and video.

Field names, types and which fields may be absent or null are those the listing API publishes for an
advertisement, written in the order the API documents them. ``optional=True`` marks fields that may be
absent or null; every other field is required and non-null.
"""

from __future__ import annotations

from quarry.operators.contracts import Field, ListOf, Record

# Map coordinates of an advertisement, city or district.
COORDINATES = Record("coordinates", (
    Field("latitude", "double"),
    Field("longitude", "double"),
))

# A video attached to an advertisement.
CLOUDINARY_VIDEO = Record("cloudinary_video", (
    Field("id", "string", optional=True),
    Field("format", "string", optional=True),
    Field("duration", "double", optional=True),
))

# The user who posted an advertisement, embedded in it.
USER = Record("user", (
    Field("id", "long"),
    Field("phone", "string", optional=True),
    Field("name", "string"),
    Field("joined", "string"),
    Field("has_email", "boolean"),
    Field("verified", "boolean"),
    Field("type_new", "boolean", optional=True),
))

# One image of an advertisement.
IMAGE = Record("image", (
    Field("id", "long"),
    Field("url", "string"),
    Field("orig", "string"),
    Field("is_flatplan", "boolean"),
))

# The 42 fields of an advertisement.
ADVERTISEMENT = Record("advertisement", (
    Field("id", "long"),
    Field("title", "string"),
    Field("slug", "string"),
    Field("rubric", "long"),
    Field("description", "string"),
    Field("city", "long"),
    Field("city_districts", ListOf("long")),
    Field("user", USER),
    Field("images", ListOf(IMAGE)),
    Field("attrs", "map"),
    Field("price", "double"),
    Field("hit_count", "long"),
    Field("phone_hitcount", "long"),
    Field("currency", "string"),
    Field("created_dt", "string"),
    Field("raise_dt", "string"),
    Field("owner_advert_count", "long"),
    Field("phone_hide", "boolean"),
    Field("coordinates", COORDINATES, optional=True),
    Field("zoom", "long", optional=True),
    Field("negotiable_price", "boolean"),
    Field("exchange", "boolean"),
    Field("imei_checked", "boolean"),
    Field("price_description", "string", optional=True),
    Field("in_top", "boolean"),
    Field("in_premium", "boolean"),
    Field("is_editable", "boolean"),
    Field("is_favorite", "boolean"),
    Field("video_link", "string", optional=True),
    Field("cloudinary_video", CLOUDINARY_VIDEO, optional=True),
    Field("all_images", ListOf("string")),
    Field("templated_title", "string"),
    Field("credit_type", "string", optional=True),
    Field("credit_attrs", "string", optional=True),
    Field("credit_link", "string", optional=True),
    Field("flatplan", "boolean"),
    Field("virtual_tour_link", "string", optional=True),
    Field("is_carcheck", "boolean"),
    Field("new_in_stock_label", "boolean"),
    Field("new_to_order_label", "boolean"),
    Field("price_from", "boolean"),
    Field("price_short", "string", optional=True),
))

# Column order of validated advertisements: ids and counts, price, text, flags, nested records.
RAW_AD_COLUMNS = [
    "id", "rubric", "city", "hit_count", "phone_hitcount", "owner_advert_count", "zoom", "price", "title",
    "slug", "description", "currency", "created_dt", "raise_dt", "templated_title", "price_description",
    "video_link", "credit_type", "credit_attrs", "credit_link", "virtual_tour_link", "price_short",
    "phone_hide", "negotiable_price", "exchange", "imei_checked", "in_top", "in_premium", "is_editable",
    "is_favorite", "flatplan", "is_carcheck", "new_in_stock_label", "new_to_order_label", "price_from",
    "user", "coordinates", "cloudinary_video", "city_districts", "images", "all_images", "attrs",
]

# One choice of a feature: a code and its label.
CHOICE = Record("choice", (
    Field("key", "string"),
    Field("value", "string"),
))

# A feature (attribute) of a rubric.
RUBRIC_FEATURE = Record("rubric_feature", (
    Field("feature_name", "string"),
    Field("feature_verbose_name", "string"),
    Field("feature_type", "string"),
    Field("feature_type_id", "long"),
    Field("feature_choices", ListOf(CHOICE)),
    Field("filter_feature", "boolean"),
    Field("required", "boolean"),
    Field("measure_unit", "string", optional=True),
))

# A listing category ("rubric"); is_service_rubric may be absent and then means false.
RUBRIC = Record("rubric", (
    Field("id", "long"),
    Field("name", "string"),
    Field("slug", "string"),
    Field("path", "string"),
    Field("has_children", "boolean"),
    Field("rubric_features", ListOf(RUBRIC_FEATURE)),
    Field("img", "string", optional=True),
    Field("is_job_rubric", "boolean"),
    Field("is_escort_rubric", "boolean"),
    Field("auto_title", "boolean"),
    Field("is_adult_rubric", "boolean"),
    Field("is_animals_rubric", "boolean"),
    Field("is_virtual_tour_rubric", "boolean"),
    Field("is_realestate_rubric", "boolean"),
    Field("is_iphone_rubric", "boolean"),
    Field("exchange_possible", "boolean"),
    Field("price_required", "boolean"),
    Field("can_phone_hide", "boolean"),
    Field("absolute_url", "string"),
    Field("adv_count", "long"),
    Field("parent_id", "long", optional=True),
    Field("flatplan_enabled", "boolean"),
    Field("posting_allowed_error", "string", optional=True),
    Field("breadcrumbs", ListOf("string")),
    Field("rubric_type", "long"),
    Field("rubric_type_slug", "string"),
    Field("is_delivery_rubric", "boolean"),
    Field("is_shop_delivery_rubric", "boolean"),
    Field("auction_enabled", "boolean"),
    Field("cloudinary_video_enabled", "boolean"),
    Field("imei_check_enabled", "boolean"),
    Field("is_carcheck", "boolean"),
    Field("is_service_rubric", "boolean", optional=True),
))

# A city.
CITY = Record("city", (
    Field("name", "string"),
    Field("id", "long"),
    Field("slug", "string"),
    Field("coordinates", COORDINATES),
))

# A district of a city.
DISTRICT = Record("district", (
    Field("name", "string"),
    Field("city", CITY),
    Field("id", "long"),
    Field("slug", "string"),
    Field("post_codes", ListOf("long")),
    Field("coordinates", COORDINATES),
))
