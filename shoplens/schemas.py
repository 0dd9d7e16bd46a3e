"""Declared schemas of every table the package reads or writes. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP = _struct(
    ("id", _L), ("created_at", TS), ("updated_at", TS), ("name", _S), ("remark_score", T.DecimalType(2, 1)),
    ("price_per_man", _I), ("latitude", T.DecimalType(10, 6)), ("longitude", T.DecimalType(10, 6)),
    ("category_id", _I), ("tags", _S), ("start_time", _S), ("end_time", _S), ("address", _S),
    ("seller_id", _L), ("icon_url", _S),
)
SELLER = _struct(
    ("id", _L), ("name", _S), ("created_at", TS), ("updated_at", TS), ("remark_score", T.DecimalType(2, 1)),
    ("disabled_flag", _I),
)
CATEGORY = _struct(
    ("id", _I), ("created_at", TS), ("updated_at", TS), ("name", _S), ("icon_url", _S), ("sort", _I),
)
APP_USER = _struct(
    ("id", _L), ("created_at", TS), ("updated_at", TS), ("telphone", _S), ("password", _S), ("nick_name", _S),
    ("gender", _I),
)
RECOMMEND = _struct(("user_id", _L), ("shop_ids", _S))
BEHAVIOR = _struct(("user_id", _L), ("shop_id", _L), ("rating", _I))
CLICK_SAMPLE = _struct(
    ("user_id", _L), ("age", _I), ("gender", _S), ("shop_id", _L), ("remark_score", T.DoubleType()),
    ("price_per_man", _I), ("is_click", _I),
)
SEARCH_REQUEST = _struct(
    ("request_id", _L), ("requested_at", TS), ("longitude", T.DecimalType(10, 6)), ("latitude", T.DecimalType(10, 6)),
    ("keyword", _S), ("orderby", _I), ("category_id", _I), ("tags", _S),
)
_IMAGE = T.ArrayType(_struct(("name", _S), ("value", _S)))
CHANGE_ENTRY = _struct(
    ("seq", _L), ("executed_at", TS), ("schema_name", _S), ("table_name", _S), ("event_type", _S),
    ("rows", T.ArrayType(_struct(("before", _IMAGE), ("after", _IMAGE)))),
)
SHOP_SUBMISSION = _struct(
    ("submission_id", _L), ("submitted_at", TS), ("name", _S), ("price_per_man", _I),
    ("latitude", T.DecimalType(10, 6)), ("longitude", T.DecimalType(10, 6)), ("category_id", _I), ("tags", _S),
    ("start_time", _S), ("end_time", _S), ("address", _S), ("seller_id", _L), ("icon_url", _S),
)
SIGNUP = _struct(
    ("signup_id", _L), ("submitted_at", TS), ("telphone", _S), ("password", _S), ("nick_name", _S), ("gender", _I),
)
NEARBY_REQUEST = _struct(
    ("request_id", _L), ("requested_at", TS), ("longitude", T.DecimalType(10, 6)), ("latitude", T.DecimalType(10, 6)),
    ("radius_m", _I),
)
LEXICON = _struct(("term", _S), ("canonical", _S), ("category_id", _I))

# The search document: one row per shop that joins its category and seller.
SEARCH_DOCUMENT = _struct(
    ("id", _L), ("name", _S), ("tags", _S), ("location", _S), ("remark_score", T.DoubleType()),
    ("price_per_man", _I), ("category_id", _I), ("category_name", _S), ("seller_id", _L),
    ("seller_remark_score", T.DoubleType()), ("seller_disabled_flag", _I),
)

TABLES: dict[str, T.StructType] = {
    "shop": SHOP,
    "seller": SELLER,
    "category": CATEGORY,
    "app_user": APP_USER,
    "recommend": RECOMMEND,
    "behavior": BEHAVIOR,
    "click_sample": CLICK_SAMPLE,
    "search_request": SEARCH_REQUEST,
    "change_entry": CHANGE_ENTRY,
    "shop_submission": SHOP_SUBMISSION,
    "signup": SIGNUP,
    "lexicon": LEXICON,
    "panel_rating": BEHAVIOR,
    "nearby_request": NEARBY_REQUEST,
}

# Key column of each catalogue table, used by lookups, upserts and change routing.
KEYS = {"shop": "id", "seller": "id", "category": "id", "app_user": "id", "recommend": "user_id"}
