"""Bulk catalogue writes as joins: inserts with new ids, patches, replacements, deletes, status.

Every function maps ``(table, changes)`` to the new table, or to accepted rows plus rejected
rows with an error code, so a whole batch of requests is one job. New ids continue above the
table's largest id in the batch's order, numbered without a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import is_blank, legacy_digest, parse_decimal, trim_control
from shoplens.operators import catalog, changes
from shoplens.operators.common import attach_row, with_ordinal


def run_time() -> dt.datetime:
    """The wall-clock time a job stamps on the rows it creates."""
    return dt.datetime.now().replace(microsecond=0)


def next_ids(
    table: DataFrame, rows: DataFrame, order: list[str], key: str = "id", name: str = "id", last_id: int = 0
) -> DataFrame:
    """``rows`` with ids above every existing ``key`` of ``table``, increasing in ``order``.

    They are above ``last_id`` too, the highest id ever given, whose row may be deleted by now.
    """
    top = table.agg(F.greatest(F.max(key), F.lit(last_id)).cast("bigint").alias("_top"))
    numbered = with_ordinal(rows, order, "_ord")
    return attach_row(numbered, top).withColumn(name, F.col("_top") + F.col("_ord")).drop("_top", "_ord")


def flag_first(df: DataFrame, key: Column, order: list[str], name: str = "_first") -> DataFrame:
    """Add ``name``: true for the earliest row in ``order`` of each non-null ``key``, else false.

    The earliest order per key is a grouped minimum, combined before the shuffle, joined
    back on the key. A key shared by a large share of the rows is then one partial minimum
    per task rather than one sorted window partition, and rows whose key is null take no
    part in the join. ``order`` must be unique per row.
    """
    keyed = df.withColumn("_group", key)
    firsts = keyed.where(F.col("_group").isNotNull()).groupBy("_group").agg(F.min(F.struct(*order)).alias("_earliest"))
    found = keyed.where(F.col("_group").isNotNull()).join(firsts, "_group")
    found = found.withColumn(name, F.struct(*order) == F.col("_earliest"))
    rest = keyed.where(F.col("_group").isNull()).withColumn(name, F.lit(False))
    return found.select(*df.columns, name).unionByName(rest.select(*df.columns, name))


# -- shops -------------------------------------------------------------------------------------
def ingest_shops(
    shop: DataFrame, submissions: DataFrame, seller: DataFrame, category: DataFrame, now: dt.datetime | None = None,
    last_id: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) create-shop submissions.

    Accepted rows are trimmed, get rating 0.0, run-time stamps and new ids in
    (submitted_at, submission_id) order above ``last_id``, with seller and category names attached. Rejected
    rows carry err_code 10005 and a message naming what failed.
    """
    now = now or run_time()
    subs = submissions.dropDuplicates(["submission_id"])
    fields = catalog.validate_shop_fields(subs).select("submission_id", "err_msg")
    refs = catalog.check_shop_references(subs, seller, category).select("submission_id", "reason")
    checked = subs.join(fields, "submission_id", "left").join(refs, "submission_id", "left")
    problem = F.coalesce(
        F.when(F.col("err_msg").isNotNull(), F.concat(F.lit("missing: "), F.col("err_msg"))), F.col("reason")
    )
    checked = checked.withColumn("_problem", problem)
    rejected = checked.where(F.col("_problem").isNotNull()).select(
        "submission_id", F.lit(catalog.ERR_PARAMETER).cast("int").alias("err_code"), F.col("_problem").alias("err_msg")
    )
    ok = checked.where(F.col("_problem").isNull()).drop("err_msg", "reason", "_problem")
    ok = ok.select(
        "submission_id", "submitted_at",
        *[trim_control(F.col(c)).alias(c) for c in ("name", "start_time", "end_time", "address", "icon_url")],
        F.coalesce(trim_control(F.col("tags")), F.lit("")).alias("tags"),
        "price_per_man", "latitude", "longitude", "category_id", "seller_id",
    )
    ok = next_ids(shop, ok, ["submitted_at", "submission_id"], last_id=last_id)
    sel = seller.select(F.col("id").alias("_sid"), F.col("name").alias("seller_name"))
    cat = category.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    accepted = (
        ok.join(sel, F.col("seller_id") == F.col("_sid"))
        .join(cat, F.col("category_id") == F.col("_cid"))
        .select(
            "submission_id", "id", "name", "price_per_man", "latitude", "longitude", "category_id", "tags",
            "start_time", "end_time", "address", "seller_id", "icon_url",
            F.lit(0).cast("decimal(2,1)").alias("remark_score"), "seller_name", "category_name",
            F.lit(now).cast("timestamp_ntz").alias("created_at"), F.lit(now).cast("timestamp_ntz").alias("updated_at"),
        )
    )
    return accepted, rejected


def as_shop_rows(rows: DataFrame, shop_schema: T.StructType) -> DataFrame:
    """Rows shaped as the shop table, columns in declared order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in shop_schema.fields])


def insert_with_defaults(table: DataFrame, schema: T.StructType, rows: DataFrame, order: list[str],
                         now: dt.datetime | None = None) -> DataFrame:
    """The table plus ``rows``, null or missing fields taking the column default; new ids in ``order``."""
    now = now or run_time()
    numbered = next_ids(table, rows, order)
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("id").cast(f.dataType))
        elif f.name in ("created_at", "updated_at"):
            cols.append(F.lit(now).cast(f.dataType).alias(f.name))
        else:
            present = F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)
            cols.append(F.coalesce(present, changes.column_default(f.dataType)).alias(f.name))
    return table.select(*schema.fieldNames()).unionByName(numbered.select(*cols))


def patch_rows(table: DataFrame, patches: DataFrame, parsers: dict[str, Column], key: str = "id") -> DataFrame:
    """Overwrite, per key, only the fields a patch supplies; unknown keys add nothing.

    ``patches`` has ``key`` and ``image`` (a map of column text); ``parsers`` maps each
    patchable column to an expression over ``image`` that is null when the field is absent
    or does not parse.
    """
    p = patches.select(F.col(key).alias("_key"), *[expr.alias(f"_new_{c}") for c, expr in parsers.items()])
    j = table.join(p, table[key] == F.col("_key"), "left")
    out = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in parsers else F.col(c) for c in table.columns]
    return j.select(*out)


def replace_rows(table: DataFrame, schema: T.StructType, replacements: DataFrame, key: str = "id") -> DataFrame:
    """Replace every non-key field of existing keys from the image; absent or bad values take defaults."""
    new_cols = [
        F.coalesce(changes.image_value(f.dataType, f.name), changes.column_default(f.dataType)).alias(f"_new_{f.name}")
        for f in schema.fields if f.name != key
    ]
    r = replacements.select(F.col(key).alias("_key"), *new_cols)
    j = table.join(r, table[key] == F.col("_key"), "left")
    hit = F.col("_key").isNotNull()
    out = [
        F.col(f.name) if f.name == key else F.when(hit, F.col(f"_new_{f.name}")).otherwise(F.col(f.name)).alias(f.name)
        for f in schema.fields
    ]
    return j.select(*out)


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The table without the given keys; nothing cascades."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


# -- sellers -----------------------------------------------------------------------------------
def ingest_sellers(seller: DataFrame, requests: DataFrame, order: list[str], now: dt.datetime | None = None) -> DataFrame:
    """Per request (request_id, name): accepted with a new id, rating 0.0 and enabled, or 10005 if blank."""
    now = now or run_time()
    reqs = requests.select("request_id", trim_control(F.col("name")).alias("name"), *[c for c in order if c != "request_id"])
    blank = is_blank(F.col("name"))
    ok = next_ids(seller, reqs.where(~blank), order)
    accepted = ok.select(
        "request_id", F.lit(None).cast("int").alias("err_code"), "id", "name",
        F.lit(0).cast("decimal(2,1)").alias("remark_score"), F.lit(0).alias("disabled_flag"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"), F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )
    rejected = reqs.where(blank).select(
        "request_id", F.lit(catalog.ERR_PARAMETER).cast("int").alias("err_code"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("decimal(2,1)").alias("remark_score"),
        F.lit(None).cast("int").alias("disabled_flag"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return accepted.unionByName(rejected)


def status_commands(flat: DataFrame, threshold: float = 2.0) -> DataFrame:
    """(id, disabled_flag, seq, row_idx) per seller command: disable when the rating is below ``threshold``."""
    rows = flat.where(
        (F.col("schema_name") == changes.CATALOGUE_SCHEMA) & (F.col("table_name") == "seller")
        & F.col("id").isNotNull() & (F.col("image_side") == "after")
    )
    score = parse_decimal(F.try_element_at(F.col("image"), F.lit("remark_score")), "double")
    cmds = rows.select("id", "seq", "row_idx", score.alias("_score")).where(F.col("_score").isNotNull())
    return cmds.select("id", "seq", "row_idx", F.when(F.col("_score") < threshold, 1).otherwise(0).alias("disabled_flag"))


def set_seller_status(seller: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sellers, rejected): the last command per id sets disabled_flag; unknown ids are 10005."""
    w = Window.partitionBy("id").orderBy(F.desc("seq"), F.desc("row_idx"))
    last = commands.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(
        "id", F.col("disabled_flag").alias("_flag")
    )
    updated = seller.join(last, "id", "left").select(
        *[F.coalesce(F.col("_flag"), F.col(c)).alias(c) if c == "disabled_flag" else F.col(c) for c in seller.columns]
    )
    rejected = last.join(seller.select("id"), "id", "left_anti").select(
        "id", F.lit(catalog.ERR_PARAMETER).cast("int").alias("err_code")
    )
    return updated, rejected


# -- categories and users ----------------------------------------------------------------------
def ingest_categories(category: DataFrame, requests: DataFrame, order: list[str]) -> DataFrame:
    """Per request (name, icon_url, sort): a new id, or 10005 when blank, 40001 when the name is taken.

    A name is taken when it equals an existing category name or that of an earlier accepted
    request of the batch; names compare exactly after trimming.
    """
    reqs = requests.withColumn("_name", trim_control(F.col("name")))
    blank = is_blank(F.col("name")) | is_blank(F.col("icon_url"))
    existing = category.select(F.col("name").alias("_name")).distinct().withColumn("_taken", F.lit(True))
    j = reqs.join(existing, "_name", "left")
    j = flag_first(j, F.when(~blank, F.col("_name")), order)
    err = F.when(blank, F.lit(catalog.ERR_PARAMETER)).when(
        F.col("_taken").isNotNull() | ~F.col("_first"), F.lit(catalog.ERR_NAME_TAKEN)
    )
    j = j.withColumn("err_code", err.cast("int"))
    ok = next_ids(category, j.where(F.col("err_code").isNull()), order)
    accepted = ok.select(*requests.columns, "err_code", F.col("id").cast("int").alias("id"))
    rejected = j.where(F.col("err_code").isNotNull()).select(*requests.columns, "err_code", F.lit(None).cast("int").alias("id"))
    return accepted.unionByName(rejected)


def ingest_users(app_user: DataFrame, signups: DataFrame, last_id: int = 0) -> DataFrame:
    """Per distinct sign-up: a new user with a digested password, or 10005 / 20001.

    Strings are trimmed; a blank phone, password or nickname, or a null gender, is 10005. A
    phone already registered, or taken by an earlier accepted sign-up in
    (submitted_at, signup_id) order, is 20001. The plain password is never kept.
    """
    s = signups.dropDuplicates(["signup_id"]).select(
        "signup_id", "submitted_at", *[trim_control(F.col(c)).alias(c) for c in ("telphone", "password", "nick_name")],
        "gender",
    )
    blank = is_blank(F.col("telphone")) | is_blank(F.col("password")) | is_blank(F.col("nick_name")) | F.col("gender").isNull()
    # Digested before anything else: numbering the rows writes them to the checkpoint folder.
    s = s.withColumn("_blank", blank).withColumn("password", legacy_digest(F.col("password")))
    phones = app_user.select(F.col("telphone")).distinct().withColumn("_taken", F.lit(True))
    j = s.join(phones, "telphone", "left")
    order = ["submitted_at", "signup_id"]
    j = flag_first(j, F.when(~F.col("_blank"), F.col("telphone")), order)
    err = F.when(F.col("_blank"), F.lit(catalog.ERR_PARAMETER)).when(
        F.col("_taken").isNotNull() | ~F.col("_first"), F.lit(catalog.ERR_PHONE_TAKEN)
    )
    j = j.withColumn("err_code", err.cast("int"))
    ok = next_ids(app_user, j.where(F.col("err_code").isNull()), order, last_id=last_id)
    accepted = ok.select(
        "signup_id", "err_code", "id", "telphone", "password", "nick_name", "gender"
    )
    rejected = j.where(F.col("err_code").isNotNull()).select(
        "signup_id", "err_code", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("telphone"),
        F.lit(None).cast("string").alias("password"), F.lit(None).cast("string").alias("nick_name"),
        F.lit(None).cast("int").alias("gender"),
    )
    return accepted.unionByName(rejected)
