"""Catalogue reads and checks: counts, listings, pages, lookups, validation and reference checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank, legacy_digest, trim_control
from shoplens.operators.common import with_ordinal

# Error codes kept from the service: missing user, bad parameter, duplicate phone,
# failed login and duplicate category name.
ERR_NOT_FOUND = 10001
ERR_PARAMETER = 10005
ERR_PHONE_TAKEN = 20001
ERR_LOGIN = 20002
ERR_NAME_TAKEN = 40001

SHOP_STRINGS = ["name", "tags", "start_time", "end_time", "address", "icon_url"]
# Required fields of a create-shop request, in reporting order.
# Pages up to this row are read from the top.
FIRST_ROWS = 10_000
SHOP_NOT_BLANK = ["name", "start_time", "end_time", "address", "icon_url"]
SHOP_NOT_NULL = ["price_per_man", "latitude", "longitude", "category_id", "seller_id"]


def entity_counts(app_user: DataFrame, shop: DataFrame, category: DataFrame, seller: DataFrame) -> DataFrame:
    """One row with the four table counts of the admin dashboard."""
    parts = [
        app_user.agg(F.count(F.lit(1)).alias("user_count")).withColumn("_one", F.lit(1)),
        shop.agg(F.count(F.lit(1)).alias("shop_count")).withColumn("_one", F.lit(1)),
        category.agg(F.count(F.lit(1)).alias("category_count")).withColumn("_one", F.lit(1)),
        seller.agg(F.count(F.lit(1)).alias("seller_count")).withColumn("_one", F.lit(1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(F.broadcast(p), "_one")
    return out.select("user_count", "shop_count", "category_count", "seller_count")


def category_listing(category: DataFrame) -> DataFrame:
    """Categories in display order (sort descending, then id) with their position.

    The category table is a small fixed dimension, so one ordered window over it is cheap.
    """
    w = Window.orderBy(F.desc("sort"), "id")
    return category.select(F.row_number().over(w).cast("int").alias("pos"), "id", "name", "icon_url", "sort")


def category_page(category: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of categories in display order with page totals."""
    ordered = category.select("id", "name", "icon_url", "sort", (-F.col("sort").cast("bigint")).alias("_place"))
    paged = paginate(ordered, ["_place", "id"], page, size)
    return paged.select("pos", "id", "name", "icon_url", "sort", "total_rows", "total_pages")


def paginate(df: DataFrame, order: list[str], page: int = 1, size: int = 20) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` in ``order`` with pos, total_rows and total_pages.

    For the first pages an ordered limit keeps the rows up to the page, and the numbering window
    runs on these. A later page is found by numbering the keys of all rows in parallel, so no
    task holds the pages before it. The total is a separate count attached as a one-row
    broadcast. ``order`` must be unique per row.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    skip = (page - 1) * size
    if skip + size <= FIRST_ROWS:
        head = df.orderBy(*order).limit(skip + size)
        rows = head.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint")).where(F.col("pos") > skip)
    else:
        keys = with_ordinal(df.select(*order), order, "pos").where(F.col("pos").between(skip + 1, skip + size))
        rows = df.join(F.broadcast(keys), order)
    totals = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint").alias("total_pages")
    )
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def shop_page(shop: DataFrame, seller: DataFrame, category: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of shops by id with seller and category structs and page totals."""
    paged = paginate(shop.select("id", "name", "seller_id", "category_id"), ["id"], page, size)
    sel = seller.select(F.col("id").alias("_sid"), F.struct("id", "name", "disabled_flag").alias("seller"))
    cat = category.select(F.col("id").alias("_cid"), F.struct("id", "name").alias("category"))
    out = paged.join(sel, paged.seller_id == F.col("_sid"), "left").join(
        cat, paged.category_id == F.col("_cid"), "left"
    )
    return out.select("pos", "id", "name", "seller", "category", "total_rows", "total_pages")


def seller_page(seller: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of sellers by id with page totals."""
    paged = paginate(seller.select("id", "name", "remark_score", "disabled_flag"), ["id"], page, size)
    return paged.select("pos", "id", "name", "remark_score", "disabled_flag", "total_rows", "total_pages")


def lookup_records(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """(key, found, record): the row of ``table`` with each distinct key of ``keys``, null where there is none.

    Both have the column ``key``, unique in ``table``; a null key is not looked up.
    """
    records = table.where(F.col(key).isNotNull()).select(F.col(key), F.struct(*table.columns).alias("record"))
    found = keys.select(key).where(F.col(key).isNotNull()).distinct().join(records, key, "left")
    return found.select(key, F.col("record").isNotNull().alias("found"), "record")


def lookup_users(app_user: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe ``user_id``: found flag and public fields, or error 10001. No password digest."""
    users = app_user.select(F.col("id").alias("user_id"), "telphone", "nick_name", "gender", F.lit(True).alias("_hit"))
    out = probes.select("user_id").distinct().join(users, "user_id", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select(
        "user_id", found.alias("found"), "telphone", "nick_name", "gender",
        F.when(~found, F.lit(ERR_NOT_FOUND)).cast("int").alias("err_code"),
    )


def trim_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null-safe removal of leading and trailing U+0000..U+0020 from each listed column."""
    return df.select(*[trim_control(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def password_digests(signup: DataFrame) -> DataFrame:
    """(signup_id, digest) for each distinct sign-up with a password; trimmed before digesting."""
    rows = signup.dropDuplicates(["signup_id"]).where(F.col("password").isNotNull())
    return rows.select("signup_id", legacy_digest(trim_control(F.col("password"))).alias("digest"))


def required_failures(blank_checked: list[str], null_checked: list[str]) -> Column:
    """Comma-joined names of failing fields (blank checks first), or null when all pass."""
    fails = [F.when(is_blank(F.col(c)), F.lit(c)) for c in blank_checked]
    fails += [F.when(F.col(c).isNull(), F.lit(c)) for c in null_checked]
    joined = F.array_join(F.array_compact(F.array(*fails)), ",")
    return F.when(joined != "", joined)


def validate_shop_fields(submissions: DataFrame) -> DataFrame:
    """(submission_id, valid, err_msg) per distinct create-shop submission."""
    rows = submissions.dropDuplicates(["submission_id"])
    msg = required_failures(SHOP_NOT_BLANK, SHOP_NOT_NULL)
    return rows.select("submission_id", msg.isNull().alias("valid"), msg.alias("err_msg"))


def check_shop_references(submissions: DataFrame, seller: DataFrame, category: DataFrame) -> DataFrame:
    """(submission_id, err_code, reason): first failing check of seller existence, state, then category."""
    rows = submissions.dropDuplicates(["submission_id"]).where(
        F.col("seller_id").isNotNull() & F.col("category_id").isNotNull()
    )
    sel = seller.select(F.col("id").alias("_sid"), F.col("disabled_flag").alias("_disabled"))
    cat = category.select(F.col("id").alias("_cid"))
    j = rows.join(sel, rows.seller_id == F.col("_sid"), "left").join(
        cat, rows.category_id == F.col("_cid"), "left"
    )
    reason = (
        F.when(F.col("_sid").isNull(), F.lit("seller missing"))
        .when(F.col("_disabled") == 1, F.lit("seller disabled"))
        .when(F.col("_cid").isNull(), F.lit("category missing"))
    )
    return j.select(
        "submission_id", F.when(reason.isNotNull(), F.lit(ERR_PARAMETER)).cast("int").alias("err_code"),
        reason.alias("reason"),
    )


def match_users(app_user: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (probe_id, telphone, password as given): the matching user id, or an error code.

    A match needs an equal phone and a stored digest equal to the digest of the given
    password. Blank phone or password is 10005; no match is 20002. The digest is not returned.
    """
    p = probes.select(
        "probe_id", "telphone", legacy_digest(F.col("password")).alias("_digest"),
        (is_blank(F.col("telphone")) | is_blank(F.col("password"))).alias("_blank"),
    )
    users = app_user.select(F.col("id").alias("user_id"), F.col("telphone").alias("_tel"), F.col("password").alias("_pw"))
    j = p.join(users, (p.telphone == F.col("_tel")) & (p._digest == F.col("_pw")) & ~p._blank, "left")
    # A phone is unique among users, so a probe matches at most one user.
    j = j.dropDuplicates(["probe_id"])
    err = F.when(F.col("_blank"), F.lit(ERR_PARAMETER)).when(F.col("user_id").isNull(), F.lit(ERR_LOGIN))
    return j.select("probe_id", F.when(~F.col("_blank"), F.col("user_id")).alias("user_id"), err.cast("int").alias("err_code"))
