"""The catalogue change log: decode, route, merge into tables and refresh search documents.

Each log entry carries one or more changed rows with before and after images listing every
column as text. Decoding gives one keyed record per changed row; merging keeps, per key, the
latest record (largest seq, then row_idx) and applies it with an outer join, since plain
Parquet tables have no MERGE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.text import parse_decimal, parse_integer, parse_timestamp
from shoplens.operators.documents import build_search_documents

CATALOGUE_SCHEMA = "shopdb"
ROUTED_TABLES = ("shop", "seller", "category")

FLAT_COLUMNS = ["seq", "row_idx", "executed_at", "schema_name", "table_name", "event_type", "image", "id", "routed"]


def _image_map(entries: Column) -> Column:
    """Name/value entries to a map; for a name listed twice the later value wins."""
    indexed = F.transform(entries, lambda e, i: F.struct(e["name"].alias("name"), e["value"].alias("value"), i.alias("i")))
    last = F.filter(
        indexed,
        lambda e: ~F.exists(indexed, lambda o: (o["name"] == e["name"]) & (o["i"] > e["i"])) & e["name"].isNotNull(),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["name"], e["value"])))


def flatten_changes(entries: DataFrame) -> DataFrame:
    """One record per entry and changed row, keyed by (seq, row_idx), with routing decided.

    ``image`` is the after image, or the before image when the after image is empty (a
    delete). ``id`` is the image's id parsed as an integer, null when absent or malformed.
    ``image_side`` tells which image was used.
    """
    once = entries.dropDuplicates(["seq"])
    rows = once.select(
        "seq", "executed_at", "schema_name", "table_name", "event_type", F.posexplode("rows").alias("_i", "_r")
    )
    after = F.coalesce(F.col("_r.after"), F.array())
    use_after = F.size(after) > 0
    image = _image_map(F.when(use_after, after).otherwise(F.coalesce(F.col("_r.before"), F.array())))
    flat = rows.select(
        "seq", (F.col("_i") + 1).cast("int").alias("row_idx"), "executed_at", "schema_name", "table_name",
        "event_type", image.alias("image"), F.when(use_after, F.lit("after")).otherwise(F.lit("before")).alias("image_side"),
    )
    flat = flat.withColumn("id", parse_integer(F.try_element_at(F.col("image"), F.lit("id"))))
    routed = (
        (F.col("schema_name") == CATALOGUE_SCHEMA) & F.col("table_name").isin(*ROUTED_TABLES) & F.col("id").isNotNull()
    )
    return flat.withColumn("routed", routed)


def fits_key(name: str, data_type: T.DataType) -> Column:
    """Whether an id can be a key of a table whose ids have ``data_type``."""
    return F.col(name).try_cast(data_type).isNotNull()


def quarantined_changes(flat: DataFrame) -> DataFrame:
    """Catalogue rows of the routed tables whose id is missing, malformed or too large, with a reason."""
    large = (F.col("table_name") == "category") & ~fits_key("id", schemas.CATEGORY["id"].dataType)
    bad = flat.where(
        (F.col("schema_name") == CATALOGUE_SCHEMA) & F.col("table_name").isin(*ROUTED_TABLES) & (F.col("id").isNull() | large)
    )
    reason = F.when(~F.map_contains_key("image", F.lit("id")), F.lit("id missing")).when(F.col("id").isNull(), F.lit("id not an integer"))
    reason = reason.otherwise(F.lit("id too large"))
    return bad.select("seq", "row_idx", "table_name", "event_type", "image", reason.alias("reason"))


def latest_per_key(flat: DataFrame, table: str, events: tuple[str, ...] | None = None) -> DataFrame:
    """The routed record with the largest (seq, row_idx) per id of ``table``."""
    rows = flat.where(F.col("routed") & (F.col("table_name") == table))
    if events is not None:
        rows = rows.where(F.col("event_type").isin(*events))
    w = Window.partitionBy("id").orderBy(F.desc("seq"), F.desc("row_idx"))
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def parse_image_value(text: Column, data_type: T.DataType) -> Column:
    """Image text parsed to a column type; null when it does not parse."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, T.DecimalType):
        return parse_decimal(text, data_type.simpleString())
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(text)
    return text


def column_default(data_type: T.DataType) -> Column:
    """The table default of a column: '' for text, 0 for numbers, null for times."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.lit(None).cast(data_type)
    return F.lit(0).cast(data_type)


def image_value(data_type: T.DataType, name: str) -> Column:
    return parse_image_value(F.try_element_at(F.col("image"), F.lit(name)), data_type)


def apply_images(table: DataFrame, schema: T.StructType, latest: DataFrame, key: str = "id") -> DataFrame:
    """Upsert the latest after images by key and drop keys whose latest event is a delete.

    A column missing from the image, or whose text does not parse, keeps the old value, or
    takes the column default for a new key. A change whose id does not fit the key is left out.
    """
    latest = latest.where(fits_key("id", schema[key].dataType))
    old = table.select(*[F.col(f.name).alias(f"_old_{f.name}") for f in schema.fields])
    chg = latest.select(F.col("id").alias("_key"), "event_type", "image")
    j = old.join(chg, F.col(f"_old_{key}") == F.col("_key"), "full_outer").where(
        F.col("event_type").isNull() | (F.col("event_type") != "DELETE")
    )
    is_new = F.col(f"_old_{key}").isNull()
    cols = []
    for f in schema.fields:
        old_v = F.col(f"_old_{f.name}")
        if f.name == key:
            cols.append(F.coalesce(old_v, F.col("_key").try_cast(f.dataType)).alias(f.name))
            continue
        new_v = image_value(f.dataType, f.name)
        fallback = F.when(is_new, column_default(f.dataType)).otherwise(old_v)
        cols.append(F.when(F.col("image").isNull(), old_v).otherwise(F.coalesce(new_v, fallback)).alias(f.name))
    return j.select(*cols)


def apply_change_log(shop: DataFrame, seller: DataFrame, category: DataFrame, flat: DataFrame) -> dict[str, DataFrame]:
    """The three catalogue tables after the routed change log."""
    return {
        "shop": apply_images(shop, schemas.SHOP, latest_per_key(flat, "shop")),
        "seller": apply_images(seller, schemas.SELLER, latest_per_key(flat, "seller")),
        "category": apply_images(category, schemas.CATEGORY, latest_per_key(flat, "category")),
    }


def changed_keys(flat: DataFrame, table: str) -> DataFrame:
    """Distinct routed ids of ``table`` as one column ``id``."""
    return flat.where(F.col("routed") & (F.col("table_name") == table)).select("id").distinct()


def affected_shop_ids(docs: DataFrame, shop: DataFrame, flat: DataFrame) -> DataFrame:
    """Ids of documents to rebuild: touched through their shop, seller or category.

    Looks in the old documents and in the current shops, so a shop that moved away from a
    changed seller, or was deleted, is found too.
    """
    shops_k = changed_keys(flat, "shop")
    sellers_k = changed_keys(flat, "seller").withColumnRenamed("id", "seller_id")
    cats_k = changed_keys(flat, "category").select(F.col("id").cast("bigint").alias("category_id"))

    def touched(frame: DataFrame) -> DataFrame:
        return (
            frame.join(shops_k, "id", "left_semi").select("id")
            .unionByName(frame.join(sellers_k, "seller_id", "left_semi").select("id"))
            .unionByName(frame.join(cats_k, "category_id", "left_semi").select("id"))
        )

    return touched(docs.select("id", "seller_id", "category_id")).unionByName(
        touched(shop.select("id", "seller_id", "category_id"))
    ).distinct()


def refresh_documents(
    docs: DataFrame, affected_ids: DataFrame, shop: DataFrame, category: DataFrame, seller: DataFrame
) -> DataFrame:
    """Documents with the affected ids rebuilt from the current tables; others kept as they are."""
    kept = docs.join(affected_ids, "id", "left_anti")
    rebuilt = build_search_documents(shop.join(affected_ids, "id", "left_semi"), category, seller)
    return kept.unionByName(rebuilt)
