"""Bulk catalogue writes over a folder of tables: shop submissions and user sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import maintenance as M
from shoplens.session import work_dir
from shoplens.sources.tables import Tables
from shoplens.sources.versioned import VersionedTable, write_table

INGESTED_SHOP_COLUMNS = [
    "submission_id", "id", "name", "price_per_man", "latitude", "longitude", "category_id", "tags", "start_time",
    "end_time", "address", "seller_id", "icon_url", "remark_score", "seller_name", "category_name",
]


class LastId:
    """The highest id that a table ever had, so that none is given twice.

    It lies in the folder of the table and moves on with it: a run reads it beside the table
    that it takes and writes it beside the one that it makes.
    """

    def __init__(self, spark: SparkSession, base: str, target: str, table: str):
        schema = T.StructType([T.StructField("id", T.LongType())])
        self.before, self.after = (
            VersionedTable(spark, f"{folder.rstrip('/')}/{table}_last_id", schema, buckets=1) for folder in (base, target)
        )

    def read(self) -> int:
        return self.before.read().agg(F.max("id")).first()[0] or 0

    def record(self, table: DataFrame) -> None:
        self.after.replace_all(table.select("id").unionByName(self.before.read()).agg(F.max("id").alias("id")))


def ingest_shops(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Create shops from submissions: the new shop table and the rejects are written to ``target``.

    A later run over the new table never gives an id again, even if its shop was deleted.
    """
    t = Tables(spark, base)
    target = target or work_dir(spark, "ingest_shops")
    last = LastId(spark, base, target, "shop")
    accepted, rejected = M.ingest_shops(t.shop, t.shop_submission, t.seller, t.category, last_id=last.read())
    accepted = write_table(accepted, f"{target}/accepted.parquet")
    write_table(rejected, f"{target}/rejected.parquet")
    new_rows = M.as_shop_rows(accepted, schemas.SHOP)
    last.record(write_table(t.shop.unionByName(new_rows), f"{target}/shop.parquet"))
    return accepted.select(*INGESTED_SHOP_COLUMNS)


def ingest_users(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Register users from sign-ups: accepted users are appended to a new app_user table.

    A later run over the new table never gives an id again, even if its user was deleted.
    """
    t = Tables(spark, base)
    target = target or work_dir(spark, "ingest_users")
    last = LastId(spark, base, target, "app_user")
    result = M.ingest_users(t.app_user, t.signup, last_id=last.read())
    result = write_table(result, f"{target}/signups.parquet")
    accepted = result.where("err_code is null").drop("signup_id", "err_code")
    stamp = M.run_time()
    new_users = accepted.select(
        "id", F.lit(stamp).cast("timestamp_ntz").alias("created_at"), F.lit(stamp).cast("timestamp_ntz").alias("updated_at"),
        "telphone", "password", "nick_name", "gender",
    )
    last.record(write_table(t.app_user.unionByName(new_users), f"{target}/app_user.parquet"))
    return result
