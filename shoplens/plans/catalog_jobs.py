"""Catalogue jobs over a folder of tables: counts, listings, pages, lookups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.operators import catalog, documents
from shoplens.session import work_dir
from shoplens.sources.tables import Tables, read_table
from shoplens.sources.versioned import write_table


def admin_dashboard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of users, shops, categories and sellers."""
    t = Tables(spark, base)
    return catalog.entity_counts(t.app_user, t.shop, t.category, t.seller)


def category_listing(spark: SparkSession, base: str) -> DataFrame:
    """The public category list in display order."""
    return catalog.category_listing(Tables(spark, base).category)


def shop_admin_page(spark: SparkSession, base: str, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the admin shop listing."""
    t = Tables(spark, base)
    return catalog.shop_page(t.shop, t.seller, t.category, page, size)


def seller_admin_page(spark: SparkSession, base: str, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the admin seller listing."""
    return catalog.seller_page(Tables(spark, base).seller, page, size)


def category_admin_page(spark: SparkSession, base: str, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the admin category listing."""
    return catalog.category_page(Tables(spark, base).category, page, size)


def enrich_shops(spark: SparkSession, base: str) -> DataFrame:
    """Every shop with its seller and category records attached."""
    t = Tables(spark, base)
    return documents.enrich_shops(t.shop, t.seller, t.category)


def trim_shop_strings(spark: SparkSession, base: str) -> DataFrame:
    """The shop table's text fields with control characters trimmed at both ends."""
    shop = Tables(spark, base).shop
    return catalog.trim_strings(shop.select("id", *catalog.SHOP_STRINGS), catalog.SHOP_STRINGS)


def legacy_password_digest(spark: SparkSession, base: str) -> DataFrame:
    """Stored-format digest of each sign-up password."""
    return catalog.password_digests(Tables(spark, base).signup)


def validate_shop_fields(spark: SparkSession, base: str) -> DataFrame:
    """Required-field failures per create-shop submission."""
    return catalog.validate_shop_fields(Tables(spark, base).shop_submission)


def check_shop_references(spark: SparkSession, base: str) -> DataFrame:
    """Seller and category reference checks per create-shop submission."""
    t = Tables(spark, base)
    return catalog.check_shop_references(t.shop_submission, t.seller, t.category)


def catalogue_snapshot(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed copy of the five catalogue tables into ``target``; returns the shop snapshot.

    Each table is read with its declared schema, which fails on a missing or retyped column.
    """
    target = target or work_dir(spark, "catalogue_snapshot")
    written = {}
    for name in ("shop", "seller", "category", "app_user", "recommend"):
        written[name] = write_table(read_table(spark, base, name), f"{target}/{name}.parquet")
    return written["shop"].select(*schemas.SHOP.fieldNames())
