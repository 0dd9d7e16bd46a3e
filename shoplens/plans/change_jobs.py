"""Change-log jobs over a folder of tables: decoding, merging and document upkeep."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import changes, documents, relevance, search
from shoplens.operators.common import checkpointed
from shoplens.operators.search_index import SearchIndex
from shoplens.session import work_dir
from shoplens.sources.tables import Tables
from shoplens.sources.versioned import VersionedTable, touched_buckets, write_table


def change_flatten(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """One keyed, routed record per changed row; malformed catalogue rows go to ``quarantine``."""
    flat = changes.flatten_changes(Tables(spark, base).change_entry)
    quarantine = quarantine or work_dir(spark, "change_quarantine")
    changes.quarantined_changes(flat).write.mode("errorifexists").parquet(quarantine)
    return flat.select(*changes.FLAT_COLUMNS)


def search_document_rebuild(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Full rebuild of the search documents, published as a new version of ``target``."""
    t = Tables(spark, base)
    table = VersionedTable(spark, target or work_dir(spark, "search_documents"), schemas.SEARCH_DOCUMENT)
    table.replace_all(documents.build_search_documents(t.shop, t.category, t.seller))
    return table.read()


def affected_documents(spark: SparkSession, base: str) -> DataFrame:
    """Search documents touched by the changed sellers, categories and shops of the log."""
    t = Tables(spark, base)
    flat = changes.flatten_changes(t.change_entry)
    docs = documents.build_search_documents(t.shop, t.category, t.seller)
    return documents.affected_documents(
        docs, changes.changed_keys(flat, "seller"), changes.changed_keys(flat, "category"),
        changes.changed_keys(flat, "shop"),
    )


def apply_change_images(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Shop, seller and category tables after the log, written as a new version; returns shop."""
    t = Tables(spark, base)
    flat = changes.flatten_changes(t.change_entry)
    merged = changes.apply_change_log(t.shop, t.seller, t.category, flat)
    target = target or work_dir(spark, "catalogue")
    out = {name: write_table(df, f"{target}/{name}.parquet") for name, df in merged.items()}
    return out["shop"]


def _changed_catalogue(spark: SparkSession, t: Tables, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The decoded change log, and shop, seller and category after it, all stored once."""
    flat = checkpointed(changes.flatten_changes(t.change_entry))
    merged = changes.apply_change_log(t.shop, t.seller, t.category, flat)
    folder = f"{root}/base/{uuid.uuid4().hex}"
    return flat, {name: write_table(df, f"{folder}/{name}.parquet") for name, df in merged.items()}


def refresh_search_documents(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Incremental refresh of the document table after the log; equals a full rebuild.

    The documents and the search index of the given tables are stored first; the refresh then
    rewrites only the buckets holding affected shop ids, and adds the affected shops to the index.
    """
    t = Tables(spark, base)
    root = target or work_dir(spark, "search_documents")
    table = VersionedTable(spark, root, schemas.SEARCH_DOCUMENT)
    table.replace_all(documents.build_search_documents(t.shop, t.category, t.seller))
    index = SearchIndex(spark, f"{root}/index")
    index.build(t.shop, t.category, t.seller, t.lexicon)

    flat, new = _changed_catalogue(spark, t, root)
    affected = checkpointed(changes.affected_shop_ids(table.read(), new["shop"], flat))
    touched = touched_buckets(affected, table)
    in_touched = table.read_buckets(touched)
    refreshed = changes.refresh_documents(in_touched, affected, new["shop"], new["category"], new["seller"])
    table.replace_buckets(refreshed, touched)
    index.refresh(affected, new["shop"], new["category"], new["seller"], t.lexicon)
    return table.read()


def search_after_changes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Answer every request from the stored index, after the change log has been applied to it.

    The index under ``target`` is built from the given tables if there is none yet. Rejected
    requests are written there with their error code.
    """
    t = Tables(spark, base)
    root = target or work_dir(spark, "search_after_changes")
    index = SearchIndex(spark, f"{root}/index")
    if not index.exists():
        index.build(t.shop, t.category, t.seller, t.lexicon)
    flat, new = _changed_catalogue(spark, t, root)
    held = index.documents().select(F.col("shop_id").alias("id"), "seller_id", F.col("shop_category_id").alias("category_id"))
    affected = changes.affected_shop_ids(held, new["shop"], flat)
    index.refresh(affected, new["shop"], new["category"], new["seller"], t.lexicon)

    rejected = relevance.validate_requests(t.search_request).where(~F.col("accepted"))
    rejected.select("request_id", "err_code").write.mode("overwrite").parquet(f"{root}/rejected")
    return search.search_hits(search.recall_from_index(t.search_request, index, t.lexicon))
