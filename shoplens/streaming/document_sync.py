"""Keep the search document table current from the change log, as a restartable stream.

Each micro-batch decodes its entries, finds the documents touched through a changed shop,
seller or category (in the current documents and in the current shops), rebuilds them from
the base tables as they stand, and publishes the touched buckets as a new table version.
Documents of affected ids that no longer join are dropped. The stream's checkpoint records
the log position; the published version records the batch id, so a replayed batch changes
nothing. Malformed catalogue rows are written to a quarantine folder instead of failing.
A stored search index can be kept current in the same batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import changes
from shoplens.operators.common import checkpointed
from shoplens.operators.search_index import SearchIndex
from shoplens.sources.tables import STREAM_BATCH, Tables
from shoplens.sources.versioned import VersionedTable, touched_buckets


def sync_batch(
    docs: VersionedTable, base: str, quarantine: str, index: SearchIndex | None = None
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function that applies one batch, with the catalogue tables under ``base``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= docs.last_batch():
            # The documents are published last, so the index has this batch too.
            return
        # Opened anew, so that every batch sees the catalogue as it stands.
        t = Tables(docs.spark, base)
        flat = changes.flatten_changes(batch).persist()
        try:
            bad = changes.quarantined_changes(flat).withColumn("batch", F.lit(batch_id))
            bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)
            current = docs.read()
            affected = checkpointed(changes.affected_shop_ids(current, t.shop, flat))
            touched = touched_buckets(affected, docs)
            rows = changes.refresh_documents(docs.read_buckets(touched), affected, t.shop, t.category, t.seller)
            if index is not None:
                index.refresh(affected, t.shop, t.category, t.seller, t.lexicon, batch=batch_id)
            docs.replace_buckets(rows, touched, batch=batch_id)
        finally:
            flat.unpersist()

    return apply


def start_document_sync(
    spark: SparkSession,
    change_path: str,
    base: str,
    target: str,
    available_now: bool = True,
    index: SearchIndex | None = None,
):
    """Start the sync stream from the change-log files at ``change_path`` into ``target`` and, if given, ``index``.

    ``target`` holds the document table, its quarantine and the stream checkpoint; starting
    again with the same ``target`` resumes after the last committed batch.
    """
    docs = VersionedTable(spark, f"{target}/documents", schemas.SEARCH_DOCUMENT)
    stream = spark.readStream.schema(schemas.CHANGE_ENTRY).option("maxBytesPerTrigger", STREAM_BATCH).parquet(change_path)
    writer = stream.writeStream.foreachBatch(sync_batch(docs, base, f"{target}/quarantine", index)).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="100 milliseconds")
    return writer.start(), docs
