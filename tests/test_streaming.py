import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans import change_jobs
from shoplens.sources.tables import Tables
from shoplens.sources.versioned import VersionedTable
from shoplens.streaming import document_sync
from tests import compare


def _sync(spark, base, log_dir, target):
    query, docs = document_sync.start_document_sync(spark, log_dir, base, target)
    query.awaitTermination()
    return compare.row_multiset(docs.read().collect())


def test_sync_survives_a_restart_and_replay_changes_nothing(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    log = t.change_entry

    whole_log = f"{scratch}/whole"
    log.coalesce(1).write.parquet(whole_log)
    whole = _sync(spark, base, whole_log, f"{scratch}/one_pass")
    assert whole == compare.row_multiset(change_jobs.affected_documents(spark, base).collect())

    # The log arrives in two parts; the stream is stopped after the first and resumed.
    growing, target = f"{scratch}/growing", f"{scratch}/resumed"
    log.where(F.col("seq") % 2 == 0).coalesce(1).write.parquet(growing)
    _sync(spark, base, growing, target)
    log.where(F.col("seq") % 2 == 1).coalesce(1).write.mode("append").parquet(growing)
    assert _sync(spark, base, growing, target) == whole
    assert _sync(spark, base, growing, target) == whole


def test_small_log_files_are_taken_together(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    t.change_entry.repartition(5).write.parquet(f"{scratch}/changes")
    query, docs = document_sync.start_document_sync(spark, f"{scratch}/changes", base, f"{scratch}/sync")
    query.awaitTermination()
    assert docs.last_batch() == 0 and docs.read().count() == change_jobs.affected_documents(spark, base).count()


def test_a_write_that_failed_does_not_block_the_next(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/table", T.StructType([T.StructField("id", T.LongType())]))
    with monkeypatch.context() as broken:
        broken.setattr(table, "_publish", lambda manifest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace_all(spark.range(5))
    table.replace_all(spark.range(7))
    assert table.read().count() == 7
