"""Helpers shared by operators: checkpoints, copy removal and dense ordinals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    A lost executor then re-reads these rows instead of recomputing them, so values that
    are not deterministic (sampled range bounds, generated ids) cannot change under a retry.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for logs where rows equal in the key are identical copies."""
    return df.dropDuplicates([key])


def with_ordinal(df: DataFrame, order: list[str], name: str = "ordinal", start: int = 1) -> DataFrame:
    """Add a dense 1-based ordinal in ``order`` without a single-partition window.

    Rows are range-partitioned on the order, numbered inside each partition, and shifted by
    the row counts of the partitions before them. The ranged rows are checkpointed so both
    uses see the same partition boundaries. ``order`` must be unique per row.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    # One row per partition: bounded by the partition count, so broadcast is safe.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to twice the usual number of parts, for short rows that a join turns into many.

    Judged by its bytes alone, such a table would be merged into one part, and one task would do the whole join.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


# Joined rows that one task should hold at most; about 100 MB to sort.
PAIRS_PER_PART = 1 << 20


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, for keys that many rows of both sides share; adds the column ``_part``.

    The work is judged by the rows that come out, not by those that go in: rows of ``right``
    under a busy key are dealt to parts, and those of ``left`` are repeated for each of them.
    The result is partitioned by ``key`` and ``_part``, and all that a row of ``right`` is joined
    to lies in one task, so a window over both columns and that row needs no shuffle. Both
    sides are read twice.
    """
    sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("_left")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_right")), key)
    sizes = checkpointed(sizes.withColumn("_pairs", F.col("_left") * F.col("_right")))
    pairs = sizes.agg(F.sum("_pairs")).first()[0] or 0
    parts = F.least("_right", F.ceil(F.col("_pairs") / PAIRS_PER_PART)).cast("int")
    busy = sizes.where(F.col("_pairs") > PAIRS_PER_PART).select(key, parts.alias("_parts"))
    tasks = max(2 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // PAIRS_PER_PART)
    count = F.coalesce("_parts", F.lit(1))
    repeated = left.join(busy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), count - 1))).drop("_parts")
    # Any part will do for a row, so rows that are equal may share one.
    row = F.xxhash64(*[c for c, kind in right.dtypes if not kind.startswith("map")])
    dealt = right.join(busy, key, "left").withColumn("_part", F.pmod(row, count).cast("int")).drop("_parts")
    return repeated.repartition(tasks, key, "_part").join(dealt.repartition(tasks, key, "_part"), [key, "_part"])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a scalar result) to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so nothing is shuffled.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")
