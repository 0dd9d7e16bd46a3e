"""Caller-supplied SQL over named tables, returned as typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_to_records(
    spark: SparkSession, statement: str, tables: dict[str, DataFrame], schema: T.StructType | None = None
) -> DataFrame:
    """Run ``statement``, in which ``{name}`` stands for the frame ``tables[name]``.

    With ``schema`` the rows are converted to that record type by way of JSON, so a field
    the statement does not produce is null and an extra one is dropped; without it the
    statement's own types are kept. Nothing is collected.
    """
    out = spark.sql(statement, **tables)
    if schema is None:
        return out
    as_json = out.select(F.to_json(F.struct(*out.columns)).alias("_j"))
    return as_json.select(F.from_json("_j", schema).alias("_r")).select("_r.*")
