"""Typed reads of the catalogue and log tables.

Every read uses the declared schema of ``shoplens.schemas``. Before reading, the file's own
schema is checked against it, so a missing column or a column of another type fails the job
instead of being coerced or silently read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    return a == b


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared column list and types."""
    declared = schema or schemas.TABLES[name]
    path = table_path(base, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


class Tables:
    """Lazy, cached access to the tables of one folder: ``Tables(spark, base).shop``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

# Bytes that a stream takes from a log at once. Small files are read together, so a log in many files needs no more batches.
STREAM_BATCH = 128 << 20


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``.

    The stream source lists a folder; a table stored as one file is addressed by a glob
    that matches only that file.
    """
    path = table_path(base, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{base.rstrip('/')}/{name}[.]parquet"
    return path
