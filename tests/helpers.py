"""Small helpers shared by the tests."""

from __future__ import annotations

from shoplens import schemas


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema from partial rows; missing fields are null."""
    schema = schemas.TABLES[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
