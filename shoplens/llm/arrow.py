"""Arrow batches inside tasks: bounded slices, text lists and extra output columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once inside a task; temporary lists take a few dozen times this.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in row slices of about ``limit`` text bytes; a longer row is a slice of its own."""
    sizes = np.diff(text_buffer(batch.column(column))[1])
    total, start = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            total, start = 0, row
        total += size
    if batch.num_rows > start:
        yield batch.slice(start)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets into them; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def add_columns(
    df: DataFrame,
    column: str,
    added: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` makes from slices of the text ``column``.

    Every other column passes through unchanged. A column of ``df`` that has the name of an
    added one is replaced.
    """
    clash = {field.name.lower() for field in added}
    if column.lower() in clash:
        raise ValueError(f"an added column would replace the input column {column}")
    df = df.select([df[name] for name in df.columns if name.lower() not in clash])
    schema = T.StructType(df.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column, limit):
                made = compute(part.column(column))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *made], names=[*part.schema.names, *(field.name for field in added)]
                )

    return df.mapInArrow(run, schema)
