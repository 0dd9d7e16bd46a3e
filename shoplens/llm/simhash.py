"""SimHash fingerprints of word shingles and groups of fingerprints that differ in few bits.

Fingerprints that differ in at most ``radius`` bits agree in some of their segments, so they
meet under a key of those segments. There they are compared bit-sliced: each bit position is
one vertical plane, a shifted copy of the planes lines every fingerprint up with a later
one, and carry-save counters add up 64 distances at a time until all exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns
from shoplens.llm.components import connect, local_components
from shoplens.operators.common import checkpointed

BITS = 64
# Rows of one key compared in one tile; a key with more is dealt over several tiles.
TILE_ROWS = 2048


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of one text: the bits set in over half of its shingles' hashes."""
    # Both calls know ASCII letters and ASCII white space only, as the words are defined.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(shingle, len(words))
    cuts = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in cuts], np.uint64)
    # Some thousand hashes at a time keep the unpacked bits of a long text small.
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``df`` with ``simhash``, the fingerprint of each whole text as a 64-bit number.

    A text of fewer words than a shingle is one shingle; a null text and one without words
    have fingerprint zero. Other columns pass through; one called ``simhash`` is replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle) for t in column.to_pylist()], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(df, text, T.StructType([T.StructField("simhash", T.LongType())]), compute)


def segment_keys(value: str, radius: int) -> F.Column:
    """All keys of two segments of column ``value``, cut into ``radius`` + 2 segments.

    Two fingerprints within the radius differ in at most ``radius`` segments, so at least
    two segments are equal.
    """
    edges = [round(k * BITS / (radius + 2)) for k in range(radius + 3)]
    masks = []
    for chosen in combinations(range(radius + 2), 2):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask)
    return F.array(*(
        F.struct(F.lit(k).alias("segments"), F.col(value).bitwiseAND(F.lit(mask)).alias("key"))
        for k, mask in enumerate(masks)
    ))


def close_pairs(keys: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values within ``radius`` bits of each other under the same key.

    ``keys`` number the groups, equal keys adjacent. Every step compares each value with the
    one ``shift`` places later, 64 pairs to a machine word.
    """
    places = np.arange(len(keys))
    counters = (radius + 1).bit_length()
    ends = np.searchsorted(keys, keys, side="right")
    shift = 1
    while True:
        # Rows of groups that reach no further than the shift are done.
        alive = ends - np.searchsorted(keys, keys) > shift
        keys, values, places = keys[alive], values[alive], places[alive]
        if not len(keys):
            return
        ends = np.searchsorted(keys, keys, side="right")
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        size = len(keys)
        upto = min(2 * shift, int((ends - np.arange(size)).max()))
        while shift < upto:
            same = np.zeros(-(-(size - shift) // 64) * 64, bool)
            same[: size - shift] = keys[shift:] == keys[: size - shift]
            blocks = np.flatnonzero(same.reshape(-1, 64).any(1))
            pair_words = np.packbits(same.reshape(-1, 64)[blocks], axis=1, bitorder="little").view("<u8")[:, 0]
            wide = np.zeros((BITS, len(same) + shift), np.uint8)
            wide[:, :size] = bits
            # The vertical planes of both sides, for the blocks that hold a pair.
            left = np.packbits(wide[:, : len(same)].reshape(BITS, -1, 64)[:, blocks], axis=2, bitorder="little")
            right = np.packbits(wide[:, shift:].reshape(BITS, -1, 64)[:, blocks], axis=2, bitorder="little")
            planes = left.view("<u8")[..., 0] ^ right.view("<u8")[..., 0]
            count = np.zeros((counters, len(blocks)), np.uint64)
            over = np.zeros(len(blocks), np.uint64)
            for k, carry in enumerate(planes):
                for c in range(counters):
                    count[c], carry = count[c] ^ carry, count[c] & carry
                over |= carry
                if k % 8 == 7:
                    over |= exceeds(count, radius)
                    open_blocks = (pair_words & ~over) != 0
                    if not open_blocks.any():
                        break
            found = pair_words & ~(over | exceeds(count, radius))
            hit = np.flatnonzero(found)
            if len(hit):
                row, bit = np.nonzero(np.unpackbits(
                    found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                at = blocks[hit[row]] * 64 + bit
                yield places[at], places[at + shift]
            shift += 1


def exceeds(count: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where the vertical counter is over ``radius``."""
    over, equal = np.zeros(count.shape[1], np.uint64), np.full(count.shape[1], ~np.uint64(0))
    for c in range(len(count) - 1, -1, -1):
        if radius >> c & 1:
            equal &= count[c]
        else:
            over |= equal & count[c]
            equal &= ~count[c]
    return over


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct ``simhash`` values as all close pairs do.

    Within a tile the close pairs are reduced to one edge per fingerprint, so that a large
    group of similar texts does not write out all of its pairs.
    """
    keyed = distinct.select("simhash", F.explode(segment_keys("simhash", radius)).alias("at")).select("simhash", "at.*")
    # A key with more rows than a tile is cut into parts, and every two parts meet in a tile.
    crowded = (
        keyed.groupBy("segments", "key").count().where(F.col("count") > TILE_ROWS)
        .select("segments", "key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.hash("simhash"), F.col("parts"))
    met = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)
    )
    tiled = (
        keyed.join(crowded, ["segments", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("segments", "key", "simhash", F.explode(met).alias("tile"))
    )
    order = ["segments", "key", "tile"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        for batch in batches:
            columns = [batch.column(name).to_numpy() for name in (*order, "simhash")]
            if rest is not None:
                columns = [np.concatenate(both) for both in zip(rest, columns)]
            new = np.any([np.diff(c) != 0 for c in columns[:3]], axis=0)
            # The last tile may go on in the next batch.
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            rest = [c[last:] for c in columns]
            yield from edges([c[:last] for c in columns])
        if rest is not None:
            yield from edges(rest)

    def edges(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values = columns[3]
        if len(values) < 2:
            return
        groups = np.concatenate([[0], np.cumsum(np.any([np.diff(c) != 0 for c in columns[:3]], axis=0))])
        first = local_components(len(values), close_pairs(groups, values.view(np.uint64), radius))
        linked = np.flatnonzero(first != np.arange(len(values)))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[first[linked]])], names=["a", "b"])

    return (
        tiled.repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(compare, "a long, b long").distinct()
    )


def simhash_groups(df: DataFrame, radius: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``simhash`` and ``component_id``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key that links lead to, the own one included. Equal
    fingerprints, those of wordless texts too, are always linked. Rows with a null key take
    part and can be a component's only members, whose id is then null. An empty table gives
    an empty result; other columns are left out.
    """
    prints = checkpointed(add_fingerprints(df.select(key, text), shingle, text).select(key, "simhash"))
    distinct = checkpointed(prints.groupBy("simhash").agg(F.min(key).alias("least")))
    roots = connect(link_fingerprints(distinct, radius))
    member = distinct.join(roots, distinct["simhash"] == roots["node"], "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("root")
    )
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = member.join(least, "root").select("simhash", "component_id")
    return prints.join(ids, "simhash").select(key, "simhash", "component_id")
