"""URL rules looked up in cascades of Bloom filters, without a join.

Every URL can only match the keys made of its host's suffixes and its path's beginnings. The
first filter of a cascade holds the listed keys; the next holds those keys of the whole
corpus that pass the first by chance; the next the listed keys that pass that one, and so
on until none is wrong. For the keys of that corpus, membership is then exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import SPREAD
from shoplens.operators.common import checkpointed

RULE_SCHEMA = "host string, path string, verdict string"
# Two lengths share one number: the first times this, plus the second.
SIZE = 1 << 30


@dataclass
class Bloom:
    """A Bloom filter over keys given as two 64-bit hashes; ``salt`` sets levels apart."""

    bits: np.ndarray
    hashes: int
    salt: int

    @staticmethod
    def build(keys: np.ndarray, rate: float, salt: int) -> Bloom:
        hashes = max(1, round(-np.log2(rate)))
        size = max(64, int(np.ceil(len(keys) * hashes / np.log(2))))
        out = Bloom(np.zeros(size, bool), hashes, salt)
        for place in out.places(keys):
            out.bits[place] = True
        return out

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            step = np.uint64((64 * self.salt + k + 1) * int(SPREAD[0]) % (1 << 64))
            mixed = (keys[:, 0] + step) * SPREAD[1] ^ keys[:, 1]
            mixed = (mixed ^ mixed >> np.uint64(32)) * SPREAD[2]
            yield ((mixed ^ mixed >> np.uint64(29)) % np.uint64(len(self.bits))).astype(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for place in self.places(keys):
            out &= self.bits[place]
        return out


def contains(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first filter that stops a key tells by its turn."""
    out = np.full(len(keys), len(levels) % 2 == 1)
    open_keys = np.arange(len(keys))
    for k, level in enumerate(levels):
        passed = level.passes(keys[open_keys])
        out[open_keys[~passed]] = k % 2 == 1
        open_keys = open_keys[passed]
    return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, most_labels: int, path_sizes: list[int]) -> Column:
    """Every host suffix joined to every beginning of the path, in sizes that the rules have."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*(F.when(F.length(path) >= size, F.substring(path, 1, size)) for size in path_sizes)),
        lambda start: start.isNotNull(),
    )
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.struct(
        F.concat(suffix, start).alias("key"), F.length(suffix).alias("host_size"),
    ))))


def hash_pair(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]


def as_keys(first: pa.Array, second: pa.Array) -> np.ndarray:
    return np.stack([first.to_numpy(), second.to_numpy()], 1).view(np.uint64)


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Bloom]:
    """The cascade that tells the ``listed`` keys from all others in ``universe``.

    Both have a column ``key``. The first filter's error rate is set so that about as many
    other keys pass it as there are listed ones; only those reach the driver, so everything
    there grows with the list and not with the corpus.
    """
    present = universe.join(listed.distinct(), "key", "left_semi").select(*hash_pair(F.col("key"))).toArrow()
    wanted = as_keys(present["h1"], present["h2"])
    if not len(wanted):
        return []
    others = universe.join(listed.distinct(), "key", "left_anti").select(*hash_pair(F.col("key")))
    first = Bloom.build(wanted, min(0.5, len(wanted) / max(1, universe.count())), 0)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(first.passes(as_keys(batch.column("h1"), batch.column("h2")))))

    wrong = others.mapInArrow(passing, "h1 long, h2 long").toArrow()
    levels, inside, outside = [first], as_keys(wrong["h1"], wrong["h2"]), wanted
    while len(inside):
        levels.append(Bloom.build(inside, 0.5, len(levels)))
        inside, outside = outside[levels[-1].passes(outside)], inside
    return levels


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host
    and all subdomains where the URL's path starts with the rule's. The longest rule wins;
    of equally long ones that with the longer host, and of the same rule listed with both
    verdicts, allow. ``rule`` is its host and path, or null where no rule fits: such URLs are
    allowed, as are null ones and those without ``://``, whose host and path are empty.
    Repeated rows are judged alike. Other columns pass through; those named like an added
    one are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = url_parts(F.col(url))
    base = df.select([df[name] for name in df.columns if name.lower() not in added or name == url])
    if url.lower() in added:
        raise ValueError(f"an added column would replace the input column {url}")
    parts = base.withColumn("host", host).withColumn("path", path)
    listed = rules.where(F.col("verdict").isin("allow", "block") & F.col("host").isNotNull()).select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("key"), F.length(F.coalesce("path", F.lit(""))).alias("size"),
        F.size(F.split("host", r"\.")).alias("labels"), "verdict",
    )
    sizes = listed.select(F.collect_set("size").alias("paths"), F.max("labels").alias("labels")).first()
    path_sizes = sorted(sizes["paths"])
    if not path_sizes:
        return parts.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit("allow"))
    keys = candidate_keys(F.col("host"), F.col("path"), sizes["labels"], path_sizes)
    universe = checkpointed(
        parts.select("host", "path").distinct().select(F.explode(keys).alias("k")).select("k.key").distinct()
    )
    cascades = {
        verdict: build_cascade(universe, listed.where(F.col("verdict") == verdict).select("key"))
        for verdict in ("allow", "block")
    }
    shared = df.sparkSession.sparkContext.broadcast(cascades)
    hashed = F.transform(keys, lambda k: F.struct(
        (F.length(k["key"]).cast("long") * SIZE + k["host_size"]).alias("weight"),
        F.xxhash64(k["key"]).alias("h1"), F.xxhash64(F.lit("second"), k["key"]).alias("h2"),
    ))
    asked = parts.withColumn("_keys", hashed)
    schema = T.StructType([*parts.schema.fields, T.StructField("_size", T.LongType()), T.StructField("verdict", T.StringType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_keys")
            flat = lists.flatten()
            found = as_keys(flat.field("h1"), flat.field("h2"))
            allow, block = (contains(shared.value[verdict], found) for verdict in ("allow", "block"))
            # The longest listed key of each row, and at equal length allow before block.
            weight = np.where(allow | block, 2 * flat.field("weight").to_numpy() + allow, -1)
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            best = np.full(batch.num_rows, -1)
            np.maximum.at(best, row, weight)
            size = pa.array(best >> 1, mask=best < 0)
            verdict = pa.array(np.where((best < 0) | (best & 1 == 1), "allow", "block"), pa.string())
            rest = batch.select([name for name in batch.schema.names if name != "_keys"])
            yield pa.RecordBatch.from_arrays([*rest.columns, size, verdict], names=[*rest.schema.names, "_size", "verdict"])

    out = asked.mapInArrow(look_up, schema)
    # Length and host length of the winning key give it back from the URL's own parts.
    host_size, size = f"cast(_size % {SIZE} as int)", f"cast(_size div {SIZE} as int)"
    rule = F.concat(F.expr(f"right(host, {host_size})"), F.expr(f"left(path, {size} - {host_size})"))
    return out.withColumn("rule", F.when(F.col("_size").isNotNull(), rule)).select(*base.columns, *added)
