"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language holds the n-grams that are frequent in it. The filters are
stored bit-sliced: every slot is a number whose bit L belongs to language L, so the slots of
an n-gram, combined with AND, name all the languages that contain it. Counting each
language's bits over a text, less the hits expected by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns, text_buffer, text_slices
from shoplens.llm.words import SPACES, SPREAD, eight_bytes
from shoplens.operators.common import checkpointed

NGRAM_BYTES = 4
SLOT_BITS = 18
# Languages to a table of slots; more languages take more tables.
PLANE = 64
UNKNOWN = "und"


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of lower-cased texts as numbers, and each row's offsets into them.

    All white space counts as a space, and every text is read as if between spaces. N-grams
    of white space alone are kept, as they tell nothing and cost nothing.
    """
    data, offsets = text_buffer(pc.utf8_lower(column.fill_null("")))
    room = np.arange(len(offsets)) * (NGRAM_BYTES - 1)
    padded = np.full(len(data) + int(room[-1]), 32, np.uint8)
    # Each text gets one space before and the others after it.
    sizes = np.diff(offsets)
    for start, end, shift in zip(offsets[:-1][sizes > 0], offsets[1:][sizes > 0], room[:-1][sizes > 0] + 1):
        padded[start + shift : end + shift] = data[start:end]
    padded[SPACES[padded]] = 32
    return (eight_bytes(padded)[:-1] & np.uint64((1 << 8 * NGRAM_BYTES) - 1)), offsets + room


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    mixed = (grams + np.uint64(1)) * SPREAD[0]
    mixed ^= mixed >> np.uint64(31)
    mixed *= SPREAD[1]
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64), ((mixed >> np.uint64(20)) & mask).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters of the ``languages``, in tables of at most 64 each."""

    languages: list[str]
    tables: list[np.ndarray]
    false_rate: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters over the n-grams of each language."""
        languages = sorted(grams)
        tables, rates = [], []
        for first in range(0, len(languages), PLANE):
            part = languages[first : first + PLANE]
            kind = np.min_scalar_type((1 << len(part)) - 1)
            table = np.zeros(1 << SLOT_BITS, kind)
            for bit, language in enumerate(part):
                for slot in slots(grams[language]):
                    table[slot] |= kind.type(1 << bit)
                # An unlisted n-gram passes if both of its slots happen to be set.
                rates.append(np.mean(table >> kind.type(bit) & kind.type(1)) ** 2)
            tables.append(table)
        return LanguageFilters(languages, tables, np.array(rates))

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language the share of n-grams that the language contains."""
        grams, rows = ngrams(column)
        first, second = slots(grams)
        hits = []
        for k, table in enumerate(self.tables):
            masks = table.take(first) & table.take(second)
            for bit in range(len(self.languages[k * PLANE : (k + 1) * PLANE])):
                found = (masks >> table.dtype.type(bit) & table.dtype.type(1)).astype(np.uint8)
                hits.append(np.add.reduceat(found, rows[:-1], dtype=np.int64))
        share = np.array(hits).T / np.diff(rows)[:, None]
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)


def learn_languages(
    docs: DataFrame, per_language: int = 4000, least_share: float = 2e-5, longest: int = 100_000
) -> LanguageFilters | None:
    """Learn the filters from ``text`` and ``lang`` of ``docs``.

    Rows whose crc32 of the id as text leaves 1 when divided by 3 take no part, so that they
    can judge the result. Of the others, about ``per_language`` texts of each language are
    drawn by a hash of the id, among texts of at most ``longest`` characters. An n-gram
    belongs to a language if it makes up at least ``least_share`` of the language's n-grams
    there, which also bounds the number of n-grams that reach the driver to one over that
    share for each language. Returns None if no row can be learned from.
    """
    known = docs.select("doc_id", "text", "lang").where(
        (F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
        & F.col("lang").isNotNull()
        & (F.length("text") <= longest)
        & F.col("text").rlike(r"\p{L}")
    )
    sizes = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").where(draw < per_language / F.col("count")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                grams, rows = ngrams(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                which = np.repeat(langs.indices.to_numpy(), np.diff(rows))
                for k, name in enumerate(langs.dictionary.to_pylist()):
                    found, n = np.unique(grams[which == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"],
                    )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total"))
    by_language: dict[str, list] = {}
    for row in frequent.select("lang", "gram").toArrow().to_pylist():
        by_language.setdefault(row["lang"], []).append(row["gram"])
    if not by_language:
        return None
    return LanguageFilters.build({name: np.array(grams, np.uint64) for name, grams in by_language.items()})


def identify_language(df: DataFrame, filters: LanguageFilters | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the share of the text's n-grams that the predicted language contains, 0 to
    1. Equal shares go to the language first in the alphabet. A null text or one without a
    letter is ``und`` with score 0, as is every text if no language was learned. Other
    columns pass through; those called ``lang_pred`` or ``score`` are replaced.
    """
    if filters is None:
        return df.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def compute(column: pa.Array) -> list[pa.Array]:
        filters = shared.value
        shares = filters.shares(column)
        best = shares.argmax(1)
        return [
            pa.array(np.array(filters.languages, object)[best], pa.string()),
            pa.array(shares[np.arange(len(best)), best]),
        ]

    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    out = add_columns(df, text, added, compute, 1 << 20)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return out.withColumn("lang_pred", F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(has_letter, F.col("score")).otherwise(0.0)
    )
