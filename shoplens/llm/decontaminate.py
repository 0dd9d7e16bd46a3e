"""Benchmark passages in training texts, found by spaced seeds.

A seed takes four words of five in a row and ignores the other. The two masks are chosen so
that any 13 words in a row of which at most three were replaced still agree in a seed. Where a
text and a benchmark item share a seed, the words around it are compared at once, by a small
code of each, so a phrase that many texts and items share leaves no candidates. Those that
remain are lined up at the seed and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality import SPACE, SPACE_CHARS, let
from shoplens.session import work_dir
from shoplens.sources.versioned import write_table

# Places of the words that count, for each mask.
MASKS = ((0, 1, 2, 4), (0, 1, 3, 4))
WINDOW = 13
# Items with fewer words than this are too common to be called leaked.
LEAST_WORDS = 8
# Words before a seed, and from its beginning on, that a window around it may hold.
BEFORE, AFTER = WINDOW - 1 - max(map(max, MASKS)), WINDOW


def word_codes(text: Column) -> Column:
    """A hash of each lower-cased word of a text."""
    trimmed = F.btrim(F.lower(text), F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda word: F.xxhash64(word))


def seeds(codes: Column) -> Column:
    """All seeds of a text in order: those of each word, one for every mask."""

    def at(codes: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(codes) - 1), lambda k: F.array(*(
            F.xxhash64(F.lit(m), *(F.get(codes, k + o) for o in mask)) for m, mask in enumerate(MASKS)
        ))))

    return let(codes, lambda c: F.when(F.size(c) >= LEAST_WORDS, at(c)).otherwise(F.array().cast("array<bigint>")))


def marks(codes: Column, edge: int) -> Column:
    """One byte for each word of a text, between bytes ``edge``, above 125, for the places beyond it."""
    letters = F.array_join(F.transform(codes, lambda c: F.char(F.pmod(c, F.lit(125)) + 1)), "")
    beyond = F.char(F.lit(edge))
    return F.concat(F.repeat(beyond, F.lit(BEFORE)), letters, F.repeat(beyond, F.lit(AFTER))).cast("binary")


def places(df: DataFrame, key: str, codes: Column, edge: int) -> DataFrame:
    """(key, at, near, seed): every seed of every row of ``df``, with the word where it begins and the marks around it."""
    texts = df.select(key, codes.alias("codes")).select(key, marks(F.col("codes"), edge).alias("marks"), seeds(F.col("codes")).alias("seeds"))
    each = texts.select(key, "marks", F.posexplode("seeds").alias("at", "seed")).withColumn("at", F.expr(f"cast(at div {len(MASKS)} as int)"))
    # Spark cuts the marks out only for the seeds that a join finds.
    return each.select(key, "at", F.substr("marks", F.col("at") + 1, F.lit(BEFORE + AFTER)).alias("near"), "seed")


def least_equal(words: Column) -> Column:
    """How many of the words compared have to be equal, for an item of so many words."""
    return F.when(words >= WINDOW, WINDOW - 3).when(words >= 11, words - 2).otherwise(words - 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``n_equal`` of benchmark passages in ``docs``.

    A passage is 13 words in a row of which at most three differ, or a whole shorter item of
    which one differs, or two from 11 words on: what the seeds are sure to find. Case is ignored,
    and words are divided by ASCII white space. There is one row for each text and item, for the first of the best
    matches: ``start`` is the word of the text where the passage begins. Null and empty texts
    and items of under eight words match nothing; rows that share an id share its matches;
    other columns are left out.
    """
    folder = work_dir(docs.sparkSession, "benchmark_leaks")
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("item")).where(F.size("item") >= LEAST_WORDS)
    # Stored tables have a known size, by which Spark decides what to send to every task.
    items = write_table(items, f"{folder}/items")
    known = places(items, "item_id", F.col("item"), 126)
    known = known.join(items.select("item_id", least_equal(F.size("item")).alias("least")), "item_id")
    known = write_table(known.withColumnRenamed("near", "item_near").withColumnRenamed("at", "item_at"), f"{folder}/seeds")
    around = F.sequence(F.lit(1), F.lit(BEFORE + AFTER))
    equal = F.size(F.filter(around, lambda k: F.substr("near", k, F.lit(1)) == F.substr("item_near", k, F.lit(1))))
    found = (
        places(docs, "doc_id", word_codes(F.col("text")), 127)
        .join(known, "seed").where(equal >= F.col("least"))
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    found = write_table(found.withColumnRenamed("doc_id", "found_id"), f"{folder}/found")
    lined = (
        docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")))
        .join(items, "item_id")
        .select("doc_id", "item_id", "shift", "item", word_codes(F.col("text")).alias("codes"))
    )
    size = F.least(F.lit(WINDOW), F.size("item"))
    equal = let(F.struct("codes", "item"), lambda pair: F.transform(
        F.sequence(F.lit(0), F.size(pair["item"]) - 1),
        lambda k: F.when(
            (k + F.col("shift") >= 0) & (F.get(pair["codes"], k + F.col("shift")) == F.get(pair["item"], k)), 1
        ).otherwise(0),
    ))
    best = let(equal, lambda same: F.array_max(F.transform(
        F.sequence(F.lit(0), F.size("item") - size),
        lambda k: F.struct(
            F.aggregate(F.slice(same, k + 1, size), F.lit(0), lambda total, x: total + x).alias("n_equal"),
            (-k - F.col("shift")).alias("back"),
        ),
    )))
    least = least_equal(F.size("item"))
    return (
        lined.select("doc_id", "item_id", best.alias("best"), least.alias("least")).where(F.col("best.n_equal") >= F.col("least"))
        .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("start"), F.col("best.n_equal").alias("n_equal"))
    )
