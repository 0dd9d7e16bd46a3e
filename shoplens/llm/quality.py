"""Quality rules: plain text statistics, and robust outliers of each language and source.

The statistics of a text are transformed into a vector. For every language and source a
minimum-covariance-determinant estimate finds the centre and spread of its densest three
quarters, and texts far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common import checkpointed
from shoplens.session import work_dir
from shoplens.sources.versioned import write_table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The vector's parts, each with the spread below which differences never matter.
VECTOR: dict[str, tuple[Callable[[], Column], float]] = {
    "length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.1),
    "symbols": (lambda: F.log1p(100 * F.col("n_symbols") / F.col("word_chars")), 0.3),
    "lines": (lambda: F.log1p(F.col("n_dup_lines").cast("double")), 0.5),
    "repeats": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.1),
}
CORE = 0.75
# Later steps move an estimate by less than what decides about a text.
STEPS = 3
# Share of texts from a normal distribution that would be rejected.
REJECTED = 1e-6
# Rows of its language that steady the estimate of a source.
SHARED_ROWS = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """The words that lie in a window of eight which occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def starts(pairs: Column) -> Column:
            repeated = F.filter(pairs, lambda pair, k: (
                F.coalesce(F.get(pairs, k - 1)["h"] == pair["h"], F.lit(False))
                | F.coalesce(F.get(pairs, k + 1)["h"] == pair["h"], F.lit(False))
            ))
            return F.array_sort(F.transform(repeated, lambda pair: pair["k"]))

        # Each window adds the words that the one before it does not reach.
        return F.aggregate(
            let(ordered, starts),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("sum")),
            lambda state, k: F.struct(k.alias("last"), (state["sum"] + F.least(F.lit(WINDOW), k - state["last"])).alias("sum")),
            lambda state: state["sum"],
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda k: F.xxhash64(*(F.get(hashes, k + o) for o in range(WINDOW))),
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, count))


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are divided by ASCII white space. A null text has no words. Other columns pass
    through; those named like a statistic are replaced.
    """
    kept = [df[name] for name in df.columns if name.lower() not in STATISTICS]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    held = df.select(*kept, words.alias("_words"))
    return held.select(
        *(held[name] for name in held.columns if name != "_words"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )


def chi_square(x: float, degrees: int) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < share else (low, middle)
    return low


def squared_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from the estimate beside each."""
    for i, part in enumerate(VECTOR):
        rest = F.col(part) - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("factor")[i * len(VECTOR) + j] * F.col(f"_y{j}")
        rows = rows.withColumn(f"_y{i}", rest / F.col("factor")[i * len(VECTOR) + i])
    parts = [f"_y{i}" for i in range(len(VECTOR))]
    return rows.withColumn("d2", sum(F.col(part) ** 2 for part in parts)).drop(*parts)


def estimate(core: DataFrame) -> DataFrame:
    """Centre and triangular covariance factor of each ``lang_key`` and ``source_key``.

    The rows of a whole language, weighted as SHARED_ROWS, steady the estimate of each source.
    """
    names, size = list(VECTOR), len(VECTOR)
    products = {f"p{i}_{j}": F.col(names[i]) * F.col(names[j]) for i in range(size) for j in range(i + 1)}
    sums = {f"s{i}": F.col(name) for i, name in enumerate(names)} | products
    own = core.groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(value).alias(name) for name, value in sums.items())
    )
    whole = own.groupBy("lang_key").agg(*((F.sum(name) / F.sum("n")).alias(f"all_{name}") for name in sums))
    both = own.join(whole, "lang_key").select("lang_key", "source_key", *(
        ((F.col(name) + SHARED_ROWS * F.col(f"all_{name}")) / (F.col("n") + SHARED_ROWS)).alias(name) for name in sums
    ))
    # The densest rows alone understate the spread; for normal data this factor makes up for it.
    spread = CORE / chi_square(chi_square_quantile(CORE, size), size + 2)
    for i in range(size):
        for j in range(i + 1):
            value = spread * (F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}"))
            for k in range(j):
                value = value - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            if i == j:
                floor = VECTOR[names[i]][1] ** 2
                value = F.sqrt(F.greatest(value + floor, F.lit(floor / 2)))
            else:
                value = value / F.col(f"l{j}_{j}")
            both = both.withColumn(f"l{i}_{j}", value)
    zero = F.lit(0.0)
    factor = [F.col(f"l{i}_{j}") if j <= i else zero for i in range(size) for j in range(size)]
    return both.select(
        "lang_key", "source_key", F.array(*(F.col(f"s{i}") for i in range(size))).alias("centre"), F.array(*factor).alias("factor")
    )


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``lang_key`` and ``source_key``.

    The first core lies around the medians. Each step then estimates centre and covariance
    from the core and takes the nearest three quarters of the rows as the next core, which
    never raises the determinant.
    """
    keys, names = ["lang_key", "source_key"], list(VECTOR)
    folder = work_dir(vectors.sparkSession, "text_estimates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # One row per group. A stored table has a known size, so Spark sends a small one to every
        # task, and the rows of a large group stay where they are.
        return write_table(df, f"{folder}/{name}")

    quarters = vectors.groupBy(keys).agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{n}") for n in names))
    centred = vectors.join(stored(quarters, "quarters"), keys).withColumn("d2", sum(
        ((F.col(n) - F.col(f"q_{n}")[1]) / F.greatest((F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349, F.lit(floor))) ** 2
        for n, (_, floor) in VECTOR.items()
    )).select(*keys, *names, "d2")
    for step in range(STEPS + 1):
        reach = stored(centred.groupBy(keys).agg(F.percentile_approx("d2", CORE, 1000).alias("reach")), f"reach{step}")
        found = stored(estimate(centred.join(reach, keys).where("d2 <= reach")), f"found{step}")
        if step < STEPS:
            centred = squared_distance(vectors.join(found, keys)).select(*keys, *names, "d2")
    return found


def judge_quality(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per row of ``df``: ``key``, the statistics, ``base_failed`` and ``kept``.

    A text fails the base rules with under 20 words, or if over 30 % of its words lie in
    repeated windows. Of the others, those far from the estimate of their language and source
    are not kept. Rows without a language or source form groups of their own. Null and empty
    texts fail; repeated rows are judged alike; an empty table gives an empty one.
    """
    group = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for name in (lang, source)]
    base = text_statistics(df.select(key, text, group[0].alias("lang_key"), group[1].alias("source_key")), text).drop(text)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    base = checkpointed(base.withColumn("base_failed", failed))
    # Rows that fail anyway keep no vector, so that texts without words need none.
    vectors = base.select("*", *(F.when(~F.col("base_failed"), part()).alias(name) for name, (part, _) in VECTOR.items()))
    found = robust_estimates(vectors.where("not base_failed").select("lang_key", "source_key", *VECTOR))
    judged = squared_distance(vectors.join(found, ["lang_key", "source_key"], "left"))
    limit = chi_square_quantile(1 - REJECTED, len(VECTOR))
    kept = F.when(F.col("base_failed"), False).otherwise(F.col("d2") <= limit)
    return judged.select(key, *STATISTICS, "base_failed", kept.alias("kept"))
