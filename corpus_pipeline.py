"""Training corpus from raw documents: toxic, unreadable, repeated and benchmark texts go, the rest is encoded.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds the tables
``labels`` and ``benchmark`` as Parquet. All stages but the last return the columns of
``docs``. Rows need no unique id, null texts go with the unreadable ones, and an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import bpe_decode, bpe_encode
from shoplens.llm.decontaminate import find_leaks
from shoplens.llm.language_id import UNKNOWN, identify_language, learn_languages
from shoplens.llm.simhash import simhash_groups
from shoplens.llm.toxicity import fit_toxicity, score_toxicity
from shoplens.session import work_dir

# Least share of a text's letter groups that its language must know.
LEAST_LANGUAGE_SCORE = 0.3


def apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` under numbered column names, which no added column clashes with, and that of ``text``."""
    names = [f"_column_{k}" for k in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as ``apart`` names them, with a row number ``_row``, stored and read back.

    Generated numbers follow the partitions of a read, which change with the cores at hand.
    Stored ones are the same on every read.
    """
    path = work_dir(spark, "numbered")
    apart(docs)[0].withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id``, the row number, and ``text`` of the numbered ``rows`` of ``docs``."""
    return rows.select(F.col("_row").alias("doc_id"), F.col(apart(docs)[1]).alias("text"))


def without(rows: DataFrame, dropped: DataFrame, docs: DataFrame) -> DataFrame:
    """The numbered ``rows`` of ``docs`` whose numbers are no ``doc_id`` of ``dropped``, as ``docs`` names them."""
    kept = rows.join(dropped.select(F.col("doc_id").alias("_row")), "_row", "left_anti")
    return kept.drop("_row").toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores under 0.5."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows, text = apart(docs)
    return score_toxicity(rows, model, text).where("score < 0.5").drop("score").toDF(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with some certainty; if none can be learned, all with a letter."""
    rows, text = apart(docs)
    filters = learn_languages(docs)
    if filters is None:
        return rows.where(F.col(text).rlike(r"\p{L}")).toDF(*docs.columns)
    found = identify_language(rows, filters, text)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = numbered(spark, docs)
    groups = simhash_groups(texts(rows, docs), radius=2, shingle=3)
    return without(rows, groups.where("doc_id <> component_id"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    rows = numbered(spark, docs)
    leaks = find_leaks(texts(rows, docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(rows, leaks, docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Id, token ids and their number for each document, and whether decoding gives its text back."""
    encoded = bpe_encode(docs.select("doc_id", "text"))
    # A digest stands for each text while ids are decoded, so that tasks do not hold the texts twice.
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest")
    return bpe_decode(encoded.select("doc_id", "token_ids", digest)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("_digest")).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    out = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
