"""Corpus jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe,
    centroids,
    decontaminate,
    html_text,
    language_id,
    neighbours,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vectors,
    warc,
    whitening,
)
from shoplens.operators.common import checkpointed
from shoplens.session import work_dir

# Hosts and the beginnings of paths that pages may or may not come from; the longest fit decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOKEN_LIMIT = 1024
CAPTURE_DATE = "2025-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and digest the token ids and the decoded text."""
    encoded = bpe.bpe_encode(table(spark, folder, "documents").select("doc_id", "text"))
    return bpe.bpe_decode(encoded.select("doc_id", "token_ids")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates that it belongs to."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), radius=2, shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier learned from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and assemble the captures from the archives."""
    archives = work_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives, CAPTURE_DATE)
    captures = warc.assemble_captures(warc.read_records(spark, archives).drop("payload"))
    rows = captures.select(
        "capture_id",
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.col("response.refers_to").alias("target_id"),
    )
    rows = checkpointed(rows)
    # Only revisits and the captures that they refer to take part in the join.
    revisits = rows.where("target_id is not null")
    targets = rows.join(revisits.select(F.col("target_id").alias("capture_id")).distinct(), "capture_id", "left_semi")
    targets = targets.select(F.col("capture_id").alias("target_id"), F.col("page_id").alias("refers_to"))
    responses = rows.where("target_id is null").withColumn("refers_to", F.lit(None).cast("long"))
    return responses.unionByName(revisits.join(targets, "target_id", "left")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those over a context of 1024."""
    counted = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from n-grams of those with a known one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_language(docs.select("doc_id", "text"), language_id.learn_languages(docs))
    return found.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by its text statistics."""
    return quality.judge_quality(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    embeddings = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight components of largest variance, scaled to unit variance."""
    rows = vectors.finite_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    width = vectors.widest(rows)
    # Whole numbers have exact sums; the offset keeps them positive and does not change a covariance.
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    fit = whitening.whiten(vectors.padded(rows, width).select("vec_id", whole.alias("vector")), width, components=8)
    sums = F.array(*[F.lit(s).cast("long") for s in fit.sums]).cast("array<long>")
    n = F.lit(fit.n).cast("long")
    squares = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    out = fit.rows.select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, x: a + x).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    )
    explained = F.array(*[F.lit(e).cast("double") for e in fit.explained]).cast("array<double>")
    return out.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).cast("double").alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 40, after five rounds."""
    rows = vectors.finite_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    rows = centroids.whole_numbers(rows.where(F.size("embedding") == 64), scale=256)
    found = centroids.cluster_vectors(rows, centroids.smallest_digests(rows, 40, "2:"), rounds=5)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroids.digest(F.col("centroid")).alias("centroid_sha256")
    )
