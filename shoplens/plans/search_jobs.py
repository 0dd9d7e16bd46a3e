"""Search jobs over a folder of tables: the batch search, its facets, response and text parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import analysis, relevance, search, search_reports
from shoplens.operators.search_index import SearchIndex
from shoplens.session import work_dir
from shoplens.sources.tables import Tables


def _recall(t: Tables) -> search.Recall:
    return search.recall(t.search_request, t.shop, t.category, t.seller, t.lexicon)


def shop_search(spark: SparkSession, base: str) -> DataFrame:
    """Top ten shops per accepted request by the blended text, distance and rating score."""
    return search.search_hits(_recall(Tables(spark, base)))


def shop_search_category_boost(spark: SparkSession, base: str) -> DataFrame:
    """The search with 3 extra points per keyword intent token naming the shop's category."""
    return search.search_hits(_recall(Tables(spark, base)), search.SearchConfig(category_boost=search.CATEGORY_BOOST))


def search_tag_facets(spark: SparkSession, base: str) -> DataFrame:
    """Top ten tag counts per request over every eligible shop."""
    return search.request_facets(_recall(Tables(spark, base)))


def search_response(spark: SparkSession, base: str) -> DataFrame:
    """One assembled answer per accepted request: hits, categories and tag counts."""
    t = Tables(spark, base)
    found = _recall(t)
    hits, facets = search.search_hits(found), search.request_facets(found)
    return search.search_response(found.requests, hits, facets, t.shop, t.seller, t.category)


def _stored_index(t: Tables, path: str | None) -> SearchIndex:
    """The index at ``path``, built from the tables if it is not there yet."""
    index = SearchIndex(t.spark, path or work_dir(t.spark, "search_index"))
    if not index.exists():
        index.build(t.shop, t.category, t.seller, t.lexicon)
    return index


def unanswered_keywords(spark: SparkSession, base: str, index_path: str | None = None) -> DataFrame:
    """Keywords that left accepted requests without a shop, and how many shops they match at all."""
    t = Tables(spark, base)
    return search_reports.unanswered_keywords(t.search_request, _stored_index(t, index_path), t.lexicon)


def search_synonym_expansion(spark: SparkSession, base: str, index_path: str | None = None) -> DataFrame:
    """Each request's first shops with keywords matched as typed, and how many shops fit with and without synonyms."""
    t = Tables(spark, base)
    return search_reports.synonym_effect(t.search_request, _stored_index(t, index_path), t.lexicon)


def validate_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """Accepted flag and error code per distinct request."""
    return relevance.validate_requests(Tables(spark, base).search_request)


def segment_names_fine(spark: SparkSession, base: str) -> DataFrame:
    """Index-side tokens of every shop name."""
    t = Tables(spark, base)
    toks = analysis.fine_tokens(t.shop.select("id", "name"), "id", "name", t.lexicon)
    return analysis.explode_tokens(toks, "id", "shop_id").select("shop_id", "position", "token")


def segment_keywords_coarse(spark: SparkSession, base: str) -> DataFrame:
    """Query-side tokens of every distinct request's keyword, numbered from 1."""
    t = Tables(spark, base)
    reqs = t.search_request.dropDuplicates(["request_id"]).select("request_id", "keyword")
    keywords = reqs.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    toks = analysis.coarse_tokens(keywords, "keyword", "keyword", t.lexicon)
    numbered = toks.select("keyword", F.posexplode("tokens").alias("i", "t"))
    per_kw = numbered.select("keyword", (F.col("i") + 1).cast("int").alias("ord"), F.col("t.token").alias("token"))
    return reqs.join(per_kw, "keyword").select("request_id", "ord", "token")


def tag_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tag tokens per shop with their counts."""
    return analysis.tag_tokens(Tables(spark, base).shop)


def term_postings(spark: SparkSession, base: str) -> DataFrame:
    """The inverted index over names and tags."""
    t = Tables(spark, base)
    return analysis.term_postings(t.shop, t.lexicon)


def term_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Document frequency, corpus size and mean length per field and term."""
    t = Tables(spark, base)
    return analysis.term_statistics(analysis.field_documents(t.shop, t.lexicon))


def _name_index(t: Tables) -> tuple[DataFrame, DataFrame]:
    docs = analysis.field_documents(t.shop, t.lexicon).where(F.col("field") == "name")
    postings = docs.select("field", "shop_id", "dl", F.explode("terms").alias("t")).select(
        "field", "shop_id", F.col("t.term").alias("term"), F.col("t.tf").alias("tf"), "dl"
    )
    return postings, analysis.term_statistics(docs)


def name_match_bm25(spark: SparkSession, base: str) -> DataFrame:
    """BM25 of every shop whose name shares a term with a request's keyword."""
    t = Tables(spark, base)
    postings, stats = _name_index(t)
    reqs = t.search_request.dropDuplicates(["request_id"]).select(*relevance.REQUEST_COLUMNS)
    hits = relevance.name_match_bm25(reqs, postings, stats, t.lexicon)
    return hits.select("request_id", "shop_id", "bm25", "matched")


def search_name_plain(spark: SparkSession, base: str) -> DataFrame:
    """Top ten shops per accepted request by name BM25 alone."""
    t = Tables(spark, base)
    postings, stats = _name_index(t)
    reqs = relevance.accepted_requests(t.search_request)
    return relevance.first_by_name(reqs, postings, stats, t.lexicon)


def infer_request_categories(spark: SparkSession, base: str) -> DataFrame:
    """Intent tokens and their categories per request."""
    t = Tables(spark, base)
    return relevance.infer_request_categories(t.search_request, t.lexicon)


def intent_recall_expansion(spark: SparkSession, base: str) -> DataFrame:
    """Name matches plus every shop of a category the keyword signals, per request."""
    t = Tables(spark, base)
    postings, stats = _name_index(t)
    reqs = t.search_request.dropDuplicates(["request_id"]).select("request_id", "keyword")
    matches = relevance.keyword_matches(relevance.keyword_terms(reqs, t.lexicon), postings, stats)
    categories = relevance.keyword_categories(reqs, t.lexicon).select("keyword", "category_id").distinct()
    return relevance.intent_recall_expansion(reqs, matches, categories, t.shop)
