"""Query understanding and text relevance over the inverted index.

Keywords are analysed once per distinct keyword string, not once per request, so a hot
keyword costs one analysis; matches are then fanned out to the requests that carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import trim_space
from shoplens.operators import analysis
from shoplens.operators.common import checkpointed, join_many_to_many, spread

REQUEST_COLUMNS = ["request_id", "keyword", "latitude", "longitude", "orderby", "category_id", "tags"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, accepted, err_code) per distinct request; 10005 for a blank keyword or no coordinates."""
    reqs = requests.dropDuplicates(["request_id"])
    bad = (
        F.col("keyword").isNull() | (F.length(trim_space(F.col("keyword"))) == 0)
        | F.col("latitude").isNull() | F.col("longitude").isNull()
    )
    return reqs.select(
        "request_id", (~bad).alias("accepted"), F.when(bad, F.lit(10005)).cast("int").alias("err_code")
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """The distinct requests the search answers, with the columns it needs."""
    checked = validate_requests(requests).where("accepted").select("request_id")
    return requests.dropDuplicates(["request_id"]).join(checked, "request_id", "left_semi").select(*REQUEST_COLUMNS)


def keyword_terms(requests: DataFrame, lexicon: DataFrame, synonyms: bool = True) -> DataFrame:
    """(keyword, term, qtf): query terms of each distinct keyword with repeat counts.

    Terms are canonical, or with ``synonyms`` off the tokens as typed.
    """
    keywords = requests.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    toks = analysis.coarse_tokens(keywords, "keyword", "keyword", lexicon)
    terms = F.transform(F.col("tokens"), lambda t: t["term" if synonyms else "token"])
    counted = toks.select("keyword", F.explode(analysis._counted(terms)).alias("t"))
    return counted.select("keyword", F.col("t.term").alias("term"), F.col("t.tf").alias("qtf"))


def keyword_matches(kw_terms: DataFrame, postings: DataFrame, stats: DataFrame, field: str = "name") -> DataFrame:
    """(keyword, shop_id, bm25, matched) for every shop sharing a term with a keyword in ``field``."""
    st = stats.where(F.col("field") == field).select("term", "df", "n_docs", "avgdl")
    weighted = kw_terms.join(st, "term").select(
        "keyword", "term", "qtf", analysis.bm25_idf(F.col("df"), F.col("n_docs")).alias("idf"), "avgdl"
    )
    post = postings.where(F.col("field") == field).select("term", "shop_id", "tf", "dl")
    # The keyword side is computed from the requests; adaptive execution broadcasts it once
    # its measured size is known, and splits a hot term's postings if it stays a shuffle join.
    # A keyword has few terms, but each of them may bring thousands of shops.
    hits = post.join(spread(weighted, "keyword"), "term")
    contrib = F.col("qtf") * F.col("idf") * analysis.bm25_term(F.col("tf"), F.col("dl"), F.col("avgdl"))
    return hits.groupBy("keyword", "shop_id").agg(
        F.sum(contrib).alias("bm25"), F.count(F.lit(1)).cast("int").alias("matched")
    )


def word_matches(kw_terms: DataFrame, postings: DataFrame, stats: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What keywords find by name, word by word: (keyword, word) and (word, text_score, weight, <columns of docs>).

    A word is a term with its count in the keyword, shared by all keywords that have it so, or a
    whole keyword, which stands for the shops that hold two or more of its terms. These few are
    found by pairs of terms. Keywords are never joined to all their shops, whose number grows with
    the product of both. A shop's BM25 for a keyword is its largest ``text_score`` over the
    keyword's words, and its weights add up to one.
    """
    st = stats.where(F.col("field") == "name").select("term", analysis.bm25_idf(F.col("df"), F.col("n_docs")).alias("idf"), "avgdl")
    terms = checkpointed(kw_terms.join(st, "term").withColumn("word", F.concat_ws(" ", F.lit("term"), "term", F.col("qtf").cast("string"))))
    asked = terms.select("word", "term", "qtf", "idf", "avgdl").dropDuplicates(["word"])
    score = F.col("qtf") * F.col("idf") * analysis.bm25_term(F.col("tf"), F.col("dl"), F.col("avgdl"))
    names = postings.where(F.col("field") == "name").select("term", "shop_id", "tf", "dl").join(docs.select("shop_id"), "shop_id", "left_semi")
    single = checkpointed(names.join(asked, "term").select("word", "term", "shop_id", score.alias("text_score")))

    def pairs(df: DataFrame, key: str) -> DataFrame:
        other = df.select(key, F.col("term").alias("_other"))
        return df.select(key, "term").join(other, key).where(F.col("term") < F.col("_other"))

    held = pairs(single.select("shop_id", "term").distinct(), "shop_id")
    both = pairs(terms, "keyword").join(held, ["term", "_other"]).select("keyword", "shop_id").distinct()
    several = both.join(terms.select("keyword", "word"), "keyword").join(single, ["word", "shop_id"]).groupBy("keyword", "shop_id").agg(
        F.sum("text_score").alias("text_score"), (F.lit(1) - F.count(F.lit(1))).alias("weight")
    )
    whole = F.concat_ws(" ", F.lit("keyword"), "keyword").alias("word")
    several = checkpointed(several.select("keyword", whole, "shop_id", "text_score", "weight"))
    words = terms.select("keyword", "word").unionByName(several.select("keyword", "word").distinct())
    found = single.select("word", "shop_id", "text_score", F.lit(1).cast("bigint").alias("weight")).unionByName(several.drop("keyword"))
    return checkpointed(words), checkpointed(found.join(docs, "shop_id"))


def name_match_bm25(requests: DataFrame, postings: DataFrame, stats: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(request_id, shop_id, bm25, matched, <request columns>) for every request and name-matching shop.

    ``requests`` should already be distinct per request_id.
    """
    kw = keyword_terms(requests, lexicon)
    by_keyword = keyword_matches(kw, postings, stats, "name")
    return requests.join(by_keyword, "keyword")


def first_by_name(requests: DataFrame, postings: DataFrame, stats: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """(request_id, rank, shop_id, score): the first ``k`` shops of each request by the BM25 of their names.

    Requests with the same keyword have the same ones, so they are found once per keyword.
    """
    matches = keyword_matches(keyword_terms(requests, lexicon), postings, stats, "name")
    # Scores that agree to nine digits are ties, whatever the order of summation.
    place = F.row_number().over(Window.partitionBy("keyword").orderBy(-F.round("bm25", 9), "shop_id"))
    first = matches.withColumn("rank", place.cast("int")).where(F.col("rank") <= k)
    return requests.select("request_id", "keyword").join(first, "keyword").select("request_id", "rank", "shop_id", F.col("bm25").alias("score"))


def infer_request_categories(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(request_id, token, category_id): intent tokens of each request's keyword.

    The keyword gets the index-side analysis; tokens are synonym-resolved, and each distinct
    resolved token with a category is one intent token.
    """
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "keyword")
    return reqs.join(keyword_categories(reqs, lexicon), "keyword").select("request_id", "token", "category_id")


def keyword_categories(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(keyword, token, category_id): intent tokens of each distinct keyword."""
    keywords = requests.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    toks = analysis.fine_tokens(keywords, "keyword", "keyword", lexicon)
    tokens = analysis.explode_tokens(toks, "keyword").where(F.col("category_id").isNotNull())
    return tokens.select("keyword", F.col("term").alias("token"), "category_id").distinct()


def intent_recall_expansion(requests: DataFrame, matches: DataFrame, categories: DataFrame, shop: DataFrame, salts: int = 32) -> DataFrame:
    """(request_id, shop_id, text_score, by_name, by_intent): name matches plus all shops of intent categories.

    ``requests`` has distinct ids with their keyword, ``matches`` what each keyword finds by
    name, ``categories`` distinct (keyword, category_id). What a keyword finds both ways is
    settled before requests are joined, so the pairs themselves are neither grouped nor shuffled.
    Shops of a category are dealt to ``salts`` scopes, which keeps the lists of named shops short.
    """
    salt = F.pmod(F.xxhash64("shop_id"), F.lit(salts)).cast("int").alias("_salt")
    shops = shop.select(F.col("id").alias("shop_id"), "category_id")
    categories = checkpointed(categories)
    named = matches.join(shops, "shop_id", "left").join(categories.withColumn("_signalled", F.lit(True)), ["keyword", "category_id"], "left")
    named = checkpointed(named.select("keyword", "shop_id", "category_id", "bm25", F.coalesce("_signalled", F.lit(False)).alias("by_intent")))
    by_name = join_many_to_many(named, requests, "keyword").select(
        "request_id", "shop_id", F.col("bm25").alias("text_score"), F.lit(True).alias("by_name"), "by_intent"
    )
    both = named.where("by_intent").groupBy("keyword", "category_id", salt).agg(F.collect_list("shop_id").alias("_named"))
    scopes = categories.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    scopes = scopes.join(both, ["keyword", "category_id", "_salt"], "left")
    scope = F.concat_ws(" ", F.col("category_id").cast("string"), F.col("_salt").cast("string")).alias("_scope")
    looking = requests.join(scopes, "keyword").select("request_id", scope, F.coalesce("_named", F.array().cast("array<bigint>")).alias("_named"))
    members = shops.where("category_id is not null").select("shop_id", "category_id", salt).select("shop_id", scope)
    by_intent = join_many_to_many(members, looking, "_scope").where(~F.array_contains("_named", F.col("shop_id"))).select(
        "request_id", "shop_id", F.lit(0.0).alias("text_score"), F.lit(False).alias("by_name"), F.lit(True).alias("by_intent")
    )
    return by_name.unionByName(by_intent)
