"""Text analysis and the inverted index.

Shop names and search keywords are mixed Han and Latin text. After folding (trim, full-width
to ASCII, lower case) every maximal run of ASCII letters and digits is one token. Han runs are
matched against the lexicon:

* the index side (``fine_tokens``) emits every lexicon word occurring in a run, overlaps
  included, plus each Han character no word covers;
* the query side (``coarse_tokens``) cuts each run greedily from the left, taking the longest
  lexicon word at each point or else a single character.

The lexicon lookup is an equi-join of bounded substrings against the dictionary, which is
broadcast after a size check. Candidate rows are gathered back per text with one shuffle;
everything after that is per-row array work, so postings come out without another exchange.
Synonym variants are replaced by their canonical term when tokens become index terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import fold

HAN_RUN = r"^\p{IsHan}+$"
WORD_CHAR = r"^[\p{IsLatin}0-9]$"
WORD_RUN = r"^[\p{IsLatin}0-9]+"
TAG_TOKEN = r"(?U)\S+"

BM25_K1 = 1.2
BM25_B = 0.75

# Longest lexicon that is sent to every task: a few MB of words.
BROADCAST_TERMS = 50_000


def resolved_lexicon(lexicon: DataFrame) -> DataFrame:
    """(term, resolved, category_id): the term, what it stands for, and that term's category."""
    lex = lexicon.select("term", "canonical")
    cats = lexicon.select(F.col("term").alias("_resolved"), F.col("category_id").alias("_category"))
    joined = lex.join(cats, F.coalesce(lex.canonical, lex.term) == F.col("_resolved"), "left")
    return joined.select(
        "term",
        F.coalesce("canonical", "term").alias("resolved"),
        F.col("_category").alias("category_id"),
    )


def word_lengths(lexicon: DataFrame) -> DataFrame:
    """(head, lengths): the lengths of the lexicon words that begin with each character."""
    return lexicon.where(F.length("term") > 1).groupBy(F.substring("term", 1, 1).alias("head")).agg(
        F.collect_set(F.length("term")).alias("lengths")
    )


def _candidate_rows(folded: DataFrame, key: str, heads: DataFrame) -> DataFrame:
    """(key, pos, len, sub, kind) rows: every word run, every Han character and the Han substrings that may be words.

    A substring may be one if some word begins with its first character and has its length, so a
    long word adds candidates only where it could begin. Positions are generated with
    ``explode``, so the substring and pattern tests are plain expressions inside whole-stage
    code generation.
    """
    text = F.col("_text")
    at = folded.select(key, "_text", F.explode(F.sequence(F.lit(0), F.length(text) - 1)).alias("pos"))
    ch = text.substr(F.col("pos") + 1, F.lit(1))
    prev = text.substr(F.col("pos"), F.lit(1))
    run = F.regexp_extract(text.substr(F.col("pos") + 1, F.length(text)), WORD_RUN, 0)
    words = at.where(ch.rlike(WORD_CHAR) & ((F.col("pos") == 0) | ~prev.rlike(WORD_CHAR))).select(
        key, "pos", F.length(run).alias("len"), run.alias("sub"), F.lit("word").alias("kind")
    )
    han_at = at.where(ch.rlike(HAN_RUN)).withColumn("_head", ch).join(heads, F.col("_head") == F.col("head"), "left")
    lengths = F.concat(F.array(F.lit(1)), F.coalesce("lengths", F.array().cast("array<int>")))
    han_at = han_at.select(key, "_text", "pos", F.explode(lengths).alias("len"))
    sub = text.substr(F.col("pos") + 1, F.col("len"))
    han = han_at.select(key, "pos", "len", sub.alias("sub"), F.lit("han").alias("kind")).where(
        (F.length("sub") == F.col("len")) & ((F.col("len") == 1) | F.col("sub").rlike(HAN_RUN))
    )
    return words.unionByName(han)


def _gather_candidates(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Per key: every word run, every Han character and every lexicon word found in the text."""
    # The resolved lexicon has one short row per lexicon row, so its length bounds the broadcast
    # side; a longer one joins by shuffle.
    resolved = resolved_lexicon(lexicon)
    short = lexicon.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS
    lex, heads = (F.broadcast(df) if short else df for df in (resolved, word_lengths(lexicon)))
    folded = df.select(F.col(key), fold(F.col(text_col)).alias("_text")).where(F.length("_text") > 0)
    cands = _candidate_rows(folded, key, heads)
    looked = cands.join(lex, cands["sub"] == lex["term"], "left")
    kept = looked.where((F.col("kind") == "word") | (F.col("len") == 1) | F.col("term").isNotNull())
    item = F.struct(
        "pos", "len", "sub", "kind", F.col("term").isNotNull().alias("matched"),
        F.coalesce("resolved", "sub").alias("resolved"), "category_id",
    )
    return kept.groupBy(key).agg(F.collect_list(item).alias("_cands"))


def _as_token(c: Column) -> Column:
    return F.struct(
        c["pos"].alias("position"), c["sub"].alias("token"), c["resolved"].alias("term"),
        c["category_id"].alias("category_id"),
    )


def fine_tokens(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """(key, tokens): index-side analysis; tokens ordered by position, then token."""
    g = _gather_candidates(df, key, text_col, lexicon)
    c = F.col("_cands")
    multi = F.filter(c, lambda x: (x["kind"] == "han") & (x["len"] > 1))
    singles = F.filter(
        c,
        lambda x: (x["kind"] == "han") & (x["len"] == 1) & (
            x["matched"] | ~F.exists(multi, lambda m: (m["pos"] <= x["pos"]) & (x["pos"] < m["pos"] + m["len"]))
        ),
    )
    words = F.filter(c, lambda x: x["kind"] == "word")
    tokens = F.transform(F.concat(words, multi, singles), _as_token)
    return g.select(key, F.array_sort(tokens).alias("tokens"))


def coarse_tokens(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """(key, tokens): query-side analysis, one non-overlapping cut, tokens in text order."""
    g = _gather_candidates(df, key, text_col, lexicon)
    c = F.col("_cands")

    def longest_at(p: Column) -> Column:
        here = F.filter(c, lambda x: (x["kind"] == "han") & x["matched"] & (x["pos"] == p))
        return F.aggregate(here, F.lit(1), lambda a, x: F.greatest(a, x["len"]))

    han_positions = F.array_sort(F.transform(F.filter(c, lambda x: (x["kind"] == "han") & (x["len"] == 1)), lambda x: x["pos"]))
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<pos:int,len:int>>").alias("cuts"))
    walk = F.aggregate(
        han_positions,
        start,
        lambda acc, p: F.when(
            p >= acc["next"],
            F.struct(
                (p + longest_at(p)).alias("next"),
                F.array_append(acc["cuts"], F.struct(p.alias("pos"), longest_at(p).alias("len"))).alias("cuts"),
            ),
        ).otherwise(acc),
    )
    han_tokens = F.transform(
        walk["cuts"],
        lambda cut: _as_token(
            F.filter(c, lambda x: (x["kind"] == "han") & (x["pos"] == cut["pos"]) & (x["len"] == cut["len"]))[0]
        ),
    )
    words = F.transform(F.filter(c, lambda x: x["kind"] == "word"), _as_token)
    return g.select(key, F.array_sort(F.concat(words, han_tokens)).alias("tokens"))


def explode_tokens(tokens: DataFrame, key: str, key_alias: str | None = None) -> DataFrame:
    """(key, position, token, term, category_id) rows from a tokens array."""
    out = tokens.select(F.col(key).alias(key_alias or key), F.explode("tokens").alias("t"))
    return out.select(key_alias or key, "t.*")


def tag_token_array(tags: Column) -> Column:
    """Maximal runs of non-white-space characters, case and width kept."""
    return F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit(TAG_TOKEN), 0)


def _counted(terms: Column) -> Column:
    """Distinct terms of an array with their counts, as array<struct<term, tf>>."""
    return F.transform(
        F.array_distinct(terms),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(terms, lambda x: x == t)).alias("tf")),
    )


def tag_tokens(shop: DataFrame) -> DataFrame:
    """(shop_id, token, tf) for every distinct tag token of a shop."""
    toks = tag_token_array(F.col("tags"))
    out = shop.select(F.col("id").alias("shop_id"), F.explode(_counted(toks)).alias("t"))
    return out.select("shop_id", F.col("t.term").alias("token"), F.col("t.tf").alias("tf"))


def name_documents(shop: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(shop_id, dl, terms) per shop whose name has a token; terms are synonym-resolved fine tokens with counts."""
    names = fine_tokens(shop.select("id", "name"), "id", "name", lexicon)
    terms = F.transform(F.col("tokens"), lambda t: t["term"])
    return names.select(F.col("id").alias("shop_id"), F.size("tokens").alias("dl"), _counted(terms).alias("terms"))


def field_documents(shop: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(field, shop_id, dl, terms) per shop and field with at least one token.

    ``terms`` is array<struct<term, tf>>. The name field holds synonym-resolved fine tokens;
    the tags field holds tag tokens as written.
    """
    name_docs = name_documents(shop, lexicon).select(F.lit("name").alias("field"), "shop_id", "dl", "terms")
    toks = tag_token_array(F.col("tags"))
    tag_docs = shop.select(
        F.lit("tags").alias("field"), F.col("id").alias("shop_id"), F.size(toks).alias("dl"), _counted(toks).alias("terms")
    ).where(F.col("dl") > 0)
    return name_docs.unionByName(tag_docs)


def term_postings(shop: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(field, shop_id, term, tf, dl): the inverted index over names and tags."""
    docs = field_documents(shop, lexicon)
    out = docs.select("field", "shop_id", "dl", F.explode("terms").alias("t"))
    return out.select("field", "shop_id", F.col("t.term").alias("term"), F.col("t.tf").alias("tf"), "dl")


def term_statistics(docs: DataFrame) -> DataFrame:
    """(field, term, df, n_docs, avgdl) from ``field_documents`` rows."""
    per_term = (
        docs.select("field", F.explode("terms").alias("t"))
        .groupBy("field", F.col("t.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("df"))
    )
    per_field = docs.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(F.col("dl").cast("double")).alias("avgdl")
    )
    # One row per indexed field, so the broadcast is bounded by the field count.
    return per_term.join(F.broadcast(per_field), "field").select("field", "term", "df", "n_docs", "avgdl")


def bm25_idf(df: Column, n_docs: Column) -> Column:
    """ln(1 + (N - df + 0.5) / (df + 0.5)), never negative."""
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25_term(tf: Column, dl: Column, avgdl: Column, k1: float = BM25_K1, b: float = BM25_B) -> Column:
    """The saturated term-frequency factor tf (k1 + 1) / (tf + k1 (1 - b + b dl / avgdl))."""
    tf = tf.cast("double")
    return tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl.cast("double") / avgdl))
