import math

from shoplens.operators import analysis
from tests.helpers import frame, rows

# Made-up dictionary words and names for the analysis tests.
LEXICON = [
    {"term": "红烧", "canonical": None, "category_id": None},
    {"term": "烧肉", "canonical": None, "category_id": 3},
    {"term": "红烧肉", "canonical": None, "category_id": None},
    {"term": "面馆", "canonical": None, "category_id": 1},
    {"term": "面店", "canonical": "面馆", "category_id": None},
    {"term": "crimson", "canonical": "red", "category_id": None},
    {"term": "red", "canonical": None, "category_id": None},
]


def test_fine_tokens_keep_overlaps_and_uncovered_characters(spark):
    lex = frame(spark, "lexicon", LEXICON)
    shops = spark.createDataFrame([(1, "\t红烧肉饭 Crimson２ "), (2, "（）"), (3, "面店x")], "id long, name string")
    toks = analysis.explode_tokens(analysis.fine_tokens(shops, "id", "name", lex), "id")
    assert rows(toks, "id", "position", "token", "term") == [
        (1, 0, "红烧", "红烧"), (1, 0, "红烧肉", "红烧肉"), (1, 1, "烧肉", "烧肉"), (1, 3, "饭", "饭"),
        (1, 5, "crimson2", "crimson2"), (3, 0, "面店", "面馆"), (3, 2, "x", "x"),
    ]


def test_coarse_tokens_cut_longest_first(spark):
    lex = frame(spark, "lexicon", LEXICON)
    kws = spark.createDataFrame([(1, "红烧肉面馆"), (2, "烧肉 red  RED"), (3, "   ")], "k long, kw string")
    toks = analysis.explode_tokens(analysis.coarse_tokens(kws, "k", "kw", lex), "k")
    assert rows(toks, "k", "position", "token") == [
        (1, 0, "红烧肉"), (1, 3, "面馆"), (2, 0, "烧肉"), (2, 3, "red"), (2, 8, "red"),
    ]


def test_tag_tokens_keep_case_and_count_repeats(spark):
    shops = frame(spark, "shop", [{"id": 1, "tags": "wifi  WIFI wifi"}, {"id": 2, "tags": ""}, {"id": 3, "tags": None}])
    assert rows(analysis.tag_tokens(shops), "shop_id", "token", "tf") == [(1, "WIFI", 1), (1, "wifi", 2)]


def test_postings_and_statistics_follow_their_laws(spark):
    lex = frame(spark, "lexicon", LEXICON)
    shops = frame(spark, "shop", [
        {"id": 1, "name": "红烧肉", "tags": "a b a"}, {"id": 2, "name": "面店面馆", "tags": ""},
        {"id": 3, "name": "!!", "tags": "b"},
    ])
    post = analysis.term_postings(shops, lex)
    per_shop = {}
    for r in post.collect():
        per_shop.setdefault((r.field, r.shop_id), []).append((r.tf, r.dl))
    for vals in per_shop.values():
        assert sum(tf for tf, _ in vals) == vals[0][1]
    assert ("name", 3) not in per_shop
    stats = {(r.field, r.term): r for r in analysis.term_statistics(analysis.field_documents(shops, lex)).collect()}
    assert stats[("name", "面馆")].df == 1 and stats[("name", "面馆")].n_docs == 2
    assert stats[("tags", "b")].df == 2 and stats[("tags", "b")].n_docs == 2
    assert math.isclose(stats[("tags", "b")].avgdl, 2.0)


def test_a_long_word_adds_no_candidates_elsewhere(spark):
    names = spark.createDataFrame([(1, "红烧肉饭面馆面店红烧"), (2, "馆" * 50)], "id long, _text string")

    def candidates(lexicon):
        return analysis._candidate_rows(names, "id", analysis.word_lengths(frame(spark, "lexicon", lexicon))).count()

    long_word = {"term": "长" * 40, "canonical": None, "category_id": None}
    assert candidates(LEXICON + [long_word]) == candidates(LEXICON) < 2 * 60
