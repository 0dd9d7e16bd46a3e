import math

from pyspark.sql import functions as F

from shoplens.operators import analysis, common, relevance
from tests.helpers import frame

# A made-up catalogue: three shops near (31.23, 121.47), one of a disabled seller.
LEX = [
    {"term": "面馆", "canonical": None, "category_id": None},
    {"term": "便宜", "canonical": None, "category_id": 2},
]
SHOPS = [
    {"id": 1, "name": "老面馆", "remark_score": 4.0, "price_per_man": 30, "latitude": 31.24, "longitude": 121.47,
     "category_id": 1, "tags": "wifi quiet", "seller_id": 10},
    {"id": 2, "name": "新面馆", "remark_score": 3.0, "price_per_man": 20, "latitude": 31.23, "longitude": 121.47,
     "category_id": 2, "tags": "wifi", "seller_id": 10},
    {"id": 3, "name": "面馆面馆", "remark_score": 5.0, "price_per_man": 10, "latitude": 31.23, "longitude": 121.47,
     "category_id": 1, "tags": "", "seller_id": 11},
    {"id": 4, "name": "茶楼", "remark_score": 2.0, "price_per_man": 50, "latitude": 31.3, "longitude": 121.5,
     "category_id": 2, "tags": "view", "seller_id": 10},
]


def _tables(spark):
    from decimal import Decimal

    shop = frame(spark, "shop", [
        {**s, "remark_score": Decimal(str(s["remark_score"])), "latitude": Decimal(str(s["latitude"])),
         "longitude": Decimal(str(s["longitude"]))} for s in SHOPS
    ])
    seller = frame(spark, "seller", [
        {"id": 10, "name": "a", "remark_score": Decimal("4.0"), "disabled_flag": 0},
        {"id": 11, "name": "b", "remark_score": Decimal("4.0"), "disabled_flag": 1},
    ])
    category = frame(spark, "category", [{"id": 1, "name": "noodles", "sort": 1}, {"id": 2, "name": "tea", "sort": 2}])
    return shop, seller, category, frame(spark, "lexicon", LEX)


def _requests(spark, reqs):
    from decimal import Decimal

    base = {"latitude": Decimal("31.230000"), "longitude": Decimal("121.470000")}
    return frame(spark, "search_request", [{**base, **r} for r in reqs])


def test_recalled_pairs_are_made_in_many_tasks_and_not_grouped(spark, monkeypatch):
    # Made-up keywords: 'a' matches shops inside and outside its category, 'b' signals two categories, 'c' none.
    monkeypatch.setattr(common, "PAIRS_PER_PART", 50)
    shops = {k: k % 4 for k in range(80)}
    named, signalled = {("a", k): k / 7 + 1 for k in range(0, 80, 3)} | {("c", 5): 2.0}, {("a", 1), ("b", 2), ("b", 3)}
    requests = {k: "abc"[k % 3] for k in range(30)}
    found = relevance.intent_recall_expansion(
        spark.createDataFrame(list(requests.items()), "request_id bigint, keyword string"),
        spark.createDataFrame([(*k, v) for k, v in named.items()], "keyword string, shop_id bigint, bm25 double"),
        spark.createDataFrame(sorted(signalled), "keyword string, category_id int"),
        frame(spark, "shop", [{"id": k, "category_id": c} for k, c in shops.items()]), salts=3,
    )
    assert "hashpartitioning(request_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.select(F.spark_partition_id()).distinct().count() > 8
    want = [
        (request, shop, named.get((word, shop), 0.0), (word, shop) in named, (word, category) in signalled)
        for request, word in requests.items() for shop, category in shops.items()
        if (word, shop) in named or (word, category) in signalled
    ]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_name_search_ranks_shops_once_per_keyword(spark):
    shop, _, _, lex = _tables(spark)
    docs = analysis.field_documents(shop, lex).where("field = 'name'")
    postings = docs.select("field", "shop_id", "dl", F.explode("terms").alias("t")).select("field", "shop_id", "t.term", "t.tf", "dl")
    reqs = _requests(spark, [{"request_id": i, "keyword": ["面馆", "老面馆", "茶"][i % 3]} for i in range(9)]).select(*relevance.REQUEST_COLUMNS)
    stats = analysis.term_statistics(docs)
    found = relevance.first_by_name(reqs, postings, stats, lex, k=2)
    assert "windowspecdefinition(keyword" in found._jdf.queryExecution().optimizedPlan().toString()
    want = {}
    for m in relevance.name_match_bm25(reqs, postings, stats, lex).collect():
        want.setdefault(m.request_id, []).append((-round(m.bm25, 9), m.shop_id))
    want = sorted((r, i, shop) for r, all_of in want.items() for i, (_, shop) in enumerate(sorted(all_of)[:2], start=1))
    assert sorted((r.request_id, r.rank, r.shop_id) for r in found.collect()) == want
