"""Listings, lookups and change images on small made-up tables, and whole jobs against their parts."""

import os

import pytest

from shoplens import schemas
from shoplens.operators import catalog, changes
from shoplens.plans import change_jobs, search_jobs
from shoplens.sources.tables import Tables
from tests.compare import row_multiset
from tests.helpers import frame


def test_late_pages_equal_early_ones(spark, monkeypatch):
    seller = frame(spark, "seller", [{"id": 3 * k, "name": f"s{k}"} for k in range(57)]).repartition(5)
    pages = [sorted(map(tuple, catalog.seller_page(seller, page, 10).collect())) for page in range(1, 8)]
    monkeypatch.setattr(catalog, "FIRST_ROWS", 0)
    assert [sorted(map(tuple, catalog.seller_page(seller, page, 10).collect())) for page in range(1, 8)] == pages
    assert [len(p) for p in pages] == [10] * 5 + [7, 0]


def test_lookups_report_missing_keys(spark):
    stored = frame(spark, "recommend", [{"user_id": 1, "shop_ids": "5,6"}, {"user_id": 2, "shop_ids": ""}, {"user_id": None, "shop_ids": "9"}])
    keys = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "user_id long")
    found = {r.user_id: (r.found, r.record and r.record.shop_ids) for r in catalog.lookup_records(stored, keys, "user_id").collect()}
    assert found == {1: (True, "5,6"), 2: (True, ""), 3: (False, None)}


def test_category_ids_beyond_the_key_are_set_aside(spark):
    def entry(seq, table, row_id):
        image = [("id", row_id), ("name", f"n{seq}")]
        return seq, None, "shopdb", table, "INSERT", [([], image)]

    log = spark.createDataFrame(
        [entry(1, "category", "5000000000"), entry(2, "category", "40"), entry(3, "seller", "5000000000"), entry(4, "seller", "x")],
        schemas.CHANGE_ENTRY,
    )
    flat = changes.flatten_changes(log)
    tables = changes.apply_change_log(*(frame(spark, name, []) for name in ("shop", "seller", "category")), flat)
    assert [(r.id, r.name) for r in tables["category"].collect()] == [(40, "n2")]
    assert [(r.id, r.name) for r in tables["seller"].collect()] == [(5_000_000_000, "n3")]
    assert sorted((r.seq, r.reason) for r in changes.quarantined_changes(flat).collect()) == [(1, "id too large"), (4, "id not an integer")]


def test_flattened_changes_equal_a_plain_loop(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    want, bad = {}, set()
    for e in Tables(spark, base).change_entry.collect():
        for k, row in enumerate(e.rows or [], start=1):
            image = {x.name: x.value for x in (row.after or row.before or []) if x.name is not None}
            text = (image.get("id") or "").strip()
            number = int(text) if text.lstrip("+-").isdigit() else None
            ours = e.schema_name == "shopdb" and e.table_name in ("shop", "seller", "category")
            want[e.seq, k] = (e.event_type, e.table_name, image, number, ours and number is not None)
            if ours and number is None:
                bad.add((e.seq, k))
    found = change_jobs.change_flatten(spark, base, f"{scratch}/bad").collect()
    assert {(r.seq, r.row_idx): (r.event_type, r.table_name, r.image, r.id, r.routed) for r in found} == want and len(found) == len(want)
    assert {(r.seq, r.row_idx) for r in spark.read.parquet(f"{scratch}/bad").collect()} == bad and bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_responses_hold_the_hits_and_the_facets(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = search_jobs.search_response(spark, base).collect()
    hits = [(r.request_id, h.rank, h.shop_id, h.distance_m) for r in rows for h in r.hits]
    assert row_multiset(hits) == row_multiset(search_jobs.shop_search(spark, base).select("request_id", "rank", "shop_id", "distance_m").collect())
    tags = [(r.request_id, k, t.tag, t.num) for r in rows for k, t in enumerate(r.tag_counts, start=1)]
    assert row_multiset(tags) == row_multiset(search_jobs.search_tag_facets(spark, base).collect())
    accepted = search_jobs.validate_search_requests(spark, base).where("accepted").select("request_id").collect()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in accepted)
    names = {s.id: s.name for s in Tables(spark, base).shop.collect()}
    assert all(h.name == names[h.shop_id] for r in rows for h in r.hits)
    order = [(c.id, c.name) for c in sorted(Tables(spark, base).category.collect(), key=lambda c: (-c.sort, c.id))]
    assert all([(c.id, c.name) for c in r.categories] == order for r in rows)
