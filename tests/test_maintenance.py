import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from shoplens.operators import catalog, common, maintenance
from shoplens.plans import maintenance_jobs
from shoplens.sources.tables import Tables
from tests.helpers import frame

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def test_ordinals_are_dense_whatever_the_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 501).alias("k"))
    for parts in (1, 3, 17):
        got = common.with_ordinal(df.repartition(parts), ["k"], "n").orderBy("k").collect()
        assert [r.n for r in got] == list(range(1, 501))


def test_new_ids_continue_above_the_table(spark):
    table = spark.createDataFrame([(5,), (40,)], "id bigint")
    rows = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, ord int")
    got = sorted((r.ord, r.id) for r in maintenance.next_ids(table, rows, ["ord"]).collect())
    assert got == [(1, 41), (2, 42), (3, 43)]
    empty = spark.createDataFrame([], "id bigint")
    assert sorted(r.id for r in maintenance.next_ids(empty, rows, ["ord"]).collect()) == [1, 2, 3]


def test_a_deleted_top_id_is_not_given_again(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    made = maintenance_jobs.ingest_shops(spark, base, f"{scratch}/first").agg(F.min("id"), F.max("id")).first()
    # The next run takes the new table, from which the new shops were deleted.
    t = Tables(spark, base)
    for name in ("shop_submission", "seller", "category"):
        getattr(t, name).write.parquet(f"{scratch}/next/{name}.parquet")
    spark.read.parquet(f"{scratch}/first/shop.parquet").where(F.col("id") < made[0]).write.parquet(f"{scratch}/next/shop.parquet")
    shutil.copytree(f"{scratch}/first/shop_last_id", f"{scratch}/next/shop_last_id")
    again = maintenance_jobs.ingest_shops(spark, f"{scratch}/next", f"{scratch}/second").agg(F.min("id")).first()[0]
    assert again == made[1] + 1


def test_flag_first_handles_a_hot_key_and_null_keys(spark):
    # A third of the rows share one key and another third have none.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i}")) for i in range(300)]
    df = spark.createDataFrame(rows, "ord int, key string")
    got = maintenance.flag_first(df, F.col("key"), ["ord"], "first").where("first").collect()
    firsts = sorted(r.ord for r in got)
    assert firsts == [0] + [i for i in range(300) if i % 3 == 2]


def test_patch_touches_only_supplied_fields_and_known_keys(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, price int")
    patches = spark.createDataFrame(
        [(1, {"price": "15"}), (9, {"name": "ghost"})], "id bigint, image map<string,string>"
    )
    parsers = {
        "name": F.try_element_at(F.col("image"), F.lit("name")),
        "price": F.try_element_at(F.col("image"), F.lit("price")).cast("int"),
    }
    got = sorted(tuple(r) for r in maintenance.patch_rows(table, patches, parsers).collect())
    assert got == [(1, "a", 15), (2, "b", 20)]


def test_delete_does_not_cascade(spark):
    seller = spark.createDataFrame([(1, "s1"), (2, "s2")], "id bigint, name string")
    keys = spark.createDataFrame([(2,), (2,), (7,)], "id bigint")
    assert [r.id for r in maintenance.delete_rows(seller, keys).collect()] == [1]


def test_seller_status_last_command_wins_and_unknown_ids_are_rejected(spark):
    seller = frame(spark, "seller", [{"id": 1, "name": "a", "disabled_flag": 0}, {"id": 2, "name": "b", "disabled_flag": 1}])
    cmds = spark.createDataFrame(
        [(1, 1, 0, 1), (1, 5, 0, 0), (1, 5, 1, 1), (2, 3, 0, 0), (8, 2, 0, 1)],
        "id bigint, seq bigint, row_idx int, disabled_flag int",
    )
    sellers, rejected = maintenance.set_seller_status(seller, cmds)
    assert sorted((r.id, r.disabled_flag) for r in sellers.collect()) == [(1, 1), (2, 0)]
    assert [(r.id, r.err_code) for r in rejected.collect()] == [(8, catalog.ERR_PARAMETER)]


def test_categories_reject_blank_and_taken_names_and_account_for_every_request(spark):
    category = spark.createDataFrame([(1, "noodles")], "id int, name string")
    reqs = spark.createDataFrame(
        [(1, "tea", "/t.png", 0), (2, " tea ", "/t2.png", 0), (3, "noodles", "/n.png", 0), (4, "  ", "/x.png", 0),
         (5, "cake", "", 0), (6, "bar", "/b.png", 1)],
        "request_id int, name string, icon_url string, sort int",
    )
    out = {r.request_id: (r.err_code, r.id) for r in maintenance.ingest_categories(category, reqs, ["request_id"]).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6}
    assert out[1] == (None, 2) and out[6] == (None, 3)
    assert out[2][0] == catalog.ERR_NAME_TAKEN and out[3][0] == catalog.ERR_NAME_TAKEN
    assert out[4][0] == catalog.ERR_PARAMETER and out[5][0] == catalog.ERR_PARAMETER


def test_users_get_digests_and_unique_phones(spark):
    users = frame(spark, "app_user", [{"id": 10, "telphone": "111", "password": "x", "nick_name": "n", "gender": 1}])
    # Made-up sign-ups: two share a phone, one reuses a registered phone, one is blank.
    signups = frame(spark, "signup", [
        {"signup_id": 1, "submitted_at": T0, "telphone": "222", "password": " pw ", "nick_name": "a", "gender": 1},
        {"signup_id": 2, "submitted_at": T0 + dt.timedelta(seconds=1), "telphone": "222", "password": "pw",
         "nick_name": "b", "gender": 2},
        {"signup_id": 3, "submitted_at": T0, "telphone": "111", "password": "pw", "nick_name": "c", "gender": 1},
        {"signup_id": 4, "submitted_at": T0, "telphone": "333", "password": "", "nick_name": "d", "gender": 1},
        {"signup_id": 1, "submitted_at": T0, "telphone": "222", "password": " pw ", "nick_name": "a", "gender": 1},
    ])
    out = {r.signup_id: r for r in maintenance.ingest_users(users, signups).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].err_code is None and out[1].id == 11
    # The digest is Base64 of the MD5 of the trimmed password "pw".
    assert out[1].password == "j+TBFFEoHAlKZXjm3b9e7Q=="
    assert out[2].err_code == catalog.ERR_PHONE_TAKEN and out[3].err_code == catalog.ERR_PHONE_TAKEN
    assert out[4].err_code == catalog.ERR_PARAMETER
