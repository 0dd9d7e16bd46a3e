"""Small rules with results worked out by hand; all rows are made up for the tests."""

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.text import fold, parse_timestamp, trim_control
from shoplens.operators import analysis, maintenance
from shoplens.plans import catalog_jobs, recommend_jobs


def test_trimming_keeps_inner_spaces_and_folding_drops_wide_ones(spark):
    row = spark.createDataFrame([("a \u0085", "　Ａb　")], "x string, y string").select(
        trim_control(F.col("x")), fold(F.col("y"))
    ).first()
    assert tuple(row) == ("a \u0085", "ab")


def test_timestamps_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-03-09",)], "t string")
        found = [r[0] for r in df.select(parse_timestamp(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2025-03-09 02:30:00", None]


def test_accented_letters_stay_in_their_word(spark):
    names = spark.createDataFrame([(1, "Café 9")], "id int, name string")
    lexicon = spark.createDataFrame([], schemas.TABLES["lexicon"])
    tokens = analysis.fine_tokens(names, "id", "name", lexicon).first().tokens
    assert [t.token for t in tokens] == ["café", "9"]


def test_plain_passwords_never_reach_the_disk(spark):
    users = spark.createDataFrame([], schemas.TABLES["app_user"])
    signups = spark.createDataFrame(
        [(1, None, "100", "made-up-secret", "n", 1)],
        "signup_id long, submitted_at timestamp_ntz, telphone string, password string, nick_name string, gender int",
    )
    assert maintenance.ingest_users(users, signups).first().err_code is None
    folder = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert not any(b"made-up-secret" in p.read_bytes() for p in folder.rglob("*") if p.is_file())


def test_an_empty_feature_field_fails_the_read(spark, scratch):
    spark.createDataFrame([("1,2,3,4,5,,7,8,9,10,11,1",)], "value string").write.text(f"{scratch}/f")
    with pytest.raises(Exception, match="field 6 is no number"):
        recommend_jobs.read_feature_file(spark, f"{scratch}/f").collect()


def test_saved_models_are_loaded_and_not_trained_again(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    errors = recommend_jobs.als_recall_train(spark, base, f"{scratch}/als").first()
    assert errors.n_scored <= errors.n_test and errors.fit_rmse < errors.baseline_rmse
    assert recommend_jobs.click_model_train(spark, base, f"{scratch}/click").count() == 1
    monkeypatch.setattr(recommend_jobs, "_fit_als", None)
    monkeypatch.setattr(recommend_jobs, "_fit_click_model", None)
    chosen = recommend_jobs.als_recall_for_chosen_users(spark, base, 3, f"{scratch}/als")
    assert chosen.groupBy("user_id").count().where("count > 20").isEmpty()
    assert recommend_jobs.als_recall_predict(spark, base, f"{scratch}/als").groupBy("user_id").count().where("count > 20").isEmpty()
    ranked = recommend_jobs.recommend_for_users(spark, base, f"{scratch}/click")
    assert ranked.where("rank = 1").count() == ranked.select("user_id").distinct().count() > 0


def test_category_pages_together_list_every_category_once(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    whole = [r.id for r in catalog_jobs.category_listing(spark, base).orderBy("pos").collect()]
    pages = [catalog_jobs.category_admin_page(spark, base, page, 5).orderBy("pos").collect() for page in (1, 2, 3, 4)]
    assert [r.id for page in pages for r in page] == whole
    assert pages[0][0].total_pages == 3 and not pages[3]
