import math
import os
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from shoplens.operators import recommend
from shoplens.plans import recommend_jobs
from shoplens.sources.tables import Tables
from tests.helpers import frame


def _planted_ratings(spark, users=60, shops=50, rank=2, seed=7, first_id=1):
    # Made-up ratings with a planted rank-2 structure and small noise, every pair rated.
    rnd = random.Random(seed)
    u = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(users)]
    s = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(shops)]
    rows = []
    for i in range(users):
        for j in range(shops):
            value = sum(a * b for a, b in zip(u[i], s[j])) + rnd.gauss(0, 0.05)
            rows.append({"user_id": first_id + i, "shop_id": first_id + j, "rating": int(min(5, max(0, round(value))))})
    return frame(spark, "behavior", rows)


def test_als_beats_the_mean_on_planted_structure_and_reloads(spark, scratch):
    ratings = _planted_ratings(spark)
    model, train, test = recommend.train_als(ratings, recommend.AlsConfig(rank=2, reg=0.05))
    m = recommend.evaluate_als(model, train, test).collect()[0]
    used = m.n_train + m.n_test
    assert used == 60 * 50
    assert 0.18 <= m.n_test / used <= 0.22
    assert m.n_scored <= m.n_test
    assert m.rmse < m.baseline_rmse
    path = f"{scratch}/als"
    model.save(path)
    again = recommend.RecallModel.load(spark, path)
    a = {(r.user_id, r.shop_id): r.prediction for r in model.transform(test).collect()}
    b = {(r.user_id, r.shop_id): r.prediction for r in again.transform(test).collect()}
    assert a == b


def test_ratings_are_shuffled_twice_to_be_predicted(spark):
    ratings = spark.createDataFrame([(u, s, (u * s) % 5 + 1) for u in range(12) for s in range(9)], "user_id int, shop_id int, rating int")
    model = recommend.fit_als(recommend.prepare_als(ratings), recommend.AlsConfig(rank=3, max_iter=3))
    numbered = ratings.join(model.users, "user_id").join(model.shops, "shop_id")
    mean = model.centre.first()["mean"]
    want = {(r.user_id, r.shop_id): r.prediction + mean for r in model.als.transform(numbered).collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = model.transform(ratings)
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        got = {(r.user_id, r.shop_id): r.prediction for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == pytest.approx(want, abs=1e-5)
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node and "rating#" in node]
    assert len(shuffles) == 2


def test_training_drops_the_shuffle_files_of_earlier_iterations(spark, monkeypatch):
    used = []
    monkeypatch.setattr(recommend.ALS, "fit", lambda als, rows: used.append((als.getCheckpointInterval(), als.getMaxIter())))
    recommend.fit_als((None, None, None, None))
    assert used[0][0] < used[0][1] / 2


def test_recall_lists_are_ranked_and_unknown_users_get_none(spark):
    model, _, _ = recommend.train_als(_planted_ratings(spark, users=20, shops=30), recommend.AlsConfig(rank=2))
    users = spark.createDataFrame([(1,), (2,), (12345,)], "user_id bigint")
    recall = model.recall(users, k=5).collect()
    by_user = {}
    for r in recall:
        by_user.setdefault(r.user_id, []).append((r.pos, r.score))
    assert set(by_user) == {1, 2}
    for rows in by_user.values():
        rows.sort()
        assert [p for p, _ in rows] == [1, 2, 3, 4, 5]
        scores = [s for _, s in rows]
        assert scores == sorted(scores, reverse=True)
    packed = {r.user_id: r.shop_ids for r in recommend.pack_recall(model.recall(users, 5)).collect()}
    assert len(packed[1].split(",")) == 5


def test_recall_works_with_ids_above_32_bits(spark):
    first = 5_000_000_000
    model, train, _ = recommend.train_als(
        _planted_ratings(spark, users=20, shops=30, first_id=first), recommend.AlsConfig(rank=2)
    )
    recall = model.recall(k=5).collect()
    assert {r.user_id for r in recall} == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert all(first <= r.shop_id < first + 30 for r in recall)


def _products(recall):
    lists = {}
    for r in recall.collect():
        lists.setdefault(r.user_id, []).append((r.pos, round(r.score, 4)))
    return {user: sorted(found) for user, found in lists.items()}


def test_recall_equals_the_full_comparison(spark):
    model, _, _ = recommend.train_als(_planted_ratings(spark, users=40, shops=60), recommend.AlsConfig(rank=2))
    mean = model.centre.first()[0]
    full = model.als.recommendForAllUsers(7).select("_user", F.posexplode("recommendations").alias("p", "r")).join(model.users, "_user")
    assert _products(model.recall(k=7)) == _products(full.select("user_id", (F.col("p") + 1).alias("pos"), (F.col("r.rating") + mean).alias("score")))
    some = model.users.select("user_id").limit(3)
    assert set(_products(model.recall(some.union(spark.range(-1, 0).toDF("user_id"))))) == {r.user_id for r in some.collect()}


def test_a_new_user_gets_the_factors_of_a_trained_one(spark):
    ratings = _planted_ratings(spark, users=40, shops=60)
    config = recommend.AlsConfig(rank=2, reg=0.05, max_iter=30)
    model = recommend.fit_als(recommend.prepare_als(ratings), config)
    known = model.transform(ratings).selectExpr("avg(pow(prediction - rating, 2))").first()[0]
    # Made-up ids: users whose ratings equal those of trained users, and one who rated unknown shops only.
    twins = ratings.withColumn("user_id", F.col("user_id") + 1000).union(spark.createDataFrame([(9999, -5, 3)], ratings.schema))
    factors = {r.user_id: r.features for r in model.fold_in(twins, config.reg).collect()}
    assert set(factors) == {r.user_id + 1000 for r in ratings.select("user_id").distinct().collect()}
    trained = model.als.userFactors.withColumnRenamed("id", "_user").join(model.users, "_user").collect()
    assert all(math.dist(factors[r.user_id + 1000], r.features) < 0.05 for r in trained) and known < 1


def test_lists_of_new_users_follow_their_ratings(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    found = recommend_jobs.recall_for_new_users(spark, base, target=scratch)
    t = Tables(spark, base)
    valid, panel = (recommend.split_ratings(d)[0] for d in (t.behavior, t.panel_rating))
    users = {r.user_id for r in found.select("user_id").distinct().collect()}
    assert users and not users & {r.user_id for r in panel.select("user_id").distinct().collect()}
    new = valid.join(panel, "user_id", "left_anti").distinct()
    listed = new.join(found, ["user_id", "shop_id"]).agg(F.avg("rating")).first()[0]
    assert listed > new.agg(F.avg("rating")).first()[0]
    assert found.count() == found.dropDuplicates(["user_id", "shop_id"]).count() == 20 * len(users)
    stored = spark.read.parquet(f"{scratch}/recommend.parquet")
    assert stored.join(found, "user_id", "left_semi").count() == len(users)
    assert stored.count() == stored.dropDuplicates(["user_id"]).count() >= t.recommend.count()


def test_tuning_chooses_the_lowest_error_on_one_split(spark):
    configs = [recommend.AlsConfig(rank=r, reg=reg, max_iter=4) for r in (1, 2) for reg in (0.05, 5.0)]
    _, errors = recommend.tune_als(_planted_ratings(spark, users=30, shops=30), configs)
    rows = errors.collect()
    assert len(rows) == 4 and len({r.baseline_rmse for r in rows}) == 1
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.rmse == min(r.rmse for r in rows) < chosen.baseline_rmse


def test_rating_file_with_an_empty_field_fails(spark, scratch):
    # Made-up lines of the rating file.
    for k, (line, fits) in enumerate([('"1","2","5"', True), ('"1","","5"', False), ('"1","2",""', False), ('"1","2"', False), ('"1","x","5"', False)]):
        spark.createDataFrame([(line,)], "line string").write.text(f"{scratch}/{k}")
        rows = recommend_jobs.read_rating_file(spark, f"{scratch}/{k}")
        if fits:
            assert tuple(rows.first()) == (1, 2, 5)
        else:
            with pytest.raises(Exception):
                rows.select("user_id").collect()


def test_candidates_of_the_default_list_keep_their_features(spark):
    shop = frame(spark, "shop", [{"id": 7, "price_per_man": 30}, {"id": 8, "price_per_man": 300}])
    recall = spark.createDataFrame(
        [(1, 1, 8, "own"), (2, 1, 7, "default"), (2, 2, 8, "default"), (3, 1, 7, "default"), (3, 2, 99, "default")],
        "user_id long, pos int, shop_id long, source string",
    )
    users, ages = frame(spark, "app_user", [{"id": k, "gender": 1} for k in (1, 2, 3)]), spark.createDataFrame([(1, 20)], "user_id long, age int")
    scale = spark.createDataFrame([(0.0, 5.0)], "lo double, hi double")
    found = recommend.candidate_features(recall, users, shop, ages, scale).collect()
    got = sorted((r.user_id, r.shop_id, r.recall_pos, r.features[7:]) for r in found)
    cheap, dear = [1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0]
    assert got == [(1, 8, 1, dear), (2, 7, 1, cheap), (2, 8, 2, dear), (3, 7, 1, cheap)]


def test_click_sample_file_with_an_empty_field_fails(spark, scratch):
    # Made-up lines of the click-sample file.
    good, bad = '"1","30","M","2","4.1","50","1"', '"1","","M","2","4.1","50","1"'
    spark.createDataFrame([(good,)], "line string").write.text(f"{scratch}/good")
    assert tuple(recommend_jobs.read_click_sample_file(spark, f"{scratch}/good").first()) == (1, 30, "M", 2, 4.1, 50, 1)
    for k, line in enumerate((bad, good[:-4], good.replace("50", "x"), good.replace("M", ""))):
        spark.createDataFrame([(line,)], "line string").write.text(f"{scratch}/bad{k}")
        with pytest.raises(Exception):
            recommend_jobs.read_click_sample_file(spark, f"{scratch}/bad{k}").collect()


def test_recall_falls_back_to_the_default_user_and_keeps_order(spark):
    users = frame(spark, "app_user", [{"id": 1}, {"id": 2}, {"id": 3}])
    stored = frame(spark, "recommend", [
        {"user_id": 1, "shop_ids": "30,10,20"},
        {"user_id": 3, "shop_ids": ""},
        {"user_id": recommend.DEFAULT_USER, "shop_ids": "7,8"},
    ])
    got = sorted(
        (r.user_id, r.pos, r.shop_id, r.source)
        for r in recommend.recall_with_fallback(users, stored).collect()
    )
    assert got == [
        (1, 1, 30, "own"), (1, 2, 10, "own"), (1, 3, 20, "own"),
        (2, 1, 7, "default"), (2, 2, 8, "default"),
        (3, 1, 7, "default"), (3, 2, 8, "default"),
    ]


def test_upsert_replaces_a_users_list_and_rerun_is_harmless(spark):
    stored = frame(spark, "recommend", [{"user_id": 1, "shop_ids": "1,2"}, {"user_id": 2, "shop_ids": "3"}])
    fresh = spark.createDataFrame([(2, "9,8"), (5, "4")], "user_id bigint, shop_ids string")
    once = recommend.upsert_lists(stored, fresh)
    twice = recommend.upsert_lists(once, fresh)
    expected = [(1, "1,2"), (2, "9,8"), (5, "4")]
    assert sorted((r.user_id, r.shop_ids) for r in once.collect()) == expected
    assert sorted((r.user_id, r.shop_ids) for r in twice.collect()) == expected


def _clicks(spark, n=400, seed=3):
    # Made-up click samples: cheap, well-rated shops are clicked, so the label is learnable.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        price = rnd.choice([20, 80, 150, 300])
        score = rnd.uniform(1, 5)
        click = 1 if (price < 100 and score > 2.5) else 0
        rows.append({
            "user_id": i % 37 + 1, "age": rnd.choice([18, 30, 40, 60]), "gender": rnd.choice(["m", " F", "M"]),
            "shop_id": i % 53 + 1, "remark_score": score, "price_per_man": price, "is_click": click,
        })
    return spark.createDataFrame(rows, "user_id bigint, age int, gender string, shop_id bigint, remark_score double, "
                                       "price_per_man int, is_click int")


def test_feature_vector_buckets_and_scaling(spark):
    df = spark.createDataFrame([(24, "M", 1.0, 49), (25, "F", 3.0, 50), (50, "X", 5.0, 200)],
                               "age int, gender string, r double, p int")
    vec = recommend.feature_vector(F.col("age"), F.col("gender"), F.col("r"), F.col("p"), F.lit(1.0), F.lit(5.0))
    got = [r.v for r in df.select(vec.alias("v")).collect()]
    assert got[0] == [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0]
    assert got[1] == [0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.5, 0.0, 1.0, 0.0, 0.0]
    assert got[2] == [0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0]


def test_click_model_beats_the_majority_and_reloads(spark, scratch):
    kept, _ = recommend.split_click_samples(_clicks(spark))
    encoded = recommend.encode_click_features(kept)
    model, train, test = recommend.train_click_model(encoded, recommend.ClickModelConfig(reg=0.01))
    m = recommend.evaluate_click_model(model, train, test).collect()[0]
    assert 0.15 <= m.n_test / (m.n_train + m.n_test) <= 0.25
    assert m.accuracy > m.majority_accuracy
    path = f"{scratch}/lr"
    model.write().overwrite().save(path)
    again = LogisticRegressionModel.load(path)
    a = [r.probability for r in model.transform(test).collect()]
    b = [r.probability for r in again.transform(test).collect()]
    assert a == b


def test_quarantine_keeps_every_row_once(spark):
    samples = _clicks(spark, n=50).union(spark.createDataFrame(
        [(1, None, "M", 2, 3.0, 20, 1), (1, 30, "Q", 2, 3.0, 20, 1), (1, 30, "M", 2, 3.0, 20, 7)],
        "user_id bigint, age int, gender string, shop_id bigint, remark_score double, price_per_man int, is_click int",
    ))
    kept, bad = recommend.split_click_samples(samples)
    assert kept.count() + bad.count() == 53
    assert sorted(r.reason for r in bad.collect()) == ["age missing", "gender not M or F", "label not 0 or 1"]


def test_fixed_weights_give_the_sigmoid_and_rank_by_probability(spark):
    cands = spark.createDataFrame(
        [(1, 10, 1, [0.0] * 6 + [0.5] + [0.0] * 4), (1, 11, 2, [0.0] * 6 + [1.0] + [0.0] * 4),
         (1, 12, 3, [0.0] * 6 + [1.0] + [0.0] * 4)],
        "user_id bigint, shop_id bigint, recall_pos int, features array<double>",
    )
    weights = (0.0,) * 6 + (2.0,) + (0.0,) * 4
    scored = recommend.score_with_weights(cands, weights, intercept=-1.0)
    ranked = sorted((r.rank, r.shop_id, r.probability) for r in recommend.rank_candidates(scored).collect())
    assert [s for _, s, _ in ranked] == [11, 12, 10]
    assert math.isclose(ranked[0][2], 1 / (1 + math.exp(-1.0)))
    assert math.isclose(ranked[2][2], 0.5)
