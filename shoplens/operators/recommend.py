"""Two-stage recommendation: ALS recall, then logistic-regression ranking of the recalled shops.

Training data comes from the rating log and the click-sample log. Both are read with their
declared schemas and split into kept and quarantined rows. Models are MLlib estimators;
recall lists per user are stored as comma-joined ids, best first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import pack_ids, trim_space, unpack_ids
from shoplens.operators.common import attach_row, checkpointed, with_ordinal
from shoplens.operators.top_products import top_products
from shoplens.schemas import CLICK_SAMPLE

DEFAULT_USER = 9999999
RECALL_SIZE = 20
# Age bucket edges (<25, 25-34, 35-49, 50+) and price bucket edges (<50, 50-99, 100-199, 200+).
AGE_EDGES = (25, 35, 50)
PRICE_EDGES = (50, 100, 200)
GENDERS = ("M", "F")


@dataclass(frozen=True)
class AlsConfig:
    rank: int = 5
    max_iter: int = 10
    reg: float = 0.01
    train_fraction: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class ClickModelConfig:
    max_iter: int = 10
    reg: float = 0.3
    elastic_net: float = 0.8
    train_fraction: float = 0.8
    seed: int = 42


# -- rating log -------------------------------------------------------------------------------
def split_ratings(behavior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): valid rows have all three fields and a rating from 0 to 5."""
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("user_id missing"))
        .when(F.col("shop_id").isNull(), F.lit("shop_id missing"))
        .when(F.col("rating").isNull(), F.lit("rating missing"))
        .when((F.col("rating") < 0) | (F.col("rating") > 5), F.lit("rating out of range"))
    )
    tagged = behavior.select("user_id", "shop_id", "rating", reason.alias("reason"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def rating_lines(ratings: DataFrame) -> DataFrame:
    """One fully quoted CSV line per rating: "user","shop","rating"."""
    quoted = [F.concat(F.lit('"'), F.col(c).cast("string"), F.lit('"')) for c in ("user_id", "shop_id", "rating")]
    return ratings.select(F.concat_ws(",", *quoted).alias("line"))


def distinct_users(ratings: DataFrame, n: int = 5) -> DataFrame:
    """(ord, user_id): the ``n`` smallest distinct user ids."""
    ids = ratings.select("user_id").where(F.col("user_id").isNotNull()).distinct().orderBy("user_id").limit(n)
    return ids.select(F.row_number().over(Window.orderBy("user_id")).cast("int").alias("ord"), "user_id")


# -- ALS recall -----------------------------------------------------------------------------
@dataclass(frozen=True)
class RecallModel:
    """A factorisation of centred ratings over dense numbers, and the 64-bit ids they stand for.

    MLlib indexes users and items by 32-bit integers, which table keys exceed. ``users`` is
    (user_id, _user), ``shops`` is (shop_id, _shop), and ``centre`` is one row with the mean
    training rating, which predictions add back.
    """

    als: ALSModel
    users: DataFrame
    shops: DataFrame
    centre: DataFrame

    def save(self, path: str) -> None:
        """Write the model to the new folder ``path``."""
        self.als.write().save(f"{path}/factors")
        for name in ("users", "shops", "centre"):
            getattr(self, name).write.mode("errorifexists").parquet(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> RecallModel:
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("users", "shops", "centre"))
        return RecallModel(ALSModel.load(f"{path}/factors"), *tables)

    def transform(self, ratings: DataFrame) -> DataFrame:
        """``ratings`` with ``prediction``, without the rows whose user or shop was not trained on.

        Factors are joined to the real ids first, so that the ratings, the longest table by far,
        are shuffled once for users and once for shops.
        """
        taste = self.als.userFactors.select(F.col("id").alias("_user"), F.col("features").alias("_taste"))
        kind = self.als.itemFactors.select(F.col("id").alias("_shop"), F.col("features").alias("_kind"))
        users, shops = self.users.join(taste, "_user").drop("_user"), self.shops.join(kind, "_shop").drop("_shop")
        scored = attach_row(ratings.join(users, "user_id").join(shops, "shop_id"), self.centre)
        product = reduce(add, [F.col("_taste")[i] * F.col("_kind")[i] for i in range(self.als.rank)])
        return scored.select(*ratings.columns, (product + F.col("mean")).alias("prediction"))

    def recall(self, users: DataFrame | None = None, k: int = RECALL_SIZE) -> DataFrame:
        """(user_id, pos, shop_id, score): the top ``k`` shops of all users, or of those in ``users``."""
        factors = self.als.userFactors.withColumnRenamed("id", "_user").join(self.users, "_user")
        if users is not None:
            factors = factors.join(users, "user_id", "left_semi")
        return self.recall_by_taste(factors, k)

    def recall_by_taste(self, factors: DataFrame, k: int = RECALL_SIZE) -> DataFrame:
        """The same for users that are given by their own factors, as ``user_id`` and ``features``."""
        items = self.als.itemFactors.select(F.col("id").alias("item"), "features")
        found = top_products(factors.select(F.col("user_id").alias("user"), "features"), items, k)
        rows = attach_row(found.join(self.shops, found.item == self.shops._shop), self.centre)
        return rows.select(
            F.col("user").alias("user_id"), "pos", "shop_id", (F.col("score") + F.col("mean")).cast("float").alias("score")
        )

    def fold_in(self, ratings: DataFrame, reg: float = AlsConfig.reg) -> DataFrame:
        """(user_id, features): factors of users from their ``ratings``, with the shops' factors as they are.

        They are what another half step of training would give these users: the regularised
        least-squares fit to the ratings of shops that the model knows. Users without such a
        rating have no row.
        """
        items = self.als.itemFactors.select(F.col("id").alias("_shop"), "features")
        rated = attach_row(ratings.join(self.shops, "shop_id").join(items, "_shop"), self.centre)
        rank = self.als.rank
        pairs = [F.sum(F.col("features")[i].cast("double") * F.col("features")[j]) for i in range(rank) for j in range(rank)]
        sides = [F.sum((F.col("rating") - F.col("mean")) * F.col("features")[i]) for i in range(rank)]
        sums = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.array(*pairs).alias("pairs"), F.array(*sides).alias("sides"))

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch["n"].to_numpy()[:, None, None]
                left = batch["pairs"].flatten().to_numpy().reshape(-1, rank, rank) + reg * n * np.eye(rank)
                right = batch["sides"].flatten().to_numpy().reshape(-1, rank, 1)
                factors = np.linalg.solve(left, right)[:, :, 0].tolist()
                yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(factors, pa.list_(pa.float64()))], ["user_id", "features"])

        return sums.mapInArrow(solve, "user_id long, features array<double>")


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with exact repeats counted once, stored so that every split and fit sees the same rows."""
    return checkpointed(ratings.select("user_id", "shop_id", "rating").distinct())


def split_train_test(rows: DataFrame, config: AlsConfig = AlsConfig()) -> tuple[DataFrame, DataFrame]:
    """A seeded random split into training and test rows."""
    train, test = rows.randomSplit([config.train_fraction, 1.0 - config.train_fraction], seed=config.seed)
    return train, test


def prepare_als(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(rows, users, shops, centre): centred training rows under dense numbers, and what maps them back."""

    def dense(key: str, name: str) -> DataFrame:
        numbered = with_ordinal(train.select(key).distinct(), [key], name)
        return checkpointed(numbered.select(key, F.col(name).cast("int").alias(name)))

    users, shops = dense("user_id", "_user"), dense("shop_id", "_shop")
    centre = checkpointed(train.agg(F.avg(F.col("rating").cast("double")).alias("mean")))
    rows = attach_row(train.join(users, "user_id").join(shops, "shop_id"), centre)
    rows = rows.select("_user", "_shop", (F.col("rating") - F.col("mean")).cast("float").alias("_rating"))
    return checkpointed(rows), users, shops, centre


def fit_als(prepared: tuple[DataFrame, DataFrame, DataFrame, DataFrame], config: AlsConfig = AlsConfig()) -> RecallModel:
    """Fit explicit-feedback ALS on rows from ``prepare_als``."""
    rows, users, shops, centre = prepared
    als = ALS(
        rank=config.rank, maxIter=config.max_iter, regParam=config.reg, userCol="_user", itemCol="_shop",
        ratingCol="_rating", coldStartStrategy="drop", seed=config.seed, nonnegative=False,
        # Shuffle files of earlier iterations go at each checkpoint of the factors.
        checkpointInterval=2,
    )
    return RecallModel(als.fit(rows), users, shops, centre)


def train_als(ratings: DataFrame, config: AlsConfig = AlsConfig()) -> tuple[RecallModel, DataFrame, DataFrame]:
    """Fit on a seeded split of the distinct rating rows; returns the model, training and test rows."""
    train, test = split_train_test(distinct_ratings(ratings), config)
    return fit_als(prepare_als(train), config), train, test


def held_out_errors(model: RecallModel, test: DataFrame) -> DataFrame:
    """One row over the test rows that the model can score: n_scored, rmse and baseline_rmse.

    ``baseline_rmse`` is the error of predicting the training mean for every row.
    """
    return attach_row(model.transform(test), model.centre).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("mean") - F.col("rating"), 2))).alias("baseline_rmse"),
    )


def evaluate_als(model: RecallModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: n_train, n_test, the figures of ``held_out_errors`` and fit_rmse, the error on training rows."""
    counts = attach_row(train.agg(F.count(F.lit(1)).alias("n_train")), test.agg(F.count(F.lit(1)).alias("n_test")))
    fit = model.transform(train).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("fit_rmse"))
    return attach_row(attach_row(counts, held_out_errors(model, test)), fit).select(
        "n_train", "n_test", "n_scored", "rmse", "baseline_rmse", "fit_rmse"
    )


def tune_als(ratings: DataFrame, configs: list[AlsConfig]) -> tuple[RecallModel, DataFrame]:
    """Fit every configuration on one split; returns the best model and a row of errors for each.

    The lowest test error wins; on ties the lower rank, then the higher regularisation.
    """
    train, test = split_train_test(distinct_ratings(ratings), configs[0])
    prepared = prepare_als(train)
    tried = []
    for config in configs:
        model = fit_als(prepared, config)
        errors = held_out_errors(model, test).first()
        order = (errors["rmse"] is None, errors["rmse"] or 0.0, config.rank, -config.reg)
        tried.append((order, config, errors, model))
    best = min(tried, key=lambda one: one[0])
    rows = [(c.rank, c.reg, e["rmse"], e["baseline_rmse"], c == best[1]) for _, c, e, _ in tried]
    schema = "rank int, regularisation double, rmse double, baseline_rmse double, chosen boolean"
    return best[3], ratings.sparkSession.createDataFrame(rows, schema)


def pack_recall(recall: DataFrame) -> DataFrame:
    """(user_id, shop_ids) with ids comma-joined in rank order; one bounded list per user."""
    lists = recall.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("pos", "shop_id"))).alias("_l"))
    return lists.select("user_id", pack_ids(F.transform("_l", lambda x: x["shop_id"])).alias("shop_ids"))


def upsert_lists(recommend: DataFrame, fresh: DataFrame) -> DataFrame:
    """The recommendation table with each user's list replaced by ``fresh`` (user_id, shop_ids)."""
    kept = recommend.join(fresh.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(fresh.select("user_id", "shop_ids"))


def recall_with_fallback(users: DataFrame, recommend: DataFrame, default_user: int = DEFAULT_USER) -> DataFrame:
    """(user_id, pos, shop_id, source): the user's cleaned stored list, else the default user's.

    The default list is one row and is attached by a broadcast join on a constant key.
    """
    lists = recommend.select("user_id", unpack_ids(F.col("shop_ids")).alias("_own"))
    default = lists.where(F.col("user_id") == default_user).select(F.col("_own").alias("_default")).limit(1)
    own = users.select(F.col("id").alias("user_id")).join(lists, "user_id", "left")
    with_default = own.withColumn("_one", F.lit(1)).join(
        F.broadcast(default.withColumn("_one", F.lit(1))), "_one", "left"
    ).drop("_one")
    has_own = F.coalesce(F.size("_own"), F.lit(0)) > 0
    chosen = with_default.select(
        "user_id",
        F.when(has_own, F.col("_own")).otherwise(F.col("_default")).alias("_list"),
        F.when(has_own, F.lit("own")).otherwise(F.lit("default")).alias("source"),
    )
    out = chosen.select("user_id", "source", F.posexplode("_list").alias("_p", "shop_id"))
    return out.select("user_id", (F.col("_p") + 1).cast("int").alias("pos"), "shop_id", "source")


# -- click samples and features ---------------------------------------------------------------
def split_click_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) click samples; gender trimmed and upper-cased."""
    gender = F.upper(trim_space(F.col("gender")))
    reason = (
        F.when(F.col("user_id").isNull() | F.col("shop_id").isNull(), F.lit("key missing"))
        .when(F.col("age").isNull(), F.lit("age missing"))
        .when(F.col("remark_score").isNull() | F.col("price_per_man").isNull(), F.lit("shop attribute missing"))
        .when(F.col("is_click").isNull() | ~F.col("is_click").isin(0, 1), F.lit("label not 0 or 1"))
        .when(gender.isNull() | ~gender.isin(*GENDERS), F.lit("gender not M or F"))
    )
    tagged = samples.select(
        "user_id", "age", gender.alias("gender"), "shop_id", "remark_score", "price_per_man", "is_click",
        reason.alias("reason"),
    )
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def click_sample_lines(kept: DataFrame) -> DataFrame:
    """One fully quoted CSV line per click sample, in the column order of ``CLICK_SAMPLE``."""
    quoted = [F.concat(F.lit('"'), F.col(c).cast("string"), F.lit('"')) for c in CLICK_SAMPLE.fieldNames()]
    return kept.select(F.concat_ws(",", *quoted).alias("line"))


def rating_range(kept: DataFrame) -> DataFrame:
    """One row (lo, hi): the remark_score range used to scale the rating feature."""
    return kept.agg(F.min("remark_score").alias("lo"), F.max("remark_score").alias("hi"))


def _buckets(value: Column, edges: tuple[int, ...]) -> list[Column]:
    bounds = [None, *edges, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value < hi)
        out.append(F.when(value.isNotNull() & cond, F.lit(1.0)).otherwise(F.lit(0.0)))
    return out


def feature_vector(age: Column, gender: Column, rating: Column, price: Column, lo: Column, hi: Column) -> Column:
    """The 11 features: 4 age buckets, 2 genders, scaled rating, 4 price buckets."""
    genders = [F.when(gender == g, F.lit(1.0)).otherwise(F.lit(0.0)) for g in GENDERS]
    span = hi - lo
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((rating.cast("double") - lo) / span)
    return F.array(*_buckets(age, AGE_EDGES), *genders, scaled, *_buckets(price, PRICE_EDGES))


def encode_click_features(kept: DataFrame, scale: DataFrame | None = None) -> DataFrame:
    """(user_id, shop_id, features, label) for kept click samples; ``scale`` is one (lo, hi) row."""
    scale = scale if scale is not None else rating_range(kept)
    j = attach_row(kept, scale)
    feats = feature_vector(F.col("age"), F.col("gender"), F.col("remark_score"), F.col("price_per_man"), F.col("lo"), F.col("hi"))
    return j.select("user_id", "shop_id", feats.alias("features"), F.col("is_click").cast("double").alias("label"))


def feature_lines(encoded: DataFrame) -> DataFrame:
    """The twelve-number text line per example: 11 features then the label."""
    values = [F.col("features")[i].cast("string") for i in range(11)] + [F.col("label").cast("string")]
    return encoded.select(F.concat_ws(",", *values).alias("value"))


def train_click_model(
    encoded: DataFrame, config: ClickModelConfig = ClickModelConfig()
) -> tuple[LogisticRegressionModel, DataFrame, DataFrame]:
    """Two-class multinomial elastic-net logistic regression on a seeded split."""
    rows = encoded.select(array_to_vector("features").alias("features"), "label")
    train, test = rows.randomSplit([config.train_fraction, 1.0 - config.train_fraction], seed=config.seed)
    lr = LogisticRegression(
        family="multinomial", maxIter=config.max_iter, regParam=config.reg, elasticNetParam=config.elastic_net,
        featuresCol="features", labelCol="label",
    )
    return lr.fit(train), train, test


def evaluate_click_model(model: LogisticRegressionModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: n_train, n_test, accuracy and the accuracy of always predicting the majority label."""
    major = train.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1).select(F.col("label").alias("_major"))
    pred = attach_row(model.transform(test), major)
    metrics = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("_major") == F.col("label")).cast("double")).alias("majority_accuracy"),
    )
    counts = train.agg(F.count(F.lit(1)).alias("n_train"))
    return attach_row(counts, metrics).select("n_train", "n_test", "accuracy", "majority_accuracy")


def user_ages(samples: DataFrame) -> DataFrame:
    """(user_id, age): each user's most frequent age in the samples, smallest on ties."""
    counts = samples.where(F.col("age").isNotNull()).groupBy("user_id", "age").count()
    w = Window.partitionBy("user_id").orderBy(F.desc("count"), "age")
    return counts.withColumn("_n", F.row_number().over(w)).where("_n = 1").select("user_id", "age")


def candidate_features(
    recall: DataFrame, app_user: DataFrame, shop: DataFrame, ages: DataFrame, scale: DataFrame
) -> DataFrame:
    """(user_id, shop_id, recall_pos, features) for recalled shops that exist in the catalogue.

    Users without a list of their own all name the shops of the default list. These few are sent
    to every task, so that they do not become keys with most of the rows.
    """
    shops = shop.select(F.col("id").alias("shop_id"), "remark_score", "price_per_man")
    users = app_user.select(
        F.col("id").alias("user_id"),
        F.when(F.col("gender") == 1, F.lit("M")).when(F.col("gender") == 2, F.lit("F")).alias("gender"),
    )
    own = F.col("source") == "own"
    shared = shops.join(recall.where(~own).select("shop_id").distinct(), "shop_id", "left_semi")
    named = recall.where(own).join(shops, "shop_id").unionByName(recall.where(~own).join(F.broadcast(shared), "shop_id"))
    c = (
        named.select("user_id", "shop_id", F.col("pos").alias("recall_pos"), "remark_score", "price_per_man")
        .join(users, "user_id", "left")
        .join(ages, "user_id", "left")
    )
    c = attach_row(c, scale)
    feats = feature_vector(F.col("age"), F.col("gender"), F.col("remark_score"), F.col("price_per_man"), F.col("lo"), F.col("hi"))
    return c.select("user_id", "shop_id", "recall_pos", feats.alias("features"))


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Add rank per user: probability descending, ties by recall position."""
    w = Window.partitionBy("user_id").orderBy(F.desc("probability"), "recall_pos")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "user_id", "shop_id", "recall_pos", "probability", "rank"
    )


def score_with_model(candidates: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Click probability (class 1) of each candidate under a fitted model."""
    vec = candidates.withColumn("features", array_to_vector("features"))
    out = model.transform(vec).withColumn("probability", vector_to_array("probability")[1])
    return out.select("user_id", "shop_id", "recall_pos", "probability")


def score_with_weights(candidates: DataFrame, weights: tuple[float, ...], intercept: float = 0.0) -> DataFrame:
    """Click probability sigmoid(w . x + b) of each candidate under fixed weights."""
    if len(weights) != 11:
        raise ValueError("the click model has 11 weights")
    dot = F.lit(float(intercept))
    for i, w in enumerate(weights):
        dot = dot + F.lit(float(w)) * F.col("features")[i]
    return candidates.select(
        "user_id", "shop_id", "recall_pos", (F.lit(1.0) / (F.lit(1.0) + F.exp(-dot))).alias("probability")
    )
