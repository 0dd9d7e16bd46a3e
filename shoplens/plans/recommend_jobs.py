"""Recommendation jobs over a folder of tables: intake, files, training, recall and ranking."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import recommend as R
from shoplens.operators.common import checkpointed
from shoplens.operators.documents import enrich_shops
from shoplens.session import work_dir
from shoplens.sources.tables import Tables
from shoplens.sources.versioned import VersionedTable, write_table

RATING_FILE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("shop_id", T.LongType()), T.StructField("rating", T.IntegerType())]
)
FEATURE_FILE_SCHEMA = T.StructType([T.StructField(f"c{i}", T.DoubleType()) for i in range(12)])

# Weights and intercept of the fixed click model: rating raises, top price bucket lowers.
FIXED_WEIGHTS = (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, -1.0)
FIXED_INTERCEPT = 0.0

# What the tuning of the recall model tries.
TUNED_RANKS = (2, 5, 10)
TUNED_REGULARISATIONS = (0.01, 0.1, 0.3)


def ratings_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Valid ratings, written typed; invalid rows are written apart with a reason."""
    valid, bad = R.split_ratings(Tables(spark, base).behavior)
    target = target or work_dir(spark, "ratings")
    write_table(bad, f"{target}/quarantine.parquet")
    return write_table(valid, f"{target}/ratings.parquet")


def ratings_export_csv(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The rating file: headerless, every field quoted, CR LF line ends. Returns its lines."""
    valid, _ = R.split_ratings(Tables(spark, base).behavior)
    path = target or work_dir(spark, "rating_file")
    R.rating_lines(valid).write.option("lineSep", "\r\n").mode("errorifexists").text(path)
    return spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").alias("line"))


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """The rating file read back as typed ratings; a field missing, empty or of another type fails the read."""
    return _complete(spark.read.schema(RATING_FILE_SCHEMA).option("mode", "FAILFAST").csv(path), "a rating")


def _complete(rows: DataFrame, what: str) -> DataFrame:
    """``rows``, which fail to be read if one has an empty field, whichever columns the caller uses."""
    empty = F.lit(False)
    for field in rows.schema.fields:
        empty = empty | F.col(field.name).isNull()
        if isinstance(field.dataType, T.StringType):
            empty = empty | (F.col(field.name) == "")
    return rows.where(F.when(empty, F.raise_error(F.lit(f"{what} has an empty field")).cast("boolean")).otherwise(True))


def click_sample_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Kept click samples with gender normalised; unusable rows written apart with a reason."""
    kept, bad = R.split_click_samples(Tables(spark, base).click_sample)
    target = target or work_dir(spark, "click_samples")
    write_table(bad, f"{target}/quarantine.parquet")
    return kept


def click_sample_file_roundtrip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the kept click samples as the seven-column quoted file and read it back typed."""
    kept, _ = R.split_click_samples(Tables(spark, base).click_sample)
    path = target or work_dir(spark, "click_sample_file")
    R.click_sample_lines(kept).write.mode("errorifexists").text(path)
    return read_click_sample_file(spark, path)


def read_click_sample_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed click samples; a field missing, empty or of another type fails the read."""
    return _complete(spark.read.schema(schemas.CLICK_SAMPLE).option("mode", "FAILFAST").csv(path), "a click sample")


def click_feature_encoding(spark: SparkSession, base: str) -> DataFrame:
    """The eleven features and label of every kept click sample."""
    kept, _ = R.split_click_samples(Tables(spark, base).click_sample)
    return R.encode_click_features(kept)


def feature_file_roundtrip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the twelve-column feature file and read it back as (features, label)."""
    kept, _ = R.split_click_samples(Tables(spark, base).click_sample)
    path = target or work_dir(spark, "feature_file")
    R.feature_lines(R.encode_click_features(kept)).write.mode("errorifexists").text(path)
    return read_feature_file(spark, path)


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Twelve comma-separated doubles per line to (features, label); bad lines fail the read."""
    rows = spark.read.schema(FEATURE_FILE_SCHEMA).option("mode", "FAILFAST").csv(path)

    def number(i: int) -> Column:
        return F.when(F.col(f"c{i}").isNull(), F.raise_error(F.lit(f"field {i + 1} is no number")).cast("double")).otherwise(F.col(f"c{i}"))

    return rows.select(F.array(*[number(i) for i in range(11)]).alias("features"), number(11).alias("label"))


def distinct_rating_users(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest user ids of the rating log."""
    return R.distinct_users(Tables(spark, base).behavior, n)


def _fit_als(spark: SparkSession, base: str, model_path: str | None = None) -> tuple[str, DataFrame]:
    valid, _ = R.split_ratings(Tables(spark, base).behavior)
    model, train, test = R.train_als(valid)
    path = model_path or work_dir(spark, "als_model")
    model.save(path)
    return path, R.evaluate_als(model, train, test)


def als_recall_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the recall model; one row of held-out error figures."""
    _, metrics = _fit_als(spark, base, model_path)
    return metrics


def als_recall_predict(spark: SparkSession, base: str, model_path: str | None = None, target: str | None = None) -> DataFrame:
    """Top 20 shops per user from the saved model, upserted into a new recommend table.

    ``model_path`` is a model saved by ``als_recall_train``; without it one is trained first.
    """
    model = R.RecallModel.load(spark, model_path or _fit_als(spark, base)[0])
    # Stored once: the lists are written and returned from the same rows.
    recall = checkpointed(model.recall())
    target = target or work_dir(spark, "recommend")
    updated = R.upsert_lists(Tables(spark, base).recommend, R.pack_recall(recall))
    write_table(updated, f"{target}/recommend.parquet")
    return recall


def als_recall_for_chosen_users(spark: SparkSession, base: str, n: int = 5, model_path: str | None = None) -> DataFrame:
    """Top 20 shops for the first ``n`` rating users, from the saved model.

    ``model_path`` is a model saved by ``als_recall_train``; without it one is trained first.
    """
    model = R.RecallModel.load(spark, model_path or _fit_als(spark, base)[0])
    return model.recall(distinct_rating_users(spark, base, n))


def als_recall_tuning(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Held-out error of nine pairs of rank and regularisation; the best model is saved."""
    valid, _ = R.split_ratings(Tables(spark, base).behavior)
    configs = [R.AlsConfig(rank=rank, reg=reg) for rank in TUNED_RANKS for reg in TUNED_REGULARISATIONS]
    model, errors = R.tune_als(valid, configs)
    model.save(model_path or work_dir(spark, "als_model"))
    return errors


def recall_for_all_users(
    spark: SparkSession, base: str, model_path: str | None = None, target: str | None = None
) -> DataFrame:
    """One packed list of the top 20 shops for every user of the rating log and the tasting panel.

    The model is fitted on all valid ratings and saved. The lists are a versioned table at
    ``target``; running again with the same target replaces them.
    """
    t = Tables(spark, base)
    ratings = R.split_ratings(t.behavior.unionByName(t.panel_rating))[0]
    model = R.fit_als(R.prepare_als(R.distinct_ratings(ratings)))
    model.save(model_path or work_dir(spark, "als_model"))
    stored = VersionedTable(spark, target or work_dir(spark, "recall_lists"), schemas.RECOMMEND, key="user_id")
    stored.replace_all(R.pack_recall(model.recall()))
    return stored.read()


def recall_for_new_users(
    spark: SparkSession, base: str, model_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Top 20 shops for users who rate shops but are missing from a model trained on the tasting panel.

    The panel's model is saved, and read back for the new users, who get their factors from their
    own ratings without another fit. Their lists replace older ones in a new recommend table.
    """
    t = Tables(spark, base)
    panel = R.distinct_ratings(R.split_ratings(t.panel_rating)[0])
    path = model_path or work_dir(spark, "als_model")
    R.fit_als(R.prepare_als(panel)).save(path)

    model = R.RecallModel.load(spark, path)
    fresh = R.split_ratings(t.behavior)[0].distinct().join(panel.select("user_id").distinct(), "user_id", "left_anti")
    recall = checkpointed(model.recall_by_taste(model.fold_in(fresh)).withColumn("score", F.col("score").cast("double")))
    target = target or work_dir(spark, "recommend")
    write_table(R.upsert_lists(t.recommend, R.pack_recall(recall)), f"{target}/recommend.parquet")
    return recall


def recommendation_refresh(
    spark: SparkSession, base: str, click_model_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Fresh recall lists stored in ``recommend``, then every registered user's shops by click probability.

    ``click_model_path`` is a model saved by ``click_model_train``; without it one is trained first.
    """
    t = Tables(spark, base)
    updated = R.upsert_lists(t.recommend, recall_for_all_users(spark, base))
    stored = write_table(updated, f"{target or work_dir(spark, 'recommend')}/recommend.parquet")
    recall = R.recall_with_fallback(t.app_user, stored)
    model = LogisticRegressionModel.load(click_model_path or _fit_click_model(spark, base)[0])
    scale = R.rating_range(R.split_click_samples(t.click_sample)[0])
    features = R.candidate_features(recall, t.app_user, t.shop, R.user_ages(t.click_sample), scale)
    ranked = R.rank_candidates(R.score_with_model(features, model))
    sources = recall.where("pos = 1").select("user_id", "source")
    shops = enrich_shops(t.shop, t.seller, t.category).select(
        F.col("id").alias("shop_id"), "name", F.col("category.name").alias("category_name"),
        F.col("seller.name").alias("seller_name"),
    )
    return ranked.join(sources, "user_id").join(shops, "shop_id").select(
        "user_id", "rank", "shop_id", "probability", "source", "name", "category_name", "seller_name"
    )


def _fit_click_model(spark: SparkSession, base: str, model_path: str | None = None) -> tuple[str, DataFrame]:
    kept, _ = R.split_click_samples(Tables(spark, base).click_sample)
    scale = R.rating_range(kept)
    model, train, test = R.train_click_model(R.encode_click_features(kept, scale))
    path = model_path or work_dir(spark, "click_model")
    model.write().save(path)
    return path, R.evaluate_click_model(model, train, test)


def click_model_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the click model; one row of held-out accuracy figures."""
    _, metrics = _fit_click_model(spark, base, model_path)
    return metrics


def recall_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Each user's stored candidate list, or the default user's list."""
    t = Tables(spark, base)
    return R.recall_with_fallback(t.app_user, t.recommend)


def _candidates(t: Tables, scale: DataFrame) -> DataFrame:
    recall = R.recall_with_fallback(t.app_user, t.recommend)
    return R.candidate_features(recall, t.app_user, t.shop, R.user_ages(t.click_sample), scale)


def recommend_for_users(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Recalled candidates per user ranked by the saved click model's probability.

    ``model_path`` is a model saved by ``click_model_train``; without it one is trained first.
    """
    t = Tables(spark, base)
    model = LogisticRegressionModel.load(model_path or _fit_click_model(spark, base)[0])
    scale = R.rating_range(R.split_click_samples(t.click_sample)[0])
    return R.rank_candidates(R.score_with_model(_candidates(t, scale), model))


def click_probability_fixed_model(
    spark: SparkSession, base: str, weights: tuple[float, ...] = FIXED_WEIGHTS, intercept: float = FIXED_INTERCEPT
) -> DataFrame:
    """Recalled candidates per user ranked by a fixed logistic model."""
    t = Tables(spark, base)
    kept, _ = R.split_click_samples(t.click_sample)
    return R.rank_candidates(R.score_with_weights(_candidates(t, R.rating_range(kept)), weights, intercept))
