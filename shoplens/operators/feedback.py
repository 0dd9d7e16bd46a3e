"""What ratings and clicks say about shops: scores, training samples, the default list and the quality of lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import recommend as R

CUTS = (5, 10, 20)


def clicked_shops(samples: DataFrame) -> DataFrame:
    """Distinct (user_id, shop_id) of the clicks in a click-sample log, whatever else its rows hold."""
    return samples.where("is_click = 1").select("user_id", "shop_id").distinct()


def most_clicked(samples: DataFrame, shop: DataFrame, k: int = R.RECALL_SIZE) -> DataFrame:
    """(pos, shop_id, users): the ``k`` shops of the catalogue that most users clicked, ties by id."""
    counted = clicked_shops(samples).groupBy("shop_id").agg(F.count(F.lit(1)).alias("users"))
    known = counted.join(shop.select(F.col("id").alias("shop_id")), "shop_id", "left_semi")
    # The ordered limit leaves one list for the numbering.
    first = known.orderBy(F.desc("users"), "shop_id").limit(k)
    place = F.row_number().over(Window.orderBy(F.desc("users"), "shop_id"))
    return first.select(place.cast("int").alias("pos"), "shop_id", "users")


def list_quality(lists: DataFrame, clicked: DataFrame, cuts: tuple[int, ...] = CUTS) -> DataFrame:
    """How well lists (user_id, pos, shop_id, source) match clicks (user_id, shop_id), per source and cut ``k``.

    Users without a list or a click do not count. ``shops`` are the distinct shops that the lists
    show down to the cut; the other figures are means over users.
    """
    known = clicked.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    shown = lists.join(known, "user_id").join(clicked.withColumn("_hit", F.lit(1)), ["user_id", "shop_id"], "left")
    at = F.explode(F.array(*map(F.lit, cuts))).alias("k")

    gain = F.lit(1.0) / F.log2(F.col("pos") + 1)
    hits = shown.where("_hit = 1").select("user_id", "pos", gain.alias("gain"), at).where("pos <= k")
    hits = hits.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("hits"), F.sum("gain").alias("gained"))
    users = shown.select("user_id", "source", "clicks").distinct().select("*", at)
    ideal = F.aggregate(F.sequence(F.lit(1), F.least("k", F.col("clicks").cast("int"))), F.lit(0.0), lambda a, p: a + F.lit(1.0) / F.log2(p + 1))
    hit = F.coalesce("hits", F.lit(0))
    figures = users.join(hits, ["user_id", "k"], "left").groupBy("source", "k").agg(
        F.count(F.lit(1)).alias("users"), F.avg((hit > 0).cast("double")).alias("hit_rate"), F.avg(hit / F.col("k")).alias("precision"),
        F.avg(hit / F.col("clicks")).alias("recall"), F.avg(F.coalesce("gained", F.lit(0.0)) / ideal).alias("ndcg"),
    )
    highest = shown.groupBy("source", "shop_id").agg(F.min("pos").alias("pos"))
    variety = highest.select("source", "pos", at).where("pos <= k").groupBy("source", "k").agg(F.count(F.lit(1)).alias("shops"))
    return figures.join(variety, ["source", "k"]).select("source", "k", "users", "shops", "hit_rate", "precision", "recall", "ndcg")


def rated_samples(ratings: DataFrame, app_user: DataFrame, shop: DataFrame, ages: DataFrame) -> DataFrame:
    """Click samples from valid ratings: one row per known user and shop; a rating above 0 stands for a click.

    Users without an age in ``ages`` or with an unknown gender are left out.
    """
    pairs = ratings.groupBy("user_id", "shop_id").agg((F.max("rating") > 0).cast("int").alias("is_click"))
    gender = F.when(F.col("gender") == 1, F.lit("M")).when(F.col("gender") == 2, F.lit("F"))
    users = app_user.select(F.col("id").alias("user_id"), gender.alias("gender")).where("gender is not null").join(ages, "user_id")
    shops = shop.select(F.col("id").alias("shop_id"), F.col("remark_score").cast("double").alias("remark_score"), "price_per_man")
    return pairs.join(users, "user_id").join(shops, "shop_id").select(
        "user_id", "age", "gender", "shop_id", "remark_score", "price_per_man", "is_click"
    )


def _rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a whole number, halves up; both are whole and not negative, so it is exact."""
    return F.call_function("div", 2 * total + count, 2 * count)


def new_scores(ratings: DataFrame, shop: DataFrame, seller: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shops, sellers) with scores from ``ratings``: (id, ratings, score, seller_id) and (id, score).

    A shop's score is the mean of its ratings from 1 to 5, equal rows counted once; without any
    it keeps its old one. A seller's is the mean of its shops' scores; without shops it keeps its
    own. Means are rounded to one decimal, halves away from zero.
    """
    used = ratings.where("user_id is not null and shop_id is not null and rating between 1 and 5")
    sums = used.select("user_id", "shop_id", "rating").distinct().groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")
    )
    joined = shop.select("id", "seller_id", "remark_score").join(sums, shop.id == sums.shop_id, "left")
    tenths = F.coalesce(_rounded_mean(10 * F.col("total"), F.col("ratings")), (F.col("remark_score") * 10).cast("long"))
    shops = joined.select("id", F.coalesce("ratings", F.lit(0)).alias("ratings"), tenths.alias("_tenths"), "seller_id")
    means = shops.groupBy("seller_id").agg(_rounded_mean(F.sum("_tenths"), F.count("_tenths")).alias("_mean"))

    def score(value: Column) -> Column:
        return (value.cast("decimal(10,0)") / 10).cast("decimal(2,1)").alias("score")

    sellers = seller.select("id", "remark_score").join(means, seller.id == means.seller_id, "left")
    sellers = sellers.select("id", F.coalesce(score(F.col("_mean")), "remark_score").alias("score"))
    return shops.select("id", "ratings", score(F.col("_tenths")), "seller_id"), sellers
