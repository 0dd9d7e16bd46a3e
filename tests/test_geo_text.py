import math
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import geo, text


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_distances_from_the_origin(spark):
    # Values computed by hand from the two distance conventions.
    lit = F.lit
    km = _one(spark, geo.haversine_km(lit(31.23), lit(121.47), lit(31.24), lit(121.47)))
    assert abs(km - 1.111951) < 1e-6
    assert _one(spark, geo.index_metres(geo.haversine_km(lit(31.23), lit(121.47), lit(31.24), lit(121.47)))) == 1111
    assert abs(_one(spark, geo.gauss_decay(lit(km))) - 0.999914) < 1e-6
    d = _one(spark, geo.sql_distance_m(lit(31.23), lit(121.47), lit(31.24), lit(121.47)))
    assert d == 1115
    assert abs(_one(spark, geo.proximity_score(lit(d), lit(4.0))) - 0.351754) < 1e-6
    far = _one(spark, geo.haversine_km(lit(31.23), lit(121.47), lit(0.0), lit(0.0)))
    assert abs(far - 12955.687629) < 1e-5
    assert _one(spark, geo.gauss_decay(lit(far))) == 0.0


def test_shop_at_origin_scores_null_and_antipodes_do_not_fail(spark):
    lit = F.lit
    assert _one(spark, geo.sql_distance_m(lit(31.23), lit(121.47), lit(31.23), lit(121.47))) == 1
    assert _one(spark, geo.proximity_score(lit(1), lit(4.0))) is None
    anti = _one(spark, geo.haversine_km(lit(10.0), lit(20.0), lit(-10.0), lit(-160.0)))
    # asin is ill-conditioned at 1, so half the circumference is exact only to about a metre.
    assert abs(anti - math.pi * geo.INDEX_RADIUS_KM) < 1e-3


def test_digest_and_trimming(spark):
    assert _one(spark, text.legacy_digest(F.lit("abc"))) == "kAFQmDzST7DWlj99KOF/cg=="
    assert _one(spark, text.trim_control(F.lit("\t a b \n"))) == "a b"
    assert _one(spark, text.trim_control(F.lit("　x　"))) == "　x　"
    assert _one(spark, text.trim_control(F.lit(None).cast("string"))) is None
    assert _one(spark, text.is_blank(F.lit(" \t")))


def test_folding_and_id_lists(spark):
    assert _one(spark, text.fold(F.lit("  ＡＢｃ１（店）"))) == "abc1(店)"
    assert _one(spark, text.unpack_ids(F.lit("3, 1,,x,3, 2"))) == [3, 1, 2]
    assert _one(spark, text.unpack_ids(F.lit(""))) == []
    assert _one(spark, text.pack_ids(F.array(F.lit(5), F.lit(7)))) == "5,7"
    assert _one(spark, text.parse_integer(F.lit(" 42 "))) == 42
    assert _one(spark, text.parse_integer(F.lit("4.2"))) is None
