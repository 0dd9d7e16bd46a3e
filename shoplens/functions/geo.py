"""Great-circle distance and the two proximity conventions of the service.

The index-side search measures kilometres on a sphere of radius 6371.0087714 km, reports
truncated metres and decays the score with a Gaussian; the older SQL search uses radius
6378.137 km, rounds metres up from 1 and blends an inverse log distance with the rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sphere radii in kilometres: the index-side mean radius and the SQL path's equatorial radius.
INDEX_RADIUS_KM = 6371.0087714
SQL_RADIUS_KM = 6378.137


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = INDEX_RADIUS_KM) -> Column:
    """2 R asin(min(1, sqrt(sin²(Δlat/2) + cos lat1 cos lat2 sin²(Δlon/2)))); decimals are cast first."""
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def index_metres(km: Column) -> Column:
    """Truncated metres of the index-side distance."""
    return F.floor(km * 1000).cast("bigint")


# Edge of the finest cubes, as a share of the sphere's radius (about 1 km); each level's are CUBE_GROWTH times wider.
FIRST_CUBE = 1.6e-4
CUBE_GROWTH = 4.0


def cube(latitude: Column, longitude: Column) -> list[Column]:
    """The cube of space at ``_level`` that holds a point of the unit sphere: whole numbers ``_x``, ``_y``, ``_z``."""
    phi, lam = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    edge = F.lit(FIRST_CUBE) * F.pow(F.lit(CUBE_GROWTH), F.col("_level"))
    point = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [F.floor(value / edge).cast("int").alias(name) for name, value in zip(("_x", "_y", "_z"), point)]


def around(df: DataFrame) -> DataFrame:
    """Each row once for every one of the 27 cubes in and around its own."""
    for axis in ("_x", "_y", "_z"):
        df = df.withColumn("_step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("_step"))
    return df.drop("_step")


def gauss_decay(km: Column, scale_km: float = 100.0, offset_km: float = 0.0, decay: float = 0.5) -> Column:
    """1 at the origin, ``decay`` at ``offset + scale`` kilometres."""
    return F.pow(F.lit(decay), F.pow(F.greatest(F.lit(0.0), km - F.lit(offset_km)) / F.lit(scale_km), 2))


def sql_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """ceil(1 + metres) on the SQL path's sphere, so at least 1."""
    km = haversine_km(lat1, lon1, lat2, lon2, SQL_RADIUS_KM)
    return F.ceil(F.lit(1.0) + km * 1000).cast("bigint")


def proximity_score(distance_m: Column, rating: Column) -> Column:
    """0.95 / log10(distance) + 0.05 rating / 5; null at distance 1 (log10(1) = 0)."""
    lg = F.log10(distance_m.cast("double"))
    inverse = F.when(lg != 0, F.lit(0.95) / lg)
    return inverse + F.lit(0.05) * rating.cast("double") / F.lit(5.0)


def format_location(lat: Column, lon: Column) -> Column:
    """'lat,lon' as plain decimal text, latitude first."""
    return F.concat_ws(",", lat.cast("string"), lon.cast("string"))


def parse_location(text: Column) -> Column:
    """The inverse of ``format_location``: a struct of doubles."""
    parts = F.split(text, ",")
    return F.struct(
        F.try_element_at(parts, F.lit(1)).try_cast("double").alias("lat"),
        F.try_element_at(parts, F.lit(2)).try_cast("double").alias("lon"),
    )
