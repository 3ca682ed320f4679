"""Places on the globe: reading them from records, and counting those close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:E[-+]?\d+)?)"
_POINT_TEXT = rf"^\s*POINT\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*\)\s*$"


def place_of(value: Column) -> Column:
    """``lon`` and ``lat`` in degrees of a GeoJSON Point or a text like ``POINT(77.5 12.9)``, else null.

    One place has one pair of numbers: the 180th meridian is 180, and a pole lies at longitude 0.
    """
    coordinates = F.try_variant_get(value, "$.coordinates", "variant")
    numbers = F.when((F.try_variant_get(value, "$.type", "string") == "Point")
                     & F.schema_of_variant(coordinates).rlike(r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(.*\))>$"),
                     F.try_variant_get(coordinates, "$", "array<double>"))
    text = F.upper(F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")))
    read = F.when(text.rlike(_POINT_TEXT), F.array(*[F.regexp_extract(text, _POINT_TEXT, k).cast("double") for k in (1, 2)]))
    pair = F.coalesce(F.when(F.size(numbers) >= 2, numbers), read)
    lon, lat = pair[0], pair[1]
    lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    return F.when((F.abs(pair[0]) <= 180) & (F.abs(lat) <= 90), F.struct(lon.alias("lon"), lat.alias("lat")))


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance of two place columns."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = (F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2.0))
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((F.radians(f"{b}.lon") - F.radians(f"{a}.lon")) / 2), F.lit(2.0)))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_each_other(rows: DataFrame, metres: float = 2000.0) -> DataFrame:
    """For every row of (id, place): ``neighbours`` within ``metres``, ``nearest_id`` and ``nearest_metres``.

    Rows at the same place are one point with a count. Points lie in cubes as wide as the
    distance, in coordinates from the earth's centre, so those near enough are in the same or a
    touching cube everywhere on the globe, poles and the 180th meridian included. Ties go to the
    smallest id.

    Where many rows lie close together, pairs far outnumber rows. They are only counted, with the
    least distance, which needs one small entry per point. A second look, no wider than that
    distance, finds who is there.
    """
    points = rows.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    lon, lat = F.radians("place.lon"), F.radians("place.lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A hair wider, so that rounding moves no neighbour two cubes away.
    width = metres * 1.001
    cubes = points.select("*", *[F.floor(v * EARTH_RADIUS / width).alias(k) for k, v in axes.items()])
    other = F.col("from_place") != F.col("place")

    def pairs(seekers: DataFrame, reach: Column) -> DataFrame:
        """Each of ``seekers`` (place and more) as ``from_place`` with all points within ``reach``, itself included."""
        around = seekers.withColumn("reach", reach)
        for k, v in axes.items():
            # A millimetre more than the reach covers all rounding of the coordinates.
            low, high = [F.floor((v * EARTH_RADIUS + sign * (F.col("reach") + 0.001)) / width) for sign in (-1, 1)]
            around = around.withColumn(k, F.explode(F.sequence(low, high)))
        return (around.withColumnRenamed("place", "from_place").join(cubes, list(axes))
                .withColumn("apart", metres_between("from_place", "place")).where("apart <= reach"))

    counted = pairs(points.select("place"), F.lit(float(metres))).groupBy("from_place").agg(
        F.sum("n").alias("near"), F.min(F.when(other, F.col("apart"))).alias("closest"))
    # Rounding may differ between machines, so the second look reaches a little further than the least distance.
    reach = F.least(F.coalesce("closest", F.lit(0.0)) * (1 + 1e-9), F.lit(float(metres)))
    found = pairs(counted.withColumnRenamed("from_place", "place"), reach).groupBy("from_place").agg(
        F.max("near").alias("near"), F.min(F.when(other, F.struct(F.col("apart"), F.col("least").alias("id")))).alias("elsewhere"))
    # At its own place a row's nearest is the smallest other id, for which the second smallest is needed.
    seconds = rows.join(points, "place").where("id > least").groupBy("place").agg(F.min("id").alias("second"))
    here = F.when(F.col("id") > F.col("least"), F.col("least")).otherwise(F.col("second"))
    nearest = F.least(F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("apart"), here.alias("id"))), F.col("elsewhere"))
    return (rows.join(points.select("place", "least"), "place").join(seconds, "place", "left")
            .join(found, F.col("place") == F.col("from_place"))
            .withColumn("nearest", nearest)
            .select("id", (F.col("near") - 1).alias("neighbours"), F.col("nearest.id").alias("nearest_id"),
                    F.col("nearest.apart").alias("nearest_metres")))
