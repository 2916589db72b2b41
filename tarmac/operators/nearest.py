"""The nearest other point on a sphere, for every point of a table.

Points are placed in a grid of cubes around the sphere. A point looks for others in its own
cube and the 26 around it; what it finds within one cube width is nearest for certain. Points
that find nothing so near look again with cubes four times as wide. As those lie farther apart
than the last width, few of them share a cube, and the work of a round stays in proportion to
the number of points however densely some of them lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Units of the finest grid in a radius: 0.4 mm on Earth. Points in one unit cube are at one place.
UNITS = 1 << 34
#: Cube widths as powers of two units; the last cube holds the whole sphere.
SHIFTS = range(2, 37, 2)
#: The first round takes the widest cubes that hold at most so many places.
MOST_PLACES = 32

AXES = ["x", "y", "z"]


def _cell(shift: int | F.Column) -> list[F.Column]:
    """The cube of a place; a column of shifts needs SQL's function as Python's takes numbers only."""
    by = F.lit(shift) if isinstance(shift, int) else shift
    return [F.call_function("shiftright", F.col(f"u{a}"), by.cast("int")).alias(f"c{a}") for a in AXES]


def _first_shift(places: DataFrame) -> int:
    cells = places.withColumn("shift", F.explode(F.array(*[F.lit(s) for s in SHIFTS])))
    fullest = (cells.groupBy("shift", *_cell(F.col("shift"))).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shift").agg(F.max("n").alias("n")))
    return fullest.where(F.col("n") <= MOST_PLACES).agg(F.max("shift")).first()[0] or SHIFTS[0]


def _search(pending: DataFrame, places: DataFrame, shift: int) -> DataFrame:
    """The pending places with the nearest place in the cubes around them: its chord and id."""
    steps = F.array(*[F.lit(i).cast("bigint") for i in (-1, 0, 1)])
    around = pending.select("*", *_cell(shift))
    for a in AXES:
        around = around.withColumn("_step", F.explode(steps)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("_step"))
    others = places.select(F.col("id").alias("_id"), *[F.col(a).alias(f"_{a}") for a in AXES], *_cell(shift))
    chord = F.sqrt(sum((F.col(a) - F.col(f"_{a}")) ** 2 for a in AXES))
    # A place meets itself too, so that one without neighbours stays pending.
    found = F.when(F.col("id") != F.col("_id"), F.struct(chord.alias("chord"), F.col("_id").alias("id")))
    return (around.drop("_step").join(others, [f"c{a}" for a in AXES]).groupBy("id")
            .agg(*[F.any_value(c).alias(c) for c in pending.columns if c != "id"], F.min(found).alias("found")))


def nearest_points(points: DataFrame, key: str, latitude: str, longitude: str, radius: float) -> DataFrame:
    """``key``, the key of the nearest other point and the great-circle ``distance`` to it.

    Points without a latitude in [-90, 90] and a longitude in [-180, 180] take no part. Of equally
    near points any may be named. Points in one unit cube are at distance 0. A single point has no
    row. ``key`` must be unique."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    valid = points.where(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180))
    placed = valid.select(F.col(key).alias("id"), (F.cos(lat) * F.cos(lon)).alias("x"),
                          (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    units = [F.floor((F.col(a) + 1) * UNITS).cast("bigint").alias(f"u{a}") for a in AXES]
    placed = materialize(placed.select("*", *units))
    # One point stands for all at its place; the others, and it, are nearest to each other.
    at = [f"u{a}" for a in AXES]
    places = materialize(placed.groupBy(*at).agg(F.min(F.struct("id", *AXES)).alias("first"), F.max("id").alias("last"))
                         .select("first.*", *at, "last"))
    shared = (placed.join(places.where("id != last").select(*at, F.col("id").alias("first"), "last"), at)
              .select("id", F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("nearest"),
                      F.lit(0.0).alias("distance")))

    results, pending, shift = [shared], places.where("id = last").drop("last"), _first_shift(places)
    while shift <= SHIFTS[-1]:
        searched = materialize(_search(pending, places, shift))
        near = F.col("found.chord") <= (1 << shift) / UNITS
        distance = 2 * radius * F.asin(F.least(F.col("found.chord") / 2, F.lit(1.0)))
        results.append(searched.where(near).select("id", F.col("found.id").alias("nearest"), distance.alias("distance")))
        pending = searched.where(~F.coalesce(near, F.lit(False))).drop("found")
        if pending.isEmpty():
            break
        shift += 2
    return reduce(DataFrame.unionByName, results).withColumnRenamed("id", key)
