"""Places of gazetteer rows: positions, a register of cities, and each place's nearest neighbour.

A *place* is a state, a city and a position in arc seconds. Positions are
compared on a sphere, so distances cross the 180th meridian and the poles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import stored

EARTH_KM = 6371.0
PLACE = ["state", "city", "lat_sec", "lon_sec"]

# Widths of grid cells on the unit sphere, from under one arc second to several times the whole sphere.
WIDTHS = [3.8e-6 * 3**k for k in range(15)]
CROWD = 256  # positions that a cell of the first grid may hold
SMALL = 50_000  # points that are sent to all tasks


def arc_seconds(degrees: str, minutes: str, seconds: str, side: str, negative: str) -> Column:
    """Degrees, minutes and seconds as one number, below 0 on the ``negative`` side."""
    total = F.col(degrees).cast("long") * 3600 + F.col(minutes).cast("long") * 60 + F.col(seconds)
    return F.when(F.col(side) == negative, -total).otherwise(total)


def ascii_upper(c: str) -> Column:
    """``a-z`` as ``A-Z``; other letters stay as they are."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(c, lower, lower.upper())


def located(rows: DataFrame, *others: str) -> DataFrame:
    """``state, city, lat_sec, lon_sec`` and ``others`` of typed gazetteer rows."""
    return rows.select(
        ascii_upper("state").alias("state"),
        "city",
        arc_seconds("lat_d", "lat_m", "lat_s", "ns", "S").alias("lat_sec"),
        arc_seconds("lon_d", "lon_m", "lon_s", "ew", "W").alias("lon_sec"),
        *others,
    )


def on_earth(located_rows: DataFrame) -> DataFrame:
    """The rows whose latitude and longitude are valid."""
    return located_rows.where((F.abs("lat_sec") <= 90 * 3600) & (F.abs("lon_sec") <= 180 * 3600))


def city_register(located_rows: DataFrame) -> DataFrame:
    """One row per state and city: rows ``n``, distinct ``files`` and ``positions``, and the usual position.

    That is the position with the most rows, or the lowest latitude, then
    longitude, of several. One read with two grouping sets counts rows by
    position and by file, so a city with many rows costs each task one row
    for each of its positions and files.
    """
    city = ["state", "city"]
    by_position, by_file = [*PLACE], [*city, "path"]
    counted = located_rows.groupingSets([by_position, by_file], *PLACE, "path").agg(
        F.grouping("path").alias("_position"), F.count(F.lit(1)).alias("_n")
    )
    at = F.col("_position") == 1
    usual = F.min(F.when(at, F.struct((-F.col("_n")).alias("n"), "lat_sec", "lon_sec")))
    register = counted.groupBy(*city).agg(
        F.sum(F.when(at, F.col("_n"))).alias("n"),
        F.count_if(~at).alias("files"),
        F.count_if(at).alias("positions"),
        usual.alias("_usual"),
    )
    return register.select(*city, "n", "files", "positions", "_usual.lat_sec", "_usual.lon_sec")


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on the earth between two positions in arc seconds (haversine formula)."""
    lat, lon, other_lat, other_lon = (F.radians(c / 3600) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, F.lit(1.0)).otherwise(half)))


def cell(width: float) -> Column:
    """A number for the grid cell that holds a point."""
    return F.xxhash64(*[F.floor(F.col(axis) / width) for axis in "xyz"])


def in_reach(points: DataFrame, width: float, reach: float) -> DataFrame:
    """``points`` once for each ``cell`` that has a place within ``reach`` of them on every axis."""
    for axis in "xyz":
        low, high = (F.floor((F.col(axis) + r) / width) for r in (-reach, reach))
        points = points.withColumn(f"_{axis}", F.explode(F.sequence(low, high)))
    return points.withColumn("cell", F.xxhash64("_x", "_y", "_z")).drop("_x", "_y", "_z")


def first_width(points: DataFrame) -> int:
    """The widest grid whose cells all hold few positions, as a place in :data:`WIDTHS`."""
    for k in range(len(WIDTHS) - 1, 0, -1):
        fullest = points.groupBy(cell(WIDTHS[k])).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= CROWD:
            return k
    return 0


def close_pairs(asked: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """``asked`` points with those of ``others`` in their ``cell`` that are within ``reach``, and how far ``apart`` they are.

    A point also meets itself, so it is never lost.
    """
    apart = F.sqrt(reduce(Column.__add__, [F.pow(F.col(a) - F.col(f"near_{a}"), 2) for a in "xyz"]))
    met = others.join(asked, "cell").where((F.col("id") == F.col("near")) | (apart <= reach))
    return met.select("id", "x", "y", "z", "near", apart.alias("apart"))


def nearest_points(points: DataFrame) -> DataFrame:
    """The nearest other point of every point: ``id`` and ``near``; no row for a single point.

    ``points`` has a distinct ``id`` and ``x``, ``y``, ``z`` on the unit sphere.

    Every point looks into its own cell of a grid. The cell also knows the points
    around it up to a quarter of its width, so most points are sent once or twice.
    If the nearest one found is not within that reach, the point looks again in a
    grid of three times the width. Such points lie apart from all others, so few
    of them share a cell.
    """
    open_points, n_open, found = points, None, []
    for width in WIDTHS[first_width(points) :]:
        reach = width / 4
        asked = open_points.withColumn("cell", cell(width))
        if n_open is not None and n_open <= SMALL:
            asked = F.broadcast(asked)
        others = in_reach(points, width, reach).select("cell", F.col("id").alias("near"), *[F.col(a).alias(f"near_{a}") for a in "xyz"])
        # A point beyond the reach settles nothing: a nearer one may be in another cell. So such pairs are not sorted.
        pairs = close_pairs(asked, others, reach * (1 - 1e-9))
        best = F.min(F.when(F.col("id") != F.col("near"), F.struct("apart", "near")))
        met = stored(pairs.groupBy("id", "x", "y", "z").agg(best.alias("best")), "near-points")
        settled = F.col("best").isNotNull()
        found.append(met.where(settled).select("id", "best.near"))
        open_points = met.where(~settled).select("id", "x", "y", "z")
        n_open = open_points.count()
        if not n_open:
            break
    return reduce(DataFrame.unionByName, found)


def nearest_places(located_rows: DataFrame) -> DataFrame:
    """Every distinct place with the nearest other one: its columns, ``km``, and ``near_`` state, city and position.

    Places outside the valid latitudes and longitudes are left out. Places at
    one position are 0 km apart. A single place has nulls.
    """
    valid = (F.abs("lat_sec") <= 90 * 3600) & (F.abs("lon_sec") <= 180 * 3600)
    # A pole has one longitude, and the 180th meridian one sign.
    lon = F.when(F.abs("lat_sec") == 90 * 3600, 0).when(F.col("lon_sec") == -180 * 3600, 180 * 3600).otherwise(F.col("lon_sec"))
    places = located_rows.select(*PLACE).where(valid).distinct().withColumn("id", F.struct("lat_sec", lon.alias("lon_sec")))
    places = stored(places, "places")
    place = F.struct(*PLACE)
    spots = places.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    spots = stored(spots, "positions")

    lat, lon = F.radians(F.col("id.lat_sec") / 3600), F.radians(F.col("id.lon_sec") / 3600)
    points = spots.select("id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    near = nearest_points(points)
    near = near.join(spots.select(F.col("id").alias("near"), F.col("first").alias("neighbour")), "near").select("id", "neighbour")
    here = F.when(place == F.col("first"), F.col("last")).otherwise(F.col("first"))
    known = places.join(spots, "id").join(near, "id", "left").withColumn("other", F.when(F.col("n") > 1, here).otherwise(F.col("neighbour")))
    km = F.when(F.col("n") > 1, F.lit(0.0)).otherwise(
        great_circle_km(F.col("lat_sec"), F.col("lon_sec"), F.col("other.lat_sec"), F.col("other.lon_sec"))
    )
    return known.select(*PLACE, km.alias("km"), *[F.col(f"other.{c}").alias(f"near_{c}") for c in PLACE])
