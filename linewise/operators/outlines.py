"""Outlines of groups of positions: the smallest convex polygon around each group."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND = 3600  # arc seconds of latitude whose positions are reduced to an outline first

Position = tuple[int, int]  # latitude, longitude


def turns_left(a: Position, b: Position, c: Position) -> bool:
    """Whether the way from ``a`` over ``b`` to ``c`` turns left, with north up and east to the right."""
    return (b[1] - a[1]) * (c[0] - a[0]) > (b[0] - a[0]) * (c[1] - a[1])


def one_side(positions: Iterable[Position]) -> list[Position]:
    """The corners on the right of the way through sorted positions, without the last one."""
    kept: list[Position] = []
    for position in positions:
        while len(kept) > 1 and not turns_left(kept[-2], kept[-1], position):
            kept.pop()
        kept.append(position)
    return kept[:-1]


def convex_corners(positions: Iterable[Position]) -> list[Position]:
    """The corners around all ``positions``, counterclockwise from the southernmost (of several, the westernmost)."""
    ordered = sorted(set(positions))
    return one_side(ordered) + one_side(reversed(ordered)) if len(ordered) > 1 else ordered


def outlines(positions: DataFrame, group: str) -> DataFrame:
    """``group, corner, lat_sec, lon_sec``: the corners of each group's outline, numbered from 1.

    Positions are whole arc seconds on a plane. Those on a straight edge are no corners.

    Of each latitude only the westernmost and the easternmost position can be
    corners, and Spark finds these before the shuffle. Bands of latitudes are
    reduced to their own outlines next, and a group's outline is made from
    those. How much a task holds is bounded by the grid of arc seconds, not by
    the number of positions.
    """
    ends = positions.groupBy(group, "lat_sec").agg(F.min("lon_sec").alias("west"), F.max("lon_sec").alias("east"))
    ends = ends.select(group, "lat_sec", F.explode(F.array("west", "east")).alias("lon_sec"))
    kind = positions.schema[group].dataType.simpleString()

    def corners(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = convex_corners(zip(frame["lat_sec"].tolist(), frame["lon_sec"].tolist()))
        out = pd.DataFrame(found, columns=["lat_sec", "lon_sec"])
        out.insert(0, "corner", range(1, len(out) + 1))
        out.insert(0, group, key[0])
        return out

    schema = f"`{group}` {kind}, corner int, lat_sec long, lon_sec long"
    bands = ends.groupBy(group, F.floor(F.col("lat_sec") / BAND).alias("band")).applyInPandas(corners, schema)
    return bands.groupBy(group).applyInPandas(corners, schema)
