"""Nearest places against brute force, and ranks and registers on small invented rows."""

from __future__ import annotations

import math
import random

import pytest

from linewise.operators import places as PL
from linewise.operators.ordering import competition_rank
from linewise.plans import gazetteer, rosters
from tests.conftest import lines_frame

LOCATED = "state string, city string, lat_sec long, lon_sec long"


def distance(a, b):
    lat1, lon1, lat2, lon2 = (math.radians(x / 3600) for x in (*a[2:4], *b[2:4]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def compare_with_all_pairs(spark, rows):
    found = {tuple(r[:4]): r for r in PL.nearest_places(spark.createDataFrame(rows, LOCATED)).collect()}
    valid = {r for r in rows if abs(r[2]) <= 324000 and abs(r[3]) <= 648000}
    assert found.keys() == valid
    for place, row in found.items():
        others = [distance(place, o) for o in valid if o != place]
        if not others:
            assert tuple(row[4:]) == (None,) * 5
            continue
        assert row["km"] == pytest.approx(min(others), rel=1e-7, abs=1e-6)
        near = tuple(row[5:])
        assert near in valid and near != place
        assert distance(place, near) == pytest.approx(row["km"], rel=1e-7, abs=1e-6)


def test_places_of_uneven_density(spark):
    rng = random.Random(1)
    town = [("TX", f"t{k}", 100_000 + rng.randint(0, 60), -350_000 + rng.randint(0, 60)) for k in range(300)]
    world = [("WA", f"w{k}", rng.randint(-324000, 324000), rng.randint(-648000, 648000)) for k in range(150)]
    compare_with_all_pairs(spark, town + world + town[:5])


def test_each_position_is_sent_to_few_cells(spark):
    points = spark.range(5000).selectExpr("id", "cos(id) AS x", "sin(id) * cos(id * id) AS y", "sin(id) * sin(id * id) AS z")
    width = PL.WIDTHS[PL.first_width(points)]
    assert PL.in_reach(points, width, width / 4).count() < 5 * 5000


def test_only_points_within_reach_are_compared_further(spark):
    asked = spark.createDataFrame([(k, 0.1 * k, 0.0, 0.0, 1) for k in range(10)], "id long, x double, y double, z double, cell long")
    others = asked.toDF("near", "near_x", "near_y", "near_z", "cell")
    pairs = PL.close_pairs(asked, others, 0.15)
    assert {(r.id, r.near) for r in pairs.collect()} == {(a, b) for a in range(10) for b in range(10) if abs(a - b) <= 1}
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "SQRT" in plan[plan.index("Join Inner") :].splitlines()[0]  # no pair leaves the join for a later filter


def test_points_at_one_spot_and_a_lone_point(spark):
    points = spark.createDataFrame([(1, 1.0, 0.0, 0.0), (2, 1.0, 0.0, 0.0), (3, 0.0, 1.0, 0.0)], "id long, x double, y double, z double")
    near = dict(PL.nearest_points(points).select("id", "near").collect())
    assert near == {1: 2, 2: 1, 3: 1}


def test_places_at_the_180th_meridian_and_the_poles(spark):
    rows = [
        ("A", "east", 0, 647_990), ("B", "west", 0, -647_990), ("C", "inland", 0, 640_000),
        ("D", "pole", 324_000, 5), ("E", "same pole", 324_000, 400_000), ("F", "near pole", 323_990, -500_000),
        ("G", "line", 90_000, 648_000), ("H", "same line", 90_000, -648_000), ("I", "beyond", 324_001, 0),
    ]
    compare_with_all_pairs(spark, rows)


def test_one_place_no_place_and_two_cities_at_one_position(spark):
    compare_with_all_pairs(spark, [("A", "only", 5, 5)])
    assert PL.nearest_places(spark.createDataFrame([], LOCATED)).count() == 0
    compare_with_all_pairs(spark, [("A", "x", 5, 5), ("A", "y", 5, 5), ("B", "x", 5, 5), ("B", "", 900, 5)])


def test_register_takes_the_most_frequent_position(spark):
    def line(city, seconds, state="tx"):
        return f'10, 0, {seconds}, "N", 20, 0, 0, "W", "{city}", {state}'

    lines = lines_frame(spark, {
        "a.csv": ["h", line("P", 3), line("P", 3), line("P", 1), line("Q", 9), line("Q", 2)],
        "b.csv": ["h", line("P", 1, "TX"), line("P", 7), "broken"],
    })
    rows = {r.city: tuple(r) for r in PL.city_register(gazetteer.typed_places(lines)).collect()}
    assert rows == {"P": ("TX", "P", 5, 2, 3, 36_001, -72_000), "Q": ("TX", "Q", 2, 1, 2, 36_002, -72_000)}


def test_ranks_share_ties_and_skip_missing_scores(spark):
    # Invented students.
    row = lambda ssn, final: f'A, B, {ssn}, 1, 2, 3, 4, {final}, C'
    lines = lines_frame(spark, {"m.csv": ["h", row("1", 90), row("2", 80), row("3", 90), row("4", ""), row("5", 70), row("2", 60), row("", 99), row("1", "")]})
    ranked = competition_rank(rosters.students(lines), "path", "final")
    got = {r.ssn: (r.final, r["rank"], r.ranked) for r in ranked.collect()}
    assert got == {"1": (None, None, 3), "2": (60.0, 3, 3), "3": (90.0, 1, 3), "4": (None, None, 3), "5": (70.0, 2, 3)}
