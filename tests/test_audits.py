"""Copied files, misspelt names, outlines, grade inversions and word pairs on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from linewise.operators import tokens as TK
from linewise.operators.copies import copied_files
from linewise.operators.grading import GRADES, grade_inversions
from linewise.operators.names import likely_misspelt
from linewise.operators.ordering import with_earlier
from linewise.operators.outlines import outlines
from linewise.plans import gazetteer
from tests.conftest import lines_frame


def test_copies_hold_the_same_lines_in_the_same_order(spark):
    lines = lines_frame(spark, {
        "b": ["x", "y", "y"], "a/b": ["x", "y", "y"], "order": ["y", "x", "y"], "twice": ["x", "x", "x", "y"], "thrice": ["x", "y", "y", "y"],
        "cr": ["x\r", "y"], "no cr": ["x", "y"], "blank": [""], "also blank": [""], "two blanks": ["", ""],
    })
    found = {tuple(r) for r in copied_files(lines).collect()}
    assert found == {("b", "a/b", 2, 3), ("a/b", "a/b", 2, 3), ("blank", "also blank", 2, 1), ("also blank", "also blank", 2, 1)}
    assert copied_files(lines.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_suggestions_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    names = {(s, "".join(rng.choices("aBé ", k=rng.randint(0, 4)))): rng.randint(1, 6) for s in "XY" for _ in range(120)}
    names["X", "long" * 100] = 9
    names["X", "long" * 99 + "lon"] = 1
    names["Y", "ab"], names["Y", "ba"] = 50, 1
    rows = spark.createDataFrame([(*k, n) for k, n in names.items()], "state string, city string, n long")
    expected = set()
    for (state, city), n in names.items():
        near = [(-m, other) for (s, other), m in names.items() if s == state and city and other and m > n and one_edit(city, other)]
        if near:
            minus, other = min(near)
            expected.add((state, city, n, other, -minus))
    assert {tuple(r) for r in likely_misspelt(rows, "state", "city").collect()} == expected
    assert ("X", "long" * 99 + "lon", 1, "long" * 100, 9) in expected


def test_long_names_null_states_and_repeated_rows(spark):
    long = "x" * 33
    rows = [(None, "Bonn", 5), (None, "Bon", 2), ("X", "Bon", 1), ("X", None, 9), ("X", "", 9), ("Y", "Rom", 3), ("Y", "Rom", 3), ("Y", "Ron", 1), ("Y", "Ron", 1)]
    rows += [("Z", long[:n], n) for n in (30, 31, 32, 33)]
    rows += [("D", "y" * 40, 1), ("D", hashlib.md5(b"y" * 40).hexdigest(), 2), ("D", hashlib.md5(b"y" * 39).hexdigest(), 3)]
    found = sorted(likely_misspelt(spark.createDataFrame(rows, "state string, city string, n long"), "state", "city").collect(), key=str)
    expected = [(None, "Bon", 2, "Bonn", 5), ("Y", "Ron", 1, "Rom", 3)] + [("Z", long[:n], n, long[: n + 1], n + 1) for n in (30, 31, 32)]
    assert {tuple(r) for r in found} == set(expected) and len(found) == len(expected)


def test_only_names_with_a_suggestion_are_grouped_again(spark):
    names = spark.createDataFrame([("X", "ab", 2), ("X", "ac", 1)], "state string, city string, n long")
    plan = likely_misspelt(names, "state", "city")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") < plan.index("Window")


def corners_by_edges(points: set) -> set:
    """The ends of all lines through two points that have every other point on one side or between them."""
    if len(points) == 1:
        return points
    found = set()
    for a in points:
        for b in points - {a}:
            side = lambda p: (b[1] - a[1]) * (p[0] - a[0]) - (b[0] - a[0]) * (p[1] - a[1])
            between = lambda p: min(a, b) <= p <= max(a, b)
            if all(side(p) > 0 or side(p) == 0 and between(p) for p in points):
                found |= {a, b}
    return found


def test_outlines_have_all_corners_in_order(spark):
    rng = random.Random(5)
    groups = {
        "many": {(rng.randint(-20_000, 20_000), rng.randint(-9_000, 9_000)) for _ in range(80)},
        "grid": {(7200 * i, 50 * j) for i in range(4) for j in range(4)},
        "row": {(5, 1), (5, 2), (5, 9)}, "slope": {(0, 0), (4000, 4000), (9000, 9000)}, "one": {(3, -3)},
    }
    rows = [(g, *p) for g, points in groups.items() for p in points] * 2
    found = outlines(spark.createDataFrame(rows, "state string, lat_sec long, lon_sec long"), "state").collect()
    for group, points in groups.items():
        corners = [(r.lat_sec, r.lon_sec) for r in sorted((r for r in found if r.state == group), key=lambda r: r.corner)]
        assert len(corners) == len(set(corners)) and set(corners) == corners_by_edges(points)
        assert corners[0] == min(points)
        area = sum(a[1] * b[0] - b[1] * a[0] for a, b in zip(corners, corners[1:] + corners[:1]))
        assert area > 0 or len(corners) < 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_place_lies_outside_its_state(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    places = {}
    located = gazetteer.PL.on_earth(gazetteer.typed_places(gazetteer.place_lines(spark, folder)))
    for r in located.select("state", "lat_sec", "lon_sec").distinct().collect():
        places.setdefault(r.state, []).append((r.lat_sec, r.lon_sec))
    corners = {}
    for r in gazetteer.state_outlines(spark, folder).orderBy("state", "corner").collect():
        corners.setdefault(r.state, []).append((r.lat_sec, r.lon_sec))
    assert corners.keys() == places.keys()
    for state, around in corners.items():
        assert set(around) <= set(places[state])
        for a, b in zip(around, around[1:] + around[:1]):
            assert all((b[1] - a[1]) * (p[0] - a[0]) >= (b[0] - a[0]) * (p[1] - a[1]) for p in places[state])


def test_inversions_equal_those_of_all_pairs(spark):
    # Invented students.
    rng = random.Random(7)
    rows = [(c, f"{c}{k}", float(rng.randint(0, 12)), rng.choice(GRADES)) for c, n in (("m", 60), ("p", 25), ("q", 1)) for k in range(n)]
    odd = [("m", "none", None, "A"), ("m", "incomplete", 3.0, "I"), ("m", "no grade", 3.0, None), ("m", "small", 0.0, "a+")]
    found = {r.ssn: (r.passed_by, r.passed) for r in grade_inversions(spark.createDataFrame(rows + odd, "path string, ssn string, final double, grade string")).collect()}
    rows.append(("m", "small", 0.0, "A+"))
    g = GRADES.index
    assert found == {
        s: (sum(p == c and x < f and g(y) < g(k) for p, _, x, y in rows), sum(p == c and x > f and g(y) > g(k) for p, _, x, y in rows))
        for c, s, f, k in rows
    }


def test_pairs_run_over_line_ends_but_not_over_files(spark):
    files = {"a": ["x y x", "", "  ", "y", "x y z"], "b": ["", "z"], "c": [" "], "d": ["x y", "no\u00a0break x"]}
    rows = {(r[0], r[1]): (r[2], r[3]) for r in TK.collocations(lines_frame(spark, files)).collect()}
    pairs = Counter()
    for lines in files.values():
        words = [w for line in lines for w in re.findall("[^ ]+", line)]
        pairs.update(zip(words, words[1:]))
    firsts, seconds = Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    total = sum(pairs.values())
    assert rows == {
        (a, b): (n, pytest.approx(n * total / (firsts[a] * seconds[b]))) for (a, b), n in pairs.items()
    }
    assert TK.collocations(lines_frame(spark, {"a": [""]})).count() == 0


def test_earlier_rows_of_groups_that_span_tasks(spark):
    rng = random.Random(9)
    rows = [("big", k, rng.randint(0, 9), rng.choice([None, "u", "v"])) for k in range(5000)] + [(f"g{k}", j, k, "w") for k in range(20) for j in range(3)]
    frame = spark.createDataFrame(rows, "g string, at long, n long, last string").repartition(8)
    found = {(r.g, r.at): (r.earlier_n, r.earlier_last) for r in with_earlier(frame, "g", "at", sums=["n"], lasts=["last"]).collect()}
    seen: dict[str, tuple] = {}
    for g, at, n, last in rows:
        total, latest = seen.get(g, (0, None))
        assert found[g, at] == (total, latest)
        seen[g] = total + n, last or latest
    assert len(found) == len(rows)
