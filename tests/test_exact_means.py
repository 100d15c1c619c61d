"""Means are exact for measures of any magnitude, and do not depend on the order of rows."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from linewise.operators import aggregate as AG
from linewise.operators import delimited as DL
from tests.conftest import lines_frame


@pytest.mark.parametrize(
    ("first", "data", "mean"),
    [
        ("50000", ["1e-20"], 1e-20),
        ("1e300", ["0.30000000000000004"], 0.30000000000000004),
        ("1e400", ["7"], 7.0),
        ("x", ["1e300", "-1e300", "0.3"], 0.3 / 3),
        ("x", ["1e-300", "3e-300"], 2e-300),
        ("x", ["1e400", "1"], float("inf")),
        ("x", ["0", "-0.5"], -0.25),
    ],
)
def test_first_line_never_cancels_data(spark, first, data, mean):
    lines = lines_frame(spark, {"a.csv": [f"{m},K" for m in [first, *data]]})
    for per_file in (False, True):
        (row,) = DL.key_mean_stats(lines, per_file=per_file).collect()
        assert (row["mean"], row["n"]) == (mean, len(data))


def test_merged_means_do_not_depend_on_order(spark):
    rng = random.Random(3)
    parts = [(rng.uniform(-1, 1) * 10.0 ** rng.randint(-3, 5), rng.randint(1, 10**6)) for _ in range(500)]
    exact = sum(Fraction(m) * n for m, n in parts) / sum(n for _, n in parts)
    found = set()
    for _ in range(3):
        rng.shuffle(parts)
        rows = spark.createDataFrame([("g", m, n) for m, n in parts], "k string, mean double, n bigint").repartition(5)
        found.add(AG.merge_means(rows, "k").first()["mean"])
    assert len(found) == 1
    assert found.pop() == pytest.approx(float(exact), rel=1e-14)


def test_wide_range_of_measures_against_fractions(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-200, 200) for _ in range(300)]
    (row,) = AG.mean_by(spark.createDataFrame([("g", v) for v in values], "k string, v double"), "k", "v").collect()
    assert row["mean"] == pytest.approx(float(sum(map(Fraction, values)) / len(values)), rel=1e-13)
