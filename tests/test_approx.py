"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from linewise.plans import gazetteer, rosters, texts
from linewise.plans import sql as SQL
from tests.compare import duck

SCALES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_top_keys(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = dict(duck(folder).execute(gazetteer.KEY_COUNTS_SQL).fetchall())
    got = gazetteer.approx_top_keys(spark, folder).orderBy("rank").collect()
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.n - exact[r.key]) <= 0.01 * exact[r.key]
        assert exact[r.key] >= 0.99 * kth
    listed = {r.key for r in got}
    assert all(k in listed for k, c in exact.items() if c > 1.01 * kth)


@pytest.mark.parametrize("scale", SCALES)
def test_key_frequencies_within_absolute_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = dict(duck(folder).execute(gazetteer.KEY_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    got = {r.key: r.n for r in gazetteer.approx_key_frequencies(spark, folder).collect()}
    assert all(k in exact and abs(n - exact[k]) <= 0.001 * total for k, n in got.items())
    assert all(k in got for k, c in exact.items() if c >= 0.002 * total)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_cities(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sql = f"""WITH {SQL.keyed('place_lines')}
    SELECT key, count(DISTINCT CASE WHEN len(f) > 1 THEN {SQL.clean('f[-2]')} END) FROM keyed
    WHERE key <> '' GROUP BY key"""
    exact = dict(duck(folder).execute(sql).fetchall())
    got = {r.key: r.n_cities for r in gazetteer.approx_distinct_cities(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - c) <= 0.05 * c for k, c in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_score_quartiles_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sql = f"""WITH {SQL.keyed('roster_lines')}
    SELECT key, list(TRY_CAST(measure AS DOUBLE)) FROM keyed
    WHERE key <> '' AND measure IS NOT NULL GROUP BY key"""
    values = {k: sorted(v) for k, v in duck(folder).execute(sql).fetchall()}
    for r in rosters.approx_score_quantiles(spark, folder).collect():
        xs = values[r.key]
        n = len(xs)
        assert r.n == n
        for q, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(xs, p) + 1, bisect.bisect_right(xs, p)
            assert lo <= hi, "estimate is not one of the key's measures"
            nearest = min(max(q * n, lo), hi)
            assert abs(nearest - q * n) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_words_and_distinct_words(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duck(folder)
    exact = dict(con.execute(texts.WORD_COUNTS_SQL).fetchall())
    got = texts.approx_top_words(spark, folder).collect()
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert all(abs(r.n - exact[r.word]) <= 0.01 * exact[r.word] and exact[r.word] >= 0.99 * kth for r in got)
    listed = {r.word for r in got}
    assert all(w in listed for w, c in exact.items() if c > 1.01 * kth)
    est = texts.approx_distinct_words(spark, folder).first().n_words
    assert abs(est - len(exact)) <= 0.02 * len(exact)
