"""Comparing a full bucket of sketches needs little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from linewise.llm.near_copies import BUCKET, POINTS, least_agreement, similar_sketches


def test_a_full_bucket_is_compared_in_little_memory():
    random = np.random.default_rng(3)
    signs = random.integers(0, 300, (2 * BUCKET, 1), dtype=np.uint32).repeat(POINTS, 1)
    signs[random.random(signs.shape) < 0.15] = 1 << 20
    sizes = random.integers(20, 40, len(signs))
    tracemalloc.start()
    similar = similar_sketches(signs, sizes, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    for a, b in random.integers(0, len(signs), (500, 2)).tolist() + [(7, 7)]:
        smaller, larger = sorted((sizes[a], sizes[b]))
        enough = (signs[a] == signs[b]).mean() >= least_agreement(0.8, min(smaller, POINTS))
        assert similar[a, b] == (enough and smaller >= 0.8 * larger - 1e-6)
