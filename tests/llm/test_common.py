"""The bounded cache against calling its function."""

from __future__ import annotations

import random

from cadence.llm.common import RecentResults


def test_results_stay_right_and_bounded_when_the_cache_is_full():
    rng = random.Random(3)
    calls = []
    results = RecentResults(lambda word: calls.append(word) or word[::-1], 20)
    for _ in range(3000):
        word = b"common" if rng.random() < 0.9 else str(rng.randrange(200)).encode()
        assert results[word] == word[::-1]
        assert len(results) + len(results.older) <= 20
    assert calls.count(b"common") == 1  # asked for often, so never dropped
