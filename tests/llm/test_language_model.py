"""The model against a plain implementation of its definition on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cadence.llm import language_model as lm


def tokens_of(text):
    return [*(text or "").encode().lower().split(), lm.END]


def corpus(seed, size):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [" ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(size)] + [None, "", "The the THE"]


def slow_model(texts):
    """Probability of a word after a history, from plain counts."""
    counts = Counter(t for text in texts for t in tokens_of(text))
    total = sum(counts.values())
    pairs = Counter(p for text in texts for p in zip(tokens_of(text), tokens_of(text)[1:]))
    discount = lambda table: (lambda d: lambda n: n * (d[n] if n < len(d) else 1))(lm.discounts(Counter(table.values())))
    single, double = discount(counts), discount(pairs)
    word = {w: single(n) / total for w, n in counts.items()}
    unknown = 1 - sum(word.values())
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = double(n) / counts[h]

    def probability(h, w):
        seen = after.get(h, {})
        if w in seen:
            return seen[w]
        weight = (1 - sum(seen.values())) / (1 - sum(word[x] for x in seen)) if seen else 1
        return weight * word.get(w, unknown)

    return counts, total, probability


@pytest.mark.parametrize("sent_share", [0, 0.002, 0.01, 1])
def test_scores(spark, monkeypatch, sent_share):
    """All pairs count, whichever words are frequent enough to be sent to the tasks."""
    monkeypatch.setattr(lm, "SENT_SHARE", sent_share)
    monkeypatch.setattr(lm, "BUCKET_TOKENS", 2000)
    texts = corpus(1, 300)
    counts, total, probability = slow_model(texts)
    model = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    for h in (b"w0", b"w5", b"w250"):  # all words together, and unknown ones, have probability 1
        assert sum(probability(h, w) for w in [*counts, b"?"]) == pytest.approx(1)
    others = {i: t for i, t in enumerate(corpus(2, 40) + ["unknown words here w1 w2"])}
    table = spark.createDataFrame([*others.items(), (0, others[0])], "doc_id long, text string")
    rows = lm.score_texts(table, model).collect()
    assert len(rows) == len(others) + 1
    for row in rows:
        tokens = tokens_of(others[row.id])
        assert row.n_tokens == len(tokens)
        assert row.n_known == sum(t in counts for t in tokens)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row.base_score == pytest.approx(base)
        expected = sum(math.log10(probability(h, w)) for h, w in zip([None, *tokens], tokens))
        assert row.score == pytest.approx(expected)


def test_uneven_counts_keep_the_discounts():
    # Made-up counts of counts, with more words seen five times than their neighbours suggest.
    even = {1: 200_000, 2: 60_000, 3: 27_000, 4: 15_000, 5: 10_000, 6: 7_000}
    smooth, uneven = lm.discounts(even), lm.discounts(even | {5: 14_000})
    assert uneven == pytest.approx(smooth, abs=0.05)
    assert uneven[1] < 0.48  # half an occurrence would leave 0.5


@pytest.mark.parametrize("seen", [{}, {1: 3}, {2: 5}, {1: 4, 2: 4}, {1: 4, 2: 2}, {1: 1, 6: 90}, {9: 2}])
def test_discounts_lie_between_0_and_1(seen):
    factors = lm.discounts(seen)
    assert factors[0] == 1 and all(0 < a < b < 1 for a, b in zip(factors[1:], factors[2:]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (None, None)], empty.schema)
    assert lm.score_texts(empty, lm.fit(some)).count() == 0
    assert sorted(r.n_tokens for r in lm.score_texts(some, lm.fit(empty)).collect()) == [1, 3]
    assert all(math.isfinite(r.score) for r in lm.score_texts(some, lm.fit(some)).collect())


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_places_of_keys(size):
    """Keys are found from their leading bits, evenly spread or not, at both ends and where they are missing."""
    rng = np.random.default_rng(size)
    for high in (2**64, 5 * size):
        keys = np.unique(np.append(rng.integers(0, high, size, dtype=np.uint64), np.uint64(2**64 - 1)))
        wanted = np.concatenate((keys, keys + np.uint64(1), rng.integers(0, high, 50, dtype=np.uint64)))
        places = {key: i for i, key in enumerate(keys.tolist())}
        expected = [places.get(key, -1) for key in wanted.tolist()]
        assert lm._find(keys, wanted).tolist() == expected
        assert lm._find(keys, wanted[:1], lm._starts(keys)).tolist() == expected[:1]
