"""The online search for runs against a comparison of all words at all distances."""

from __future__ import annotations

import hashlib
import random

import pytest

from cadence.llm import periodic_runs
from cadence.llm.periodic_runs import Run, collapse, find_runs


def all_runs(words, min_length, min_periods):
    """Every maximal stretch that keeps a distance, by its smallest distance."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_length, min_periods * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((Run(a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run.start, run.period))


def periodic_words(rng):
    """Stretches of few different words, many of them repeated, some with a changed word."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        cycle = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice((1, 2, 3, 5, 7, 8, 15, 16, 31, 40)))]
        part = (cycle * rng.randrange(1, 9))[: rng.randrange(1, 200)]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "x"
        words += part
    return words


@pytest.mark.parametrize("limits", [(24, 3), (16, 2), (30, 4)])
def test_random_cycles_against_all_distances(limits):
    rng = random.Random(5)
    for _ in range(400):
        words = periodic_words(rng)
        assert find_runs(words, *limits) == all_runs(words, *limits), words


def test_self_similar_words():
    """Words that are full of squares: Fibonacci words, and the ruler sequence, which has none."""
    a, b = ["a"], ["a", "b"]
    while len(b) < 2000:
        a, b = b, b + a
    assert find_runs(b) == all_runs(b, 24, 3)
    assert find_runs(b, 16, 2) == all_runs(b, 16, 2)
    assert find_runs([str(i & -i) for i in range(1, 3000)], 16, 2) == []


def test_result_does_not_depend_on_portions():
    words = periodic_words(random.Random(9)) * 4
    catcher = periodic_runs.SquareCatcher()
    for word in words:
        catcher.read([word])
    assert catcher.finish() == find_runs(words)


def test_one_word_a_hundred_thousand_times():
    assert find_runs(["x"] * 100_000) == [Run(0, 100_000, 1)]


def test_collapsed_words_keep_the_first_period():
    words = "start a b c a b c a b c a b c a b c a b c a b c a b c end".split()
    assert collapse(words, find_runs(words)) == "start a b c end".split()


def test_limits_that_are_too_small():
    with pytest.raises(ValueError):
        find_runs([], 8, 3)


def test_odd_rows(spark):
    rows = [(1, "a b\t" * 20, "x"), (1, "a b\t" * 20, "x"), (None, None, None), (3, "", "y"), (4, "é " * 30 + "z", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.add_runs(table).select("doc_id", "collapsed", "runs").collect()), key=str)
    assert found == sorted([(1, "a b", [(0, 40, 2)])] * 2 + [(None, "", []), (3, "", []), (4, "é z", [(0, 30, 1)])], key=str)
    assert periodic_runs.add_runs(table.limit(0)).count() == 0


def test_summary(spark):
    text = "a b " * 15 + "c " + "d " * 30 + "e f " * 15
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    table = spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")
    long, none = sorted(map(tuple, periodic_runs.summarize_runs(table).collect()))
    assert long == (7, 3, 31, 30, 1, 30000, digest("0,30,2\n31,30,1\n61,30,2\n"), digest("a b c d e f"))
    assert none == (8, 0, None, None, None, None, digest(""), digest(""))
