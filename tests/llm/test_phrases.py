"""Collocations against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest

from cadence.llm import phrases


def expected(rows, min_count, per_language, percent):
    counts, result = defaultdict(Counter), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        scored = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            if any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and 100 * b >= percent * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(result)


def random_text(rng):
    words = [rng.choice(("a", "B", "c", "é", '"', "x'y", "#", "\0", "gnu general public license")) for _ in range(rng.randrange(40))]
    return "".join(w + rng.choice((" ", " ", " ", "  ", "\t", ". ", "\r\n", ",")) for w in words)


@pytest.mark.parametrize("text_at_once", [phrases.TEXT_AT_ONCE, 100])
def test_random_texts(spark, monkeypatch, text_at_once):
    monkeypatch.setattr(phrases, "TEXT_PER_PART", 500)
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", text_at_once)
    rng = random.Random(4)
    rows = [(random_text(rng), rng.choice(("en", "de", None))) for _ in range(150)] + [(None, "en"), ("", "fr"), ("a b", "en"), ("a b", "en")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, first string")
    found = phrases.find_phrases(table, 3, 50, 50).drop("expression").collect()
    assert sorted(map(tuple, found)) == expected(rows, 3, 50, 50)


def test_fixed_expressions(spark):
    rows = [("we make no warranty of any kind here",), ("they make no warranty of any kind now",), ("make no warranty of any kind",), ("a b a b a b a b",)]
    counts = phrases.count_phrases(spark.createDataFrame(rows, "text string").selectExpr("text", "'en' lang"), 2)
    found = {r.phrase: r.expression for r in phrases.compact_paths(counts).collect()}
    whole = "make no warranty of any kind"
    parts = dict.fromkeys(("make no warranty", "no warranty of", "warranty of any", "of any kind"), whole)
    assert found == parts | dict.fromkeys(("a b a", "b a b"), "a b a b")


def test_no_texts(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_memory_of_counting():
    """A task shares its machine with others, so the text that it counts at once must stay small."""
    graph, rng = phrases.LocalGraph(), random.Random(0)
    text = " ".join(f"w{rng.randrange(1000)}" for _ in range(100_000)).encode()
    for _ in range(phrases.TEXT_AT_ONCE // len(text) + 1):
        graph.add(text)
    tracemalloc.start()
    try:
        assert sum(len(lines) for _, lines in graph.lines(8)) > 0
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()
