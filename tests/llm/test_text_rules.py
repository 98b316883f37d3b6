"""Quality rules and secret scans against plain Python. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

from cadence.llm import bitmap, quality_rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b", "a a a a", "é\x0b#é\r\n\u00a0x", "x\n\nx\n \nx"]
    texts += ["".join(rng.choice("ab c\n") for _ in range(rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(f"word{rng.randrange(9999)}" for _ in range(90)) for _ in range(150)]
    texts.append(" ".join(f"##word{i}%%" for i in range(90)))
    table = spark.createDataFrame([(i, t, None if i % 2 else "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in quality_rules.judge_texts(table).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = slow_counts(text)
        assert tuple(rows[i][c] for c in quality_rules.COUNTS) == found, repr(text)
        assert rows[i].base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
    assert all(rows[i].kept for i in range(67, 217)) and not rows[len(texts) - 1].kept
    assert quality_rules.judge_texts(table.limit(0)).count() == 0


def slow_spans(text):
    spans = []
    for order, rule in enumerate(secrets.SECRET_RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.measured]) >= rule.least:
                spans.append((m.start(), order, m.end(), rule.kind))
    return sorted(spans)


def test_secrets(spark, tmp_path):
    rng = random.Random(2)
    parts = ["token", "TOKEN", "api_key", "ApiKey", "passwd", "secret", "=", ": ", '"', "'", " ", "\n", "é", "😀", "abc", "AKIA", "AKIA" + "Q7" * 9, "0f" * 13, "x=", "ghp_" + "aB3" * 13]
    texts = [None, "", "token=token:abcdefgh", "token = 'abc'", "0f" * 12 + "g" + "0f" * 40]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate([*texts, texts[2]])), "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    masked = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(table)).collect()}
    for i, text in enumerate([*texts, texts[2]]):
        spans = slow_spans(text)
        written = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        basic = [w for w in written if w.split(":")[0] in secrets.BASE_KINDS]
        assert rows[i].spans == ",".join(written), repr(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(basic).encode()).hexdigest()
        assert rows[i].n_hex == sum(w.startswith("hex:") for w in basic)
        expected, at = "", 0
        for start, _, end, _ in spans:
            if start >= at:
                expected += text[at:start] + "[secret]"
            at = max(at, end)
        assert masked[i] == (None if text is None else expected + text[at:]), repr(text)


def test_many_secrets_in_one_text(spark):
    """Positions add up over many blocks of matches; made-up tokens, some too short to count."""
    text = " é ".join(f"token={'x' * (3 + i % 9)}" for i in range(30_000))
    table = spark.createDataFrame([(text, 1), (None, 2)], "text string, secrets int")
    started = time.monotonic()
    found = secrets.find_secrets(table).where("text is not null").first().secrets
    assert time.monotonic() - started < 30
    assert [(x.start, x.order, x.end, x.kind) for x in found] == slow_spans(text)


def test_crowded_bitmaps_change_no_result(spark, monkeypatch):
    """With the smallest bitmap for many candidates, texts named by chance are searched in vain."""
    monkeypatch.setattr(bitmap, "BITS_PER_HASH", 1)
    texts = [f"word {i} token=abcdef{i}" if i % 2 else f"word {i}" for i in range(60_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = secrets.find_secrets(table).selectExpr("doc_id % 2 = size(secrets) as same").groupBy("same").count().collect()
    assert [(r.same, r["count"]) for r in sizes] == [(True, 60_000)]


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("(?:abc|x)def") == [[{"abc", "bcd", "cde", "def"}, {"xde", "def"}]]


def test_limits_follow_the_habits_of_a_group(spark):
    """Made-up texts: in one language nearly half of the words are capitals, in the other few."""
    rng = random.Random(11)

    def text(capitals):
        return " ".join("".join(rng.choices("abcdefgh", k=6)).upper() if rng.random() < capitals else "".join(rng.choices("abcdefgh", k=6)) for _ in range(80))

    rows = [(i, text(0.4 if i % 2 else 0.02), "loud" if i % 2 else "quiet", "s", 1) for i in range(600)]
    rows += [(1000, text(0.4), "quiet", "s", 1), (1001, text(0.4), "loud", "s", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_capitals int")
    found = {r.doc_id: r for r in quality_rules.judge_texts(table).collect()}
    assert found[1001].capital_share_limit > found[1000].capital_share_limit + 0.2
    assert found[1001].kept and not found[1000].kept
    assert sum(not r.kept for r in found.values()) < 10
