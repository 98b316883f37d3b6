"""Quality classifier, decontamination, HTML extraction, URL filters and the pipeline on small made-up tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import decontamination, html_text, quality_classifier, url_filters


def prose(rng, size=80):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5000)}x" for _ in range(size))


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng) if i % 3 else prose(rng).replace(" ", "### "), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:200]] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(table, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_texts(table, model).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality_classifier.ACCEPTED_SCORE) == q for i, _, q in rows[200:])
    nothing = quality_classifier.learn_quality(table, labels.limit(0))
    assert quality_classifier.score_texts(table, nothing).where("score < 0.3").count() == 0


def test_every_labelled_text_is_compared(spark):
    for good, poor in [(50, 2), (3, 40), (1, 6), (6, 1), (30, 10)]:
        rows = [(i, i < good, [float(i)]) for i in range(good + poor)]
        table = spark.createDataFrame(rows, "id long, is_good boolean, measures array<double>")
        pairs = [(p.winner[0], p.loser[0]) for p in quality_classifier.preference_pairs(table, good, poor).collect()]
        assert len(pairs) == max(good, 20 * poor)
        assert len(set(pairs)) == min(len(pairs), good * poor)
        assert {w for w, _ in pairs} == set(range(good)) and {x for _, x in pairs} == set(range(good, good + poor))


def test_overlaps_tolerate_substitutions(spark):
    rng = random.Random(2)
    items = [prose(rng, 40).split() for _ in range(20)]
    documents = {}
    for i, item in enumerate(items):
        changed = list(item)
        for k in range(3, 40, 9):
            changed[k] = "other"
        documents[i] = prose(rng) + " " + " ".join(changed if i % 2 else item).upper() + " " + prose(rng)
    documents |= {i: prose(rng, 300) for i in range(50, 60)} | {70: None, 71: "", 72: " ".join(items[0][:10])}
    table = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "a b")], "item_id long, text string")
    found = {r.doc_id: r.overlaps for r in decontamination.find_overlaps(table, benchmark).collect()}
    assert {i for i, x in found.items() if x} == set(range(20))
    assert all([x.item_id for x in found[i]] == [i] for i in range(20))
    assert found[0][0].start_word == 80 and found[0][0].end_word == 120
    assert decontamination.find_overlaps(table, benchmark.limit(0)).where("size(overlaps) > 0").count() == 0


def test_every_changed_word_is_tolerated_at_every_length(spark):
    """Items of 1 to 20 words, with as many changed words as an overlap allows, at every choice of places."""
    for size in range(1, 21):
        changed = [set(c) for c in itertools.combinations(range(size), size // 5)]
        places = [
            {i + k for k, counted in enumerate(seed) if counted == "1"}
            for seed in decontamination.seeds_for(size)
            for i in range(size - len(seed) + 1)
        ]
        assert all(any(not c & p for p in places) for c in changed), size


def slow_overlaps(text, items):
    """Items of which a text holds 13 words, or all words of a shorter one, four in five of them equal."""
    words, found = (text or "").lower().split(), set()
    for number, item in items:
        item = (item or "").lower().split()
        for line in range(1 - len(words), len(item)):
            pairs = [item[i] == words[i - line] for i in range(max(0, line), min(len(item), line + len(words)))]
            least = min(13, len(item))
            if any(5 * sum(pairs[a:b]) >= 4 * (b - a) for a in range(len(pairs)) for b in range(a + least, len(pairs) + 1)):
                found.add(-1 if number is None else number)
    return found


def test_overlaps_equal_a_plain_search(spark):
    """Texts of few different words, so that many passages nearly agree."""
    rng = random.Random(12)

    def text(size):
        return " ".join(rng.choice("abcdefghijklmnop") for _ in range(size))

    items = [(i, text(1 + i % 18)) for i in range(2, 40) if i % 18 > 2] + [(None, "q r"), (50, None), (51, ""), (52, "Q R")]
    texts = [None, "", "x q R", *(text(rng.randrange(40)) for _ in range(150))]
    for _, item in items[:-4]:
        words = item.split()
        for k in rng.sample(range(len(words)), len(words) // 5):
            words[k] = "z"
        texts.append(" ".join([text(5), *words, text(5)]))
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_overlaps(table, benchmark).collect()
    assert len(rows) == len(texts) + 1 and {r.item_id for r in rows} == {"clash"}
    for row in rows:
        assert {x.item_id for x in row.overlaps} == slow_overlaps(row.text, items), row.text


def test_longest_similar_run():
    rng = np.random.default_rng(3)
    for _ in range(200):
        equal = rng.random(rng.integers(1, 25)) < 0.7
        sizes = [b - a for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if equal[a:b].mean() >= 0.8]
        span = decontamination.longest_similar(equal)
        assert (span[1] - span[0] if span else 0) == max(sizes, default=0)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Head {i}</h1>"
        "<p>First &amp; <b>bold</b>\n  text number {i}, which is long enough. It ends.<p>Second<br>line.</article>"
        "<div class='ad'>Buy this.</div><footer>&copy; us</footer></body></html>"
    )
    comments = page.replace("</article>", "<div class='comments'><p>Nice one.</p></div></article>")
    rows = [(i, page.replace("{i}", str(i))) for i in range(30)]
    rows += [(40, comments.replace("{i}", "40")), (41, None), (42, ""), (43, "<p"), (44, page[: page.index("Second") + 3])]
    table = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(table, html_text.fit_trees(table)).collect()}
    for i in (0, 29, 40):
        assert found[i] == f"Head {i}\nFirst & bold text number {i}, which is long enough. It ends.\nSecond line."
    assert (found[41], found[42], found[43]) == ("", "", "")
    assert found[44].endswith("It ends.\nSec")
    assert html_text.fit_trees(table.limit(0)) is None


def test_only_chosen_pages_reach_the_driver(spark):
    table = spark.range(0, 4000, 1, 16).select(F.concat("id", F.repeat(F.lit(" word"), 4000)).alias("html"))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "8m")  # 200 pages take 4 MB, 200 from each partition 64 MB
    try:
        pages = html_text.sample_pages(table.union(table), "html")
    finally:
        conf.set("spark.driver.maxResultSize", before)
    assert len(pages) == 200 and len(set(pages)) == 100


def test_url_verdicts(spark):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/x?y://z": ("example.net", "/x", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://spam.example.com/en/7": ("spam.example.com", "/en/7", None, "block"),
    }
    labelled = [(f"http://{'spam' if i % 2 else 'fine' + str(i)}.example.com/en/{i}", i % 2 == 1) for i in range(120)]
    mined = url_filters.mine_rules(spark.createDataFrame(labelled, "url string, poor boolean"))
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    for row in url_filters.judge_urls(pages, mined).collect():
        assert (row.host, row.path, row.rule, row.verdict) == urls[row.url], row.url
    assert url_filters.mine_rules(spark.createDataFrame([], "url string, poor boolean")).count() == 0


def test_pipeline(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, prose(rng, 200), "en", "s", 0) for i in range(60)]
    rows += [(60, rows[3][1], None, None, None), (61, prose(rng, 200).replace(" ", "### "), "en", "s", 0)]
    benchmark = prose(rng, 30)
    rows += [(62, rows[4][1] + " " + benchmark + " " + prose(rng, 300), "en", "s", 0)]
    rows += [(63, prose(rng, 200) + " token=abcdef123", "en", "s", 0), (None, prose(rng, 200), "en", "s", 0), rows[5]]
    rows += [(i, prose(rng).replace(" ", "### "), "en", "s", 0) for i in range(70, 90)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in [*range(50), *range(70, 90)]], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(x for x in found if x is not None) == [*range(60), 63] and found.count(None) == 1


def test_groups_do_not_depend_on_ids(spark):
    """Different texts under one id all stay; of near copies without an id one stays."""
    rng = random.Random(8)
    texts = [prose(rng, 200) for _ in range(20)]
    copies = [texts[0] + " end", texts[1], texts[1]]
    for ids in (range(23), [1] * 23, [None] * 23):
        docs = spark.createDataFrame(list(zip(ids, texts + copies)), "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert kept.columns == docs.columns and len({r.text for r in kept.collect()}) == kept.count() == 20
