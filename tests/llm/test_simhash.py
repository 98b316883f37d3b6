"""Fingerprints and components against brute force."""

from __future__ import annotations

import random

import xxhash

from cadence.llm import simhash
from cadence.operators.components import connected_components


def slow_fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """Smallest id that each id reaches, from all pairs."""
    ids, root = sorted(prints), {}
    for start in ids:
        waiting = [start] if start not in root else []
        while waiting:
            a = waiting.pop()
            if a not in root:
                root[a] = start
                waiting += [b for b in ids if b not in root and (prints[a] ^ prints[b]).bit_count() <= distance]
    return root


def test_fingerprint_of_odd_texts():
    for text in ("", " \n", "One", "one TWO", "a b c", "É é x y z", "w " * 70_000 + "end of it"):
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_links_keep_all_connections(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):  # chains and dense groups of near fingerprints
        base = rng.getrandbits(64)
        prints.add(base)
        for _ in range(rng.choice((1, 2, 12))):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            prints.add(base)
    dense = rng.getrandbits(64)
    prints |= {dense ^ rng.getrandbits(6) << 20 for _ in range(50)}
    by_id = dict(enumerate(sorted(prints)))
    signed = [(simhash._signed(p),) for p in by_id.values()]
    number = {simhash._signed(p): i for i, p in by_id.items()}
    for distance in (0, 1, 2, 3):
        links = simhash.close_links(spark.createDataFrame(signed, "fp long"), distance)
        roots = {i: i for i in by_id}
        groups: dict = {}
        for r in connected_components(links, "fp", "other").collect():
            groups.setdefault(r.root, []).append(number[r.id])
        for members in groups.values():
            roots.update(dict.fromkeys(members, min(members)))
        assert roots == slow_components(by_id, distance)


def test_near_duplicates(spark, tmp_path):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(500)]
    texts = {}
    for i in range(0, 60, 3):
        text = rng.choices(words, k=400)
        texts[i] = " ".join(text)
        text[rng.randrange(400)] = "changed"
        texts[i + 1] = " ".join(text)
        texts[i + 2] = texts[i].upper()
    texts |= {90: None, 91: "", 92: " ", 93: "one", 94: "One"}
    table = spark.createDataFrame(list(texts.items()) + [(94, "One")], "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = simhash.document_components(spark, str(tmp_path)).collect()
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    roots = slow_components(prints, 3)
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: ("%016x" % prints[i], roots[i]) for i in texts
    }
    assert simhash.near_duplicates(table.limit(0)).count() == 0
