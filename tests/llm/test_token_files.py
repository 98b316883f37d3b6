"""Token files against the tokenizer itself, and an exact round trip."""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cadence.llm import token_files


@lru_cache(1)
def tokenizer():
    found = Tokenizer.from_buffer(token_files.read_tokenizer())
    found.encode_special_tokens = True
    return found


def expected_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]


def test_words_encode_like_texts():
    rng = random.Random(2)
    words = ["It's", "naïve", "É", "é", "́x", "'re", "x y", "\x1c", "\x85", "9,99€", "ΣΑΣ", "İ", "###", "<|endoftext|>", "漢字", "a" * 300, "~", "a~b", "~~"]
    encoder = token_files.encoder(token_files.read_tokenizer())
    space = (" ", "\n", "\t\r\n ", "  ")
    texts = ["".join(w + rng.choice(space) for w in rng.choices(words, k=rng.randrange(9))) for _ in range(500)]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == expected_ids(text)


def test_round_trip(spark, tmp_path):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["one", "Two,", "#", "drei"], k=rng.randrange(400))) for i in range(0, 90, 3)}
    texts |= {1: None, 2: "", 4: "long text " * 50_000}
    rows = list(texts.items())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    files = token_files.write_token_files(table, token_files.read_tokenizer(), str(tmp_path / "out"), 3, sequence_length=64)
    found = sorted(token_files.read_token_files(files).collect())
    assert [r.id for r in found] == sorted(texts)
    start = 0
    for row in found:
        ids = expected_ids(texts[row.id])
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = token_files.TokenFile(files.orderBy("start").first().path)
    ids, mask = first.sequence(0)
    assert len(ids) == 64 and np.unpackbits(mask).tolist() == [1] * 64
    last = first.sequence(sum(first.file.get_batch(i).num_rows for i in range(first.file.num_record_batches)) - 1)
    bits = np.unpackbits(last[1]).tolist()
    assert 0 < sum(bits) <= 64 and bits == sorted(bits, reverse=True)


def test_odd_rows(spark, tmp_path):
    table = spark.createDataFrame([(None, "x"), (7, "same"), (7, "same"), (7, None)], "doc_id long, text string")
    definition = token_files.read_tokenizer()
    files = token_files.write_token_files(table, definition, str(tmp_path / "a"), 2)
    assert [r.id for r in token_files.read_token_files(files).orderBy("start").collect()] == [None, 7, 7, 7]
    none = token_files.write_token_files(table.limit(0), definition, str(tmp_path / "b"), 2)
    assert token_files.read_token_files(none).count() == 0
