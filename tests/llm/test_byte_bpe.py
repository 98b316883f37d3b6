"""The encoder against a public implementation of the same scheme, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from cadence.llm import byte_bpe

# The pattern whose matches are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_lines():
    return byte_bpe.read_rank_lines()


@pytest.fixture(scope="module")
def known(rank_lines):
    ranks = byte_bpe.encoder(rank_lines).ranks
    return tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def assert_same(texts, rank_lines, known):
    bpe = byte_bpe.encoder(rank_lines)
    for text, ids in zip(texts, bpe.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == known.encode_ordinary(text), repr(text[:80])
        assert bpe.decode(ids) == text.encode()
        assert [text.encode()[i] for i in bpe.offsets(ids)] == [bpe.tokens[i][0] for i in ids.tolist()]


def test_random_texts_of_critical_characters(rank_lines, known):
    rng = random.Random(7)
    alphabet = "''' \n\t   　strevlmdxAé東9٣½!?-😀́"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(4000)]
    assert_same(texts, rank_lines, known)


def test_every_character_between_letters(rank_lines, known):
    texts = ["a" + chr(c) + "b " + chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    assert_same(texts, rank_lines, known)


def test_special_texts(rank_lines, known):
    assert_same(["", " ", "\n\n", "<|endoftext|>", "we'll 're'sn't", "x" * 200_000, "ab 'S 'd" * 30_000], rank_lines, known)


def test_empty_list(rank_lines):
    assert list(byte_bpe.encoder(rank_lines).encode([])) == []


def test_encoded_table(spark, rank_lines, known):
    rows = [(1, "we're here", "x"), (1, "we're here", "y"), (None, None, None), (3, "", "z")]
    table = spark.createDataFrame(rows, "id long, text string, token_ids string")
    encoded = byte_bpe.encode_texts(table, rank_lines)
    found = byte_bpe.decode_ids(encoded, rank_lines).collect()
    assert encoded.columns == ["id", "text", "token_ids", "token_offsets"]
    assert sorted(bytes(r.decoded).decode() for r in found) == ["", "", "we're here", "we're here"]
    assert all(r.token_ids == known.encode_ordinary(r.text or "") for r in found)
    assert byte_bpe.encode_texts(table.limit(0), rank_lines).count() == 0


def test_document_digests(spark, known, tmp_path):
    texts = {5: "Das sind zwei  Wörter\n", 6: None, 7: "it's"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in byte_bpe.document_tokens(spark, str(tmp_path)).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        ids = known.encode_ordinary(text or "")
        assert found[key].n_tokens == len(ids)
        assert found[key].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
