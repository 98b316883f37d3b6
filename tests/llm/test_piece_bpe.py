"""The backtracking encoder against the public library that defines the scheme."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from cadence.llm import piece_bpe


@pytest.fixture(scope="module")
def model():
    return piece_bpe.read_model()


@pytest.fixture(scope="module")
def known(model):
    return SentencePieceProcessor(model_proto=model)


def assert_same(texts, model, known):
    bpe = piece_bpe.encoder(model)
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == known.encode(text), repr(text[:80])
        assert bpe.decode(ids) == known.decode(ids.tolist()) == text.replace("▁", " ")


def test_random_letters(model, known):
    rng = random.Random(1)
    for alphabet in ("abcdeinorst", "ab ", "the in g", " \n\t▁x", "_{}\\()$.", "äößéèçn ü", "東京都大学の、。", "\U0001F600́\0</s>"):
        assert_same(["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1500)], model, known)


def test_joined_pieces(model, known):
    """Pieces side by side, which merging often splits in another way."""
    rng = random.Random(2)
    pieces = list(piece_bpe.encoder(model).scores)
    assert_same(["".join(rng.choices(pieces, k=rng.randrange(1, 12))).replace("▁", " ") for _ in range(5000)], model, known)


def test_special_texts(model, known):
    assert_same(["", " ", "  ", "\n", "<s> </s> <unk> <0x41>", "a" * 50_000, "ab" * 30_000 + " ", " " * 1000, "x\r\n y"], model, known)


def test_backtracking_over_a_small_model():
    """Made-up scores under which the longest tokens lead into dead ends."""
    bpe = object.__new__(piece_bpe.PieceBpe)
    bpe.scores = {"a": 0, "b": 0, "c": 0, "ab": -3, "bc": -1, "abc": -9, "ca": -2, "cab": -4, "bca": -5}
    bpe.agree = bpe._agree
    bpe.automaton = piece_bpe.ahocorasick.Automaton()
    for token in bpe.scores:
        if bpe.merge(token) == [token]:
            bpe.automaton.add_word(token, token)
    bpe.automaton.make_automaton()
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("abc", k=rng.randrange(1, 25)))
        assert bpe.split(text) == bpe.merge(text), text


def test_encoded_table(spark, model, known):
    rows = [(1, "we're here", "x"), (1, "we're here", "y"), (None, None, None), (3, "", "z")]
    table = spark.createDataFrame(rows, "id long, text string, piece_ids string")
    encoded = piece_bpe.encode_texts(table, model)
    found = piece_bpe.decode_ids(encoded, model).collect()
    assert encoded.columns == ["id", "text", "piece_ids"]
    assert sorted(r.decoded for r in found) == ["", "", "we're here", "we're here"]
    assert all(r.piece_ids == known.encode(r.text or "") for r in found)
    assert piece_bpe.encode_texts(table.limit(0), model).count() == 0


def test_document_digests(spark, known, tmp_path):
    texts = {5: "Das sind zwei  Wörter\n", 6: None, 7: " it's"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in piece_bpe.document_pieces(spark, str(tmp_path)).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        ids = known.encode(text or "")
        assert found[key].n_tokens == len(ids)
        assert found[key].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[key].decoded_sha256 == hashlib.sha256(known.decode(ids).encode()).hexdigest()
