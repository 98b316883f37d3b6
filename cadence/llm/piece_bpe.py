"""SentencePiece encoding and decoding for merge-type models, by backtracking.

Merging goes by score, but the tokens it leaves can be found without it: they
are the only way to split a text in which merging any two neighbours alone
gives the same two again. An Aho-Corasick automaton lists the tokens that end
at each character. From the end of the text, the longest that gets on with the
token after it is taken; where none does, the place is marked as failed and
the token after it gives way to a shorter one.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from cadence.llm.common import RecentResults, as_bytes, read_table, small_batches, with_columns

MODEL_FILE = "piece_bpe_32k.model"

# Stands for a space within tokens.
SPACE = "▁"

# Encoded sections and judged pairs kept per worker process.
CACHED_SECTIONS = 400_000
CACHED_PAIRS = 400_000

# Characters cut into sections together; texts are taken whole, so a longer one has a turn of its own.
CUT_AT_ONCE = 1 << 20


class PieceBpe:
    """Encoder and decoder for one model: pieces with scores, and bytes for characters without a piece.

    The model must leave texts as they are, but for a space put before them.
    """

    def __init__(self, model: bytes):
        known = SentencePieceProcessor(model_proto=model)
        if known.normalize("ﬁ A  b ") != f"{SPACE}ﬁ{SPACE}A{SPACE}{SPACE}b{SPACE}":
            raise ValueError("models that change texts before encoding aren't supported")
        pieces = [known.id_to_piece(i) for i in range(known.get_piece_size())]
        special = {i for i in range(len(pieces)) if known.is_control(i) or known.is_unknown(i)}
        in_bytes = {i: int(piece[3:5], 16) for i, piece in enumerate(pieces) if known.is_byte(i)}
        ordinary = [i for i in range(len(pieces)) if i not in special and i not in in_bytes]
        self.scores = {pieces[i]: known.get_score(i) for i in ordinary}
        self.ids = {pieces[i]: array("i", [i]).tobytes() for i in ordinary}
        self.byte_ids = {byte: i for i, byte in in_bytes.items()}
        self.unknown = known.unk_id()
        self.bytes_of = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i in special:
            self.bytes_of[i] = " ⁇ ".encode() if i == self.unknown else b""
        for i, byte in in_bytes.items():
            self.bytes_of[i] = bytes([byte])

        characters = sorted(set("".join(self.scores)))
        self.automaton = ahocorasick.Automaton()
        for token in {*characters, *self.scores}:
            if self.merge(token) == [token]:  # merging never leaves any other
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        # Characters by number, 0 for those in no piece, and which two are neighbours in some piece.
        self.numbers = np.zeros(0x110000, np.uint16 if len(characters) < 1 << 16 else np.uint32)
        self.numbers[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.neighbours = np.zeros((len(characters) + 1,) * 2, bool)
        pairs = [tuple(map(ord, pair)) for pair in {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}]
        if pairs:
            self.neighbours[tuple(self.numbers[np.array(pairs)].T)] = True

        self.sections = RecentResults(self._section_ids, CACHED_SECTIONS)
        self.agree = lru_cache(CACHED_PAIRS)(self._agree)

    def merge(self, text: str) -> list[str]:
        """Merges neighbours into the piece of highest score, the leftmost first, until none is left."""
        parts, lowest = list(text), float("-inf")
        scores = [self.scores.get(a + b, lowest) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > lowest:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = self.scores.get(parts[i - 1] + parts[i], lowest)
            if i < len(scores):
                scores[i] = self.scores.get(parts[i] + parts[i + 1], lowest)
        return parts

    def _agree(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when they are merged anew side by side."""
        return self.merge(left + right) == [left, right]

    def split(self, section: str) -> list[str]:
        """The tokens of a section, all of whose characters occur in pieces."""
        ending: list[list[str]] = [[] for _ in range(len(section) + 1)]
        for last, token in self.automaton.iter(section):  # the longest first
            ending[last + 1].append(token)
        failed = bytearray(len(section) + 1)
        taken: list[tuple[int, int]] = []  # where each token ends, and its number among those that end there
        end, choice, after = len(section), 0, None
        while end:
            for i in range(choice, len(ending[end])):
                token = ending[end][i]
                if not failed[end - len(token)] and (after is None or self.agree(token, after)):
                    taken.append((end, i))
                    end, choice, after = end - len(token), 0, token
                    break
            else:
                failed[end] = 1
                end, choice = taken.pop()
                choice += 1
                after = ending[taken[-1][0]][taken[-1][1]] if taken else None
        return [ending[end][i] for end, i in reversed(taken)]

    def _section_ids(self, section: str) -> bytes:
        if len(section) == 1:
            return self._token_ids(section)
        return b"".join(map(self._token_ids, self.split(section)))

    def _token_ids(self, token: str) -> bytes:
        """The token's id, or those of its bytes."""
        if token in self.ids:
            return self.ids[token]
        return array("i", [self.byte_ids.get(byte, self.unknown) for byte in token.encode()]).tobytes()

    def cut(self, texts: list[str]) -> Iterator[list[str]]:
        """Each text in sections, cut where no piece holds the characters on both sides."""
        i = 0
        while i < len(texts):
            j, size = i + 1, len(texts[i])
            while j < len(texts) and size + len(texts[j]) <= CUT_AT_ONCE:
                size += len(texts[j])
                j += 1
            numbers = self.numbers[np.frombuffer("".join(texts[i:j]).encode("utf-32-le"), np.uint32)]
            cuts = np.flatnonzero(~self.neighbours[numbers[:-1], numbers[1:]]) + 1
            begin = 0
            for text in texts[i:j]:
                end = begin + len(text)
                inner = cuts[np.searchsorted(cuts, begin, "right") : np.searchsorted(cuts, end)] - begin
                edges = [0, *inner.tolist(), len(text)]
                yield [text[a:b] for a, b in zip(edges, edges[1:])] if text else []
                begin = end
            i = j

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for sections in self.cut([SPACE + text.replace(" ", SPACE) if text else "" for text in texts]):
            yield np.frombuffer(b"".join(map(self.sections.__getitem__, sections)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space put before it. Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")


@lru_cache(2)
def encoder(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def encode_texts(documents: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Adds `piece_ids`, the ids of the text's tokens, without begin and end, to every row.

    A null or empty text has no ids. Names of control tokens are ordinary
    text. A column that already has this name is replaced; repeated rows stay,
    and an empty table stays empty. The model goes to the executors with the
    task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("piece_ids")

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in small_batches(batches):
            found = list(bpe.encode([text.decode() for text in as_bytes(batch.column(text_column))]))
            ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
            yield with_columns(batch, dict(piece_ids=ids))

    return kept.mapInArrow(per_batch, T.StructType(kept.schema.fields + [T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, model: bytes, ids_column: str = "piece_ids") -> DataFrame:
    """Adds `decoded`, the text of every row's ids; null ids give an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = encoded.drop("decoded")

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in small_batches(batches):
            lists = batch.column(ids_column)
            texts = [bpe.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists]
            yield with_columns(batch, dict(decoded=pa.array(texts, pa.string())))

    return kept.mapInArrow(per_batch, T.StructType(kept.schema.fields + [T.StructField("decoded", T.StringType())]))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    model = read_model()
    encoded = encode_texts(read_table(spark, data_dir, "documents", "doc_id", "text"), model)
    return decode_ids(encoded.select("doc_id", "piece_ids"), model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
