"""Byte-level BPE encoding and decoding.

Texts are cut into pieces (contractions, words with a leading space, numbers,
symbol runs, white space) without a regular expression: every character gets a
class, the class acts on the state of a small automaton, and an associative
scan over those actions gives the state at every position at once. The bytes
of each piece are then merged by rank, and merged pieces are cached.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import RecentResults, as_bytes, read_table, small_batches, with_columns

RANK_FILE = "byte_bpe_50k.tiktoken"

# Merged pieces kept per worker process.
CACHED_PIECES = 500_000

# Pieces of more bytes keep their pairs in a heap while they are merged.
SHORT_PIECE = 64

NO_RANK = 1 << 62

# Characters scanned together; texts are taken whole, so a longer one has a scan of its own.
SCANNED_AT_ONCE = 1 << 20

# Character classes. s t m d end a contraction at once; r v l may be followed by e or l.
LETTER, NUMBER, OTHER, SPACE, WHITE, QUOTE, ENDING, R, V, L, E, BREAK = range(12)

# States after a character. QUOTED: an apostrophe that begins a piece; AFTER_R (also v)
# and AFTER_L: the first letter of a contraction of two; DONE: a finished contraction.
(IN_START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_WHITE,
 QUOTED, AFTER_R, AFTER_L, DONE) = range(10)

LETTERS = (LETTER, ENDING, R, V, L, E)

# Code points with the Unicode property White_Space, but the ordinary space.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else NUMBER
    table[list(WHITE_SPACE)] = WHITE
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", ENDING), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in characters]] = kind
    return table


def _next_state(state: int, kind: int) -> int:
    if kind == BREAK:
        return IN_START
    if kind in LETTERS:
        if state == QUOTED:
            return {ENDING: DONE, R: AFTER_R, V: AFTER_R, L: AFTER_L}.get(kind, IN_LETTERS)
        if (state, kind) in ((AFTER_R, E), (AFTER_L, L)):
            return DONE
        return IN_LETTERS
    if kind == QUOTE:
        return IN_OTHERS if state in (IN_OTHERS, QUOTED, AFTER_SPACE) else QUOTED
    return {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: AFTER_SPACE, WHITE: AFTER_WHITE}[kind]


def _begins_piece(state: int, kind: int, following: int) -> bool:
    """Whether a piece begins at a character, given the state before it and the class after it."""
    if kind == BREAK or state == IN_START:
        return True
    if kind in (SPACE, WHITE):
        # White space stays together, but its last character goes with what follows.
        return state not in (AFTER_SPACE, AFTER_WHITE) or following not in (SPACE, WHITE, BREAK)
    if state == AFTER_SPACE:
        return False
    if kind in LETTERS:
        if state == QUOTED:
            pair = (kind in (R, V) and following == E) or (kind == L and following == L)
            return kind != ENDING and not pair
        return state not in (IN_LETTERS, AFTER_R, AFTER_L)
    if kind == NUMBER:
        return state != IN_NUMBERS
    return state not in (IN_OTHERS, QUOTED)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Action of each class, composition of two actions, state an action leads to, piece starts.

    An action maps every state to the next one. All compositions of the
    classes' actions form a small closed set, so one table composes any two.
    """
    single = [tuple(_next_state(s, k) for s in range(10)) for k in range(12)]
    actions = list(dict.fromkeys(single))
    number = {a: i for i, a in enumerate(actions)}
    for action in actions:  # grows while it is read
        for step in single:
            composed = tuple(step[s] for s in action)
            if composed not in number:
                number[composed] = len(actions)
                actions.append(composed)
    compose = np.array([[number[tuple(b[s] for s in a)] for b in actions] for a in actions], np.uint16)
    begins = np.array(
        [[[_begins_piece(s, k, f) for f in range(12)] for k in range(12)] for s in range(10)]
    )
    return (
        np.array([number[a] for a in single], np.uint16),
        compose,
        np.array([a[IN_START] for a in actions], np.uint8),
        begins,
    )


def _scan(actions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all actions up to each position.

    Blocks are scanned side by side, then their totals, which are carried into
    the next blocks; composition is associative, so the order doesn't matter.
    """
    width = 64
    if len(actions) <= width:
        out = actions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    blocks = -(-len(actions) // width)
    grid = np.zeros((width, blocks), np.uint16)
    padded = np.zeros(width * blocks, np.uint16)
    padded[: len(actions)] = actions
    grid[:] = padded.reshape(blocks, width).T
    for i in range(1, width):
        grid[i] = compose[grid[i - 1], grid[i]]
    carried = _scan(grid[-1], compose)
    grid[:, 1:] = compose[carried[:-1], grid[:, 1:]]
    return grid.T.reshape(-1)[: len(actions)]


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin. The classes must end with BREAK."""
    actions, compose, state_of, begins = _automaton()
    states = state_of[_scan(actions[kinds], compose)]
    before = np.concatenate((np.array([IN_START], np.uint8), states[:-1]))
    following = np.concatenate((kinds[1:], np.array([BREAK], np.uint8)))
    return np.flatnonzero(begins[before, kinds, following])


def pieces_of(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The pieces of each text."""
    i = 0
    while i < len(texts):
        j, size = i + 1, len(texts[i])
        while j < len(texts) and size + len(texts[j]) <= SCANNED_AT_ONCE:
            size += len(texts[j])
            j += 1
        points = [np.frombuffer(t.decode().encode("utf-32-le"), np.uint32) for t in texts[i:j]]
        ends = np.cumsum([len(p) + 1 for p in points])
        code = np.zeros(ends[-1], np.uint32)
        for p, end in zip(points, ends):
            code[end - 1 - len(p) : end - 1] = p
        kinds = _classes()[code]
        kinds[ends - 1] = BREAK  # one after every text
        octets = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        octets[ends - 1] = 0
        offsets = np.concatenate(([0], np.cumsum(octets)))
        starts = piece_starts(kinds)
        firsts = np.searchsorted(starts, ends - 1)
        first = 0
        for text, last in zip(texts[i:j], firsts.tolist()):
            edges = offsets[starts[first : last + 1]]
            edges = (edges - edges[0]).tolist()
            yield [text[a:b] for a, b in zip(edges, edges[1:])]
            first = last + 1
        i = j


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbouring pair of lowest rank merges, the leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    return (_merge_short if len(piece) <= SHORT_PIECE else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Searches all pairs for each merge, which is fastest for words."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Pairs wait in a heap, so even a piece of a million bytes takes little more than linear time."""
    size = len(piece)
    end = list(range(1, size + 1))  # where the token that begins here ends; 0: it was merged away
    begin = list(range(-1, size))  # where the token before the one that begins here begins
    waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, i, stop = heappop(waiting)
        middle = end[i]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two has changed
        end[middle], end[i] = 0, stop
        if stop < size:
            begin[stop] = i
            if (pair := piece[i : end[stop]]) in ranks:
                heappush(waiting, (ranks[pair], i, end[stop]))
        if i and (pair := piece[begin[i] : stop]) in ranks:
            heappush(waiting, (ranks[pair], begin[i], stop))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one table of merge ranks: each token's bytes and its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = RecentResults(lambda piece: array("i", merge(piece, ranks)).tobytes(), CACHED_PIECES)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for pieces in pieces_of(texts):
            yield np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each token begins in its text."""
        return np.cumsum(self.lengths[ids]) - self.lengths[ids]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def encoder(rank_lines: bytes) -> ByteBpe:
    """The encoder for the lines of a rank file: a token in base64, a space and its id."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())})


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def encode_texts(documents: DataFrame, rank_lines: bytes, text_column: str = "text") -> DataFrame:
    """Adds `token_ids` and `token_offsets`, each token's first byte in the text, to every row.

    A null or empty text has no tokens. Special tokens are ordinary text.
    Columns that already have these names are replaced; an empty table stays
    empty. The rank file's lines go to the executors with the task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_lines)
    added = ("token_ids", "token_offsets")
    kept = documents.drop(*added)
    schema = T.StructType(kept.schema.fields + [T.StructField(c, T.ArrayType(T.IntegerType())) for c in added])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in small_batches(batches):
            ids = list(bpe.encode(list(as_bytes(batch.column(text_column)))))
            new = dict(token_ids=_lists(ids), token_offsets=_lists([bpe.offsets(x) for x in ids]))
            yield with_columns(batch, new)

    return kept.mapInArrow(per_batch, schema)


def decode_ids(encoded: DataFrame, rank_lines: bytes, ids_column: str = "token_ids") -> DataFrame:
    """Adds `decoded`, the bytes that the token ids of every row stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_lines)
    kept = encoded.drop("decoded")
    schema = T.StructType(kept.schema.fields + [T.StructField("decoded", T.BinaryType())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in small_batches(batches):
            lists = batch.column(ids_column)
            texts = [bpe.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists]
            yield with_columns(batch, dict(decoded=pa.array(texts, pa.binary())))

    return kept.mapInArrow(per_batch, schema)


def read_rank_lines(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_rank_lines()
    encoded = encode_texts(read_table(spark, data_dir, "documents", "doc_id", "text"), ranks)
    decoded = decode_ids(encoded.select("doc_id", "token_ids"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
