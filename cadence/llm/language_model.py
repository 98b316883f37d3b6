"""Katz backoff language model over words.

A word's probability after another one comes from the counts of word pairs,
discounted by Good and Turing's estimate; what the discounts leave over goes
to the words' own probabilities, with a weight per history that makes all
probabilities sum to one. Every text ends with an end token.

All pairs of neighbours are counted. Words are known by 64-bit hashes, and
pairs travel in packed arrays dealt into buckets: all pairs of a rare first
word share one, so its count and weight are found there. Only words and pairs
with a fixed share of all tokens are sent to every task; shares add up to one,
so their number is bounded whatever the corpus's size, and no bucket gets a
large part of the tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import as_bytes, cut_lineage, read_table, remainder_of_crc32, small_batches, words_of

# Words and pairs with this share of all tokens are sent to the tasks: one million each at most.
SENT_SHARE = 1e-6

# Learned tokens for each bucket of pairs, so that a bucket fits in a task.
BUCKET_TOKENS = 1 << 22

# Texts are worked on together up to about this many tokens.
CHUNK_TOKENS = 1 << 20

# Counts up to this one are discounted.
DISCOUNTED_COUNTS = 5

# The end token holds a space, so no word equals it.
END = b" end"
END_KEY = np.uint64(xxhash.xxh64_intdigest(END))

# A pair's key is its first word's key times this odd number, plus its second word's.
MIX = np.uint64(0x9E3779B97F4A7C15)

PACKED = "bucket int, size long, data binary"


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's factors for counts from 0 to DISCOUNTED_COUNTS.

    Good and Turing's estimate takes the counts of counts from a line through
    their logarithms, so that uneven ones, as copied texts make them, still
    give factors between 0 and 1. Where fewer than two are there to draw a
    line through, Zipf's law gives its slope.
    """
    k = DISCOUNTED_COUNTS
    seen = [(r, counts_of_counts[r]) for r in range(1, k + 2) if counts_of_counts.get(r)]
    slope = np.polyfit(*np.log(np.array(seen, float)).T, 1)[0] if len(seen) > 1 else -2.0
    # Close to -1 the factors' limit is taken from beside it, where they don't divide by 0.
    power = slope + 1 if abs(slope + 1) > 1e-6 else -1e-6
    last = (k + 1) ** power
    return [1.0, *(float((((r + 1) / r) ** power - last) / (1 - last)) for r in range(1, k + 1))]


def _discounted(n: np.ndarray, factors: list[float]) -> np.ndarray:
    table = np.array([*factors, 1.0])
    return n * table[np.minimum(n, len(factors)).astype(np.int64)]


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where the sorted keys with each value of their leading bits begin: about as many places as keys."""
    bits = max(1, len(keys).bit_length() - 1)
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def _find(keys: np.ndarray, wanted: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Place of each wanted key among sorted ones, -1 where it is missing.

    Keys are hashes and lie evenly, so the leading bits lead close to the
    place, which is several times faster than halving. `starts` can be handed
    over where the same keys are searched again and again.
    """
    if not len(keys):
        return np.full(len(wanted), -1)
    last = len(keys) - 1
    if starts is None and len(wanted) < len(keys):
        at = np.minimum(np.searchsorted(keys, wanted), last)
    else:
        starts = _starts(keys) if starts is None else starts
        at = np.minimum(starts[wanted >> np.uint64(65 - len(starts).bit_length())], last).astype(np.int64)
        before = np.flatnonzero(keys[at] < wanted)
        while len(before):
            before = before[at[before] < last]
            at[before] += 1
            before = before[keys[at[before]] < wanted[before]]
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Frequent:
    """The part of a model that every task gets: frequent words and pairs, by sorted keys."""

    tokens: int
    types: int
    unknown: float
    total: int
    word_factors: list[float]
    words: np.ndarray
    counts: np.ndarray
    pair_factors: list[float] | None = None
    rooms: np.ndarray | None = None
    backoffs: np.ndarray | None = None
    pairs: np.ndarray | None = None
    gains: np.ndarray | None = None

    def log(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their counts; 0 stands for an unknown word."""
        known = np.log10(_discounted(np.maximum(counts, 1), self.word_factors) / self.total)
        return np.where(counts > 0, known, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(counts + 1.0) - np.log10(self.tokens + self.types + 1.0)


@dataclass
class KatzModel:
    """What every task gets, and the table of all pairs in `buckets` buckets."""

    frequent: Frequent | None
    buckets: int = 0
    pairs: DataFrame | None = None


def _chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray]]:
    """Batches of texts, and the keys of their tokens one after another, with an end token before the first."""
    held, keys, size = [], [np.array([END_KEY])], 0
    for batch in small_batches(batches):
        tokens: list[bytes] = []
        for value in as_bytes(batch.column(text)):
            tokens += words_of(value)
            tokens.append(END)
        held.append(batch)
        keys.append(np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)))
        size += len(tokens)
        if size >= CHUNK_TOKENS:
            yield held, np.concatenate(keys)
            held, keys, size = [], [np.array([END_KEY])], 0
    if size:
        yield held, np.concatenate(keys)


def _deal(homes: np.ndarray, columns: np.ndarray, buckets: int, words: np.ndarray) -> pa.RecordBatch:
    """Packs the columns' entries by bucket, which their home keys decide."""
    bucket = (homes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    columns = columns[:, order]
    found, starts = np.unique(bucket[order], return_index=True)
    packed = [_pack(columns[:, a:b], words) for a, b in zip(starts, [*starts[1:], len(order)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), pa.array([x[0] for x in packed], pa.int64()), pa.array([x[1] for x in packed], pa.binary())],
        ["bucket", "size", "data"],
    )


def _pack(columns: np.ndarray, words: np.ndarray) -> tuple[int, bytes]:
    """Size and compressed bytes of entries that begin with a pair and its first word.

    Most words are among the sent ones. Their places there take far fewer
    bytes than keys, which don't compress.
    """
    pairs, first = columns[:2]
    keys = np.append(pairs - first * MIX, first)
    places = _find(words, keys)
    bytewise = (places + 1).astype("<u4").view(np.uint8).reshape(-1, 4).T
    data = b"".join((np.int64(len(first)).tobytes(), bytewise.tobytes(), columns[2:].tobytes(), keys[places < 0].tobytes()))
    return len(data), pa.compress(data, codec="zstd", asbytes=True)


def _unpack(table: pa.Table | pa.RecordBatch, rows: int, words: np.ndarray) -> Iterator[np.ndarray]:
    """The packed entries, in `rows` rows each."""
    for size, data in zip(table.column("size"), table.column("data")):
        if data.is_valid:
            whole = memoryview(pa.decompress(data.as_buffer(), decompressed_size=size.as_py(), codec="zstd"))
            n = int(np.frombuffer(whole[:8], np.int64)[0])
            places_end, numbers_end = 8 + 8 * n, 8 + 8 * n + 8 * n * (rows - 2)
            bytewise = np.frombuffer(whole[8:places_end], np.uint8).reshape(4, -1)
            places = np.ascontiguousarray(bytewise.T).view("<u4").reshape(-1)
            keys = np.append(np.uint64(0), words)[places]
            keys[places == 0] = np.frombuffer(whole[numbers_end:], np.uint64)
            numbers = np.frombuffer(whole[places_end:numbers_end], np.uint64).reshape(rows - 2, n)
            yield np.concatenate((np.stack((keys[n:] * MIX + keys[:n], keys[n:])), numbers))


def _merge(entries: np.ndarray) -> np.ndarray:
    """Adds up the counts of equal pairs; entries hold pair, first word, count, and the second word's count.

    The result is in order of the first word, which packs best.
    """
    order = np.argsort(entries[0])
    pairs = entries[0, order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    merged = entries[:, order[starts]]
    merged[2] = np.add.reduceat(entries[2, order], starts)
    return merged[:, np.argsort(merged[1], kind="stable")]


def _count_words(texts: DataFrame) -> DataFrame:
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys in _chunks(batches, "text"):
            words, n = np.unique(keys[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(per_batch, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_pairs(texts: DataFrame, words: np.ndarray, buckets: int) -> DataFrame:
    """All pairs with their counts, packed by bucket; a frequent second word has count 0 there."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def home(entries: np.ndarray) -> np.ndarray:
        return np.where(_find(shared.value, entries[1]) < 0, entries[1], entries[0])

    def counted(rare: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, keys in _chunks(batches, "text"):
                # A text's first word follows no word, which has key 0; that counts for the word only.
                first, second = np.where(keys[:-1] == END_KEY, np.uint64(0), keys[:-1]), keys[1:]
                kept = (_find(shared.value, second) < 0) if rare else (_find(shared.value, second) >= 0) & (first != 0)
                first, second = first[kept], second[kept]
                if len(first):
                    one = np.ones(len(first), np.uint64)
                    entries = _merge(np.stack([first * MIX + second, first, one, one - one]))
                    yield _deal(entries[0] - entries[1] * MIX if rare else home(entries), entries, buckets, shared.value)

        return per_batch

    def with_second_counts(table: pa.Table) -> pa.Table:
        entries = np.concatenate([*_unpack(table, 4, shared.value)], axis=1)
        _, word = np.unique(entries[0] - entries[1] * MIX, return_inverse=True)
        entries[3] = np.bincount(word, entries[2])[word].astype(np.uint64)
        entries = entries[:, entries[1] != 0]
        return pa.Table.from_batches([_deal(home(entries), entries, buckets, shared.value)])

    def merged(table: pa.Table) -> pa.Table:
        entries = _merge(np.concatenate([*_unpack(table, 4, shared.value)], axis=1))
        size, data = _pack(entries, shared.value)
        n, times = np.unique(entries[2], return_counts=True)
        columns = {
            "bucket": table.column("bucket")[:1],
            "size": pa.array([size], pa.int64()),
            "data": pa.array([data], pa.binary()),
            "times": pa.array([[*zip(n[:DISCOUNTED_COUNTS + 1].tolist(), times.tolist())]], pa.map_(pa.int64(), pa.int64())),
        }
        return pa.table(columns)

    rare = texts.mapInArrow(counted(True), PACKED).groupBy("bucket").applyInArrow(with_second_counts, PACKED)
    every = texts.mapInArrow(counted(False), PACKED).union(rare)
    return every.groupBy("bucket").applyInArrow(merged, f"{PACKED}, times map<long, long>")


def _weights(totals: np.ndarray, n: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What histories' pair counts are divided by, and the log10 weight of all words not seen after them."""
    # A history whose pairs take all its occurrences gets one more, for all other words.
    rooms = totals + (totals - n < 1e-6)
    return rooms, np.log10((1 - n / rooms) / np.maximum(1 - covered, 1e-12))


def _second_logs(entries: np.ndarray, part: Frequent) -> np.ndarray:
    counts = entries[3].astype(np.int64)
    sent = np.flatnonzero(counts == 0)
    counts[sent] = part.counts[_find(part.words, entries[0, sent] - entries[1, sent] * MIX)]
    return part.log(counts)


def _histories(pairs: DataFrame, part: Frequent) -> pa.Table:
    """Sums of each frequent word's pairs, with pair 0, and all frequent pairs."""
    shared = pairs.sparkSession.sparkContext.broadcast(part)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        for batch in batches:
            for entries in _unpack(batch, 4, part.words):
                entries = entries[:, _find(part.words, entries[1]) >= 0]
                first = _find(part.words, entries[1])
                n, logs = _discounted(entries[2], part.pair_factors), _second_logs(entries, part)
                words, at = np.unique(first, return_inverse=True)
                often = entries[2] >= SENT_SHARE * part.tokens
                columns = [
                    np.append(words, first[often]),
                    np.append(np.zeros(len(words), np.uint64), entries[0, often]).view(np.int64),
                    np.append(np.bincount(at, n, len(words)), n[often]),
                    np.append(np.bincount(at, 10**logs, len(words)), logs[often]),
                ]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["first", "pair", "n", "second"])

    found = pairs.select("size", "data").mapInArrow(per_batch, "first long, pair long, n double, second double")
    return found.groupBy("first", "pair").agg(F.sum("n").alias("n"), F.sum("second").alias("second")).toArrow()


def fit(documents: DataFrame, text_column: str = "text") -> KatzModel:
    """Learns a model from all texts; a null text is an empty one, which has an end token only."""
    texts = documents.select(F.col(text_column).alias("text"))
    table = cut_lineage(_count_words(texts))
    times = dict(map(tuple, table.groupBy("n").count().collect()))
    if not times:
        return KatzModel(None)
    tokens, types = sum(n * t for n, t in times.items()), sum(times.values())
    factors = discounts(times)
    known = float(_discounted(np.array([*times]), factors) @ np.array([*times.values()]))
    # Without rare words nothing is left for unknown ones; they count as one occurrence then.
    total = tokens if known < tokens - 1e-6 else tokens + 1

    sent = table.where((F.col("n") >= SENT_SHARE * tokens) | (F.col("word") == int(END_KEY.view(np.int64)))).toArrow()
    words = sent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    part = Frequent(tokens, types, float(np.log10(1 - known / total)), total, factors, words[order], sent.column("n").to_numpy()[order])

    buckets = tokens // BUCKET_TOKENS + 1
    pairs = cut_lineage(_count_pairs(texts, part.words, buckets))
    seen = pairs.select(F.explode("times").alias("n", "times")).groupBy("n").agg(F.sum("times"))
    part.pair_factors = discounts(dict(map(tuple, seen.collect())))
    found = _histories(pairs, part)
    first, pair, n, second = (found.column(c).to_numpy() for c in ("first", "pair", "n", "second"))
    sums, often = pair == 0, pair != 0
    part.rooms, part.backoffs = part.counts.astype(float), np.zeros(len(words))
    at = first[sums]
    part.rooms[at], part.backoffs[at] = _weights(part.rooms[at], n[sums], second[sums])
    gains = np.log10(n[often] / part.rooms[first[often]]) - part.backoffs[first[often]] - second[often]
    keys = pair[often].view(np.uint64)
    part.pairs, part.gains = np.sort(keys), gains[np.argsort(keys)]
    return KatzModel(part, buckets, pairs.drop("times"))


def _bucket_scores(asked: pa.Table, learned: pa.Table, part: Frequent) -> Iterator[list[np.ndarray]]:
    """Row, known words, base score and score that a bucket's pairs add to the texts which ask for them."""
    entries = np.concatenate([np.zeros((4, 0), np.uint64), *_unpack(learned, 4, part.words)], axis=1)
    entries = entries[:, np.argsort(entries[0])]
    n, logs = _discounted(entries[2], part.pair_factors), _second_logs(entries, part)
    sent = _find(part.words, entries[1])
    rare = sent < 0
    words, at = np.unique(entries[1, rare], return_inverse=True)
    # Each word but the end token has a word after it, so its pairs' counts add up to its own.
    counts = np.bincount(at, entries[2, rare], len(words))
    rooms, backoffs = _weights(counts, np.bincount(at, n[rare], len(words)), np.bincount(at, 10 ** logs[rare], len(words)))
    room, backoff = part.rooms[sent], part.backoffs[sent]
    room[rare], backoff[rare] = rooms[at], backoffs[at]
    # The last places stand for pairs and words that weren't learned.
    gains = np.append(np.log10(n / room) - backoff - logs, 0)
    counts = np.append(counts, 0)
    own = part.log(counts) + np.append(backoffs, 0)
    bases = part.base(counts)
    pair_starts, sent_starts, word_starts = _starts(entries[0]), _starts(part.words), _starts(words)
    for pair, first, row in _unpack(asked, 3, part.words):
        score = gains[_find(entries[0], pair, pair_starts)]
        some = np.flatnonzero(_find(part.words, first, sent_starts) < 0)
        word = _find(words, first[some], word_starts)
        score[some] += own[word]
        known, base = np.zeros(len(pair)), np.zeros(len(pair))
        known[some], base[some] = word >= 0, bases[word]
        rows, at = np.unique(row, return_inverse=True)
        yield [rows.view(np.int64), np.bincount(at, known).astype(np.int64), np.bincount(at, base), np.bincount(at, score)]


def score_texts(documents: DataFrame, model: KatzModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: its id, n_tokens, n_known, and log10 probabilities.

    `base_score` is that of single words with one occurrence added, `score`
    the model's. Ids may repeat or be null. A model of no texts knows no words
    and gives 0 for both.
    """
    source = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    if not model.frequent:
        tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")) + 1
        return source.select("id", tokens.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))

    shared = documents.sparkSession.sparkContext.broadcast(model.frequent)
    buckets = model.buckets
    kind = source.schema["id"].dataType.simpleString()
    sums = f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double"
    names = ["row", "id", "n_tokens", "n_known", "base_score", "score"]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        # The last places stand for words that aren't sent; their buckets add what is missing.
        logs, bases = np.append(part.log(part.counts), 0), np.append(part.base(part.counts), 0)
        backoffs, gains = np.append(part.backoffs, 0), np.append(part.gains, 0)
        for held, keys in _chunks(batches, "text"):
            texts = pa.Table.from_batches(held).select(["row", "id"]).combine_chunks()
            places = _find(part.words, keys)
            ends = np.flatnonzero(keys[1:] == END_KEY)
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            first, second, inner = places[:-1], places[1:], keys[:-1] != END_KEY
            pair = keys[:-1] * MIX + keys[1:]
            often = np.where(inner, _find(part.pairs, pair), -1)
            score = logs[second] + np.where(inner, backoffs[first], 0) + gains[often]
            total = lambda values: np.bincount(text, values, len(ends))
            own = [np.bincount(text), total(second >= 0).astype(np.int64), total(bases[second]), total(score)]
            rows = texts.column("row").to_numpy()
            out = pa.table([*texts.columns, *map(pa.array, own)], names=names)
            home = pa.array((rows % buckets).astype(np.int32))
            for name, column in (("bucket", home), ("size", pa.nulls(len(rows), pa.int64())), ("data", pa.nulls(len(rows), pa.binary()))):
                out = out.append_column(name, column)
            yield from out.to_batches()

            asked = np.flatnonzero(inner & (often < 0))
            if len(asked):
                word = keys[:-1][asked]
                entries = np.stack([pair[asked], word, rows[text[asked]].view(np.uint64)])
                dealt = _deal(np.where(first[asked] < 0, word, pair[asked]), entries, buckets, part.words)
                empty = [pa.nulls(dealt.num_rows, t) for t in out.schema.types[: len(names)]]
                yield pa.RecordBatch.from_arrays([*empty, *dealt.columns], [*names, *dealt.schema.names])

    # Buckets answer with packed sums for each home of texts, not with a row for each text that asks.
    homes = "home int, " + PACKED.split(", ", 1)[1]

    def per_bucket(asked: pa.Table, learned: pa.Table) -> pa.Table:
        own = asked.filter(asked.column("row").is_valid()).rename_columns([*names, "home", "size", "data"])
        found = [*_bucket_scores(asked, learned, shared.value)]
        if not found:
            return own
        answers = np.stack([np.concatenate([x.view(np.int64) for x in column]) for column in zip(*found)])
        home = answers[0] % buckets
        order = np.lexsort((answers[0], home))
        home, answers = home[order], answers[:, order]
        starts = np.flatnonzero(np.diff(home, prepend=-1))
        parts = [answers[:, a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(home)])]
        sent = {"home": home[starts], "size": [*map(len, parts)], "data": [pa.compress(x, codec="zstd", asbytes=True) for x in parts]}
        empty = {name: pa.nulls(len(parts), own.schema.field(name).type) for name in names}
        return pa.concat_tables([own, pa.table(empty | {k: pa.array(v, own.schema.field(k).type) for k, v in sent.items()})])

    def per_home(table: pa.Table) -> pa.Table:
        own = table.filter(table.column("row").is_valid()).select(names).sort_by("row")
        rows = own.column("row").to_numpy()
        sums = [own.column(name).to_numpy().copy() for name in names[3:]]
        for size, data in zip(table.column("size"), table.column("data")):
            if data.is_valid:
                whole = pa.decompress(data.as_buffer(), decompressed_size=size.as_py(), codec="zstd")
                row, *answers = np.frombuffer(whole, np.int64).reshape(4, -1)
                at = np.searchsorted(rows, row)
                for total, answer in zip(sums, answers):
                    total[at] += answer.view(total.dtype)  # a text occurs once in each answer of a bucket
        return pa.table([own.column("id"), own.column("n_tokens"), *map(pa.array, sums)], names[1:])

    asked = source.mapInArrow(per_batch, f"{sums}, {PACKED}")
    answered = asked.groupBy("bucket").cogroup(model.pairs.groupBy("bucket")).applyInArrow(per_bucket, f"{sums}, {homes}")
    return answered.groupBy("home").applyInArrow(per_home, sums.split(", ", 1)[1])


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of those outside the held-out seventh."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = lambda key: F.coalesce(remainder_of_crc32(key, 7) == 2, F.lit(False))
    model = fit(documents.where(~held_out("doc_id")))
    scored = score_texts(documents, model)
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.frequent.tokens if model.frequent else 0).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
