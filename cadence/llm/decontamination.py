"""Benchmark decontamination with spaced-seed hashing.

A seed is a mask over neighbouring words: some positions count, the others are
ignored. Passages that differ from a benchmark item in a word here and there
still agree under one of the masks, which a hash of the counted words shows.
The hashes of the benchmark and those of the texts are joined; along each hit,
text and item are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bitmap
from cadence.llm.common import as_bytes, read_table, small_batches
from cadence.session import materialize

# An overlap has at least this share of equal words, and covers this many words or the whole item.
LEAST_SIMILARITY = 0.8
LEAST_WORDS = 13

# 1: the word at this position counts. Together the masks for a length meet every overlap of that length.
LONG_SEEDS = ("11111", "1111011", "110101011")
SHORT_SEEDS = ("1111", "11011")
FIVE_WORD_SEEDS = ("1111", "11011", "10111", "11101")

CACHED_WORDS = 300_000

# Places at which the bitmap of benchmark hashes is looked up.
PROBES = 4

MATCHES = "array<struct<item_id:bigint,start_word:int,end_word:int,equal_words:int>>"


class _WordHashes(dict):
    """64-bit hashes by word, computed when a word is first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def hashed_words(text: bytes) -> np.ndarray:
    """A hash per word of a text; the case of ASCII letters is ignored."""
    words = text.lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def seeds_for(length: int) -> tuple[str, ...]:
    """The masks for an item of so many words. Under five words, all of them count."""
    if length >= LEAST_WORDS:
        return LONG_SEEDS
    if length > 5:
        return SHORT_SEEDS
    return FIVE_WORD_SEEDS if length == 5 else ("1" * length,) if length else ()


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """One hash of the counted words at every position where the seed fits."""
    size = max(len(words) - len(seed) + 1, 0)
    total = np.full(size, int(seed, 2), np.uint64)
    if size:
        for i in (i for i, counted in enumerate(seed) if counted == "1"):
            total = (total ^ words[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def longest_similar(equal: np.ndarray, least: float = LEAST_SIMILARITY) -> tuple[int, int] | None:
    """The longest run in which at least the share `least` is true, as start and end.

    With a gain of 1 - least for each true value and a loss of least for each
    false one, it is the longest stretch whose sum isn't negative.
    """
    steps = np.where(equal, round(100 * (1 - least)), -round(100 * least))
    total = np.concatenate(([0], np.cumsum(steps)))
    lowest = np.minimum.accumulate(total)  # falls, so the first start for an end can be searched
    starts = np.searchsorted(-lowest, -total, "left")
    sizes = np.arange(len(total)) - starts
    end = int(sizes.argmax())
    return (int(starts[end]), end) if sizes[end] > 0 else None


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def hash_items(benchmark: DataFrame, text_column: str) -> DataFrame:
    """Each distinct benchmark text as a row: its key, word hashes (8 bytes each) and seeds (seed, hash, item_place)."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = [hashed_words(t) for t in as_bytes(batch.column("text"))]
            seeds = [
                [
                    {"seed": seed, "hash": value, "item_place": place}
                    for seed in seeds_for(len(w))
                    for place, value in enumerate(seed_hashes(w, seed).view(np.int64).tolist())
                ]
                for w in words
            ]
            kind = pa.list_(pa.struct([("seed", pa.string()), ("hash", pa.int64()), ("item_place", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array([w.tobytes() for w in words], pa.binary()), pa.array(seeds, kind)],
                ["item", "item_words", "seeds"],
            )

    texts = benchmark.select(_key(F.col(text_column)).alias("item"), F.col(text_column).alias("text"))
    return texts.where("text is not null").dropDuplicates(["item"]).mapInArrow(
        per_batch, "item binary, item_words binary, seeds array<struct<seed:string,hash:bigint,item_place:int>>"
    )


def texts_with_hits(documents: DataFrame, text_column: str, seeds: DataFrame) -> DataFrame:
    """Each distinct text that shares a seed hash with the benchmark: text_key, text_words and hits (hash, text_place).

    A bitmap of the benchmark's hashes keeps all other texts and hashes out of
    the join; the few that it lets through by chance find no partner there.
    """
    spark = documents.sparkSession
    masks = sorted(row.seed for row in seeds.select("seed").distinct().collect())  # 10 at most
    bits = bitmap.address_bits(seeds.count())
    shared = spark.sparkContext.broadcast(bitmap.as_array(seeds, "hash", bits, PROBES))

    def hits(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the joined words at which a seed meets the benchmark, and the hashes there."""
        places, values = [], []
        for seed in masks:
            own = seed_hashes(words, seed)
            at = bitmap.found_in(shared.value, own, PROBES)
            at = at[at + len(seed) <= ends[np.searchsorted(ends, at, "right")]]  # not across two texts
            places.append(at)
            values.append(own[at].view(np.int64))
        return np.concatenate(places), np.concatenate(values)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("hash", pa.int64()), ("text_place", pa.int32())]))
        for batch in small_batches(batches):
            texts = [hashed_words(t) for t in as_bytes(batch.column("text"))]
            ends = np.cumsum([len(w) for w in texts])
            places, values = hits(np.concatenate(texts), ends) if masks and texts else (np.zeros(0, int), np.zeros(0, int))
            found: dict[int, list[dict]] = {}
            for row, place, value in zip(np.searchsorted(ends, places, "right").tolist(), places.tolist(), values.tolist()):
                found.setdefault(row, []).append({"hash": value, "text_place": place - int(ends[row]) + len(texts[row])})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text_key").take(pa.array(list(found), pa.int64())),
                    pa.array([texts[row].tobytes() for row in found], pa.binary()),
                    pa.array(list(found.values()), kind),
                ],
                ["text_key", "text_words", "hits"],
            )

    texts = documents.select(_key(F.col(text_column)).alias("text_key"), F.col(text_column).alias("text"))
    return texts.where("text is not null").mapInArrow(
        per_batch, "text_key binary, text_words binary, hits array<struct<hash:bigint,text_place:int>>"
    ).dropDuplicates(["text_key"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest similar passage of each pair of equally long word rows, where it is long enough."""
    for batch in batches:
        rows, spans = [], []
        columns = [batch.column(c).to_pylist() for c in ("text_part", "item_part", "text_start", "least")]
        for row, (text, item, start, least) in enumerate(zip(*columns)):
            equal = np.frombuffer(text, np.uint64) == np.frombuffer(item, np.uint64)
            span = longest_similar(equal)
            if span and span[1] - span[0] >= least:
                rows.append(row)
                spans.append((start + span[0], start + span[1], int(equal[span[0] : span[1]].sum())))
        kept = batch.select(["text_key", "item"]).take(pa.array(rows, pa.int64()))
        numbers = np.array(spans, np.int32).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *(pa.array(numbers[:, i]) for i in range(3))],
            ["text_key", "item", "start_word", "end_word", "equal_words"],
        )


def overlapping_texts(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The passages that texts share with the benchmark: text_key, item_id, start_word, end_word, equal_words.

    A text's key is its MD5 digest in binary, so repeated texts are compared once. See `find_overlaps`
    for what counts as a passage.
    """
    items = materialize(hash_items(benchmark, item_text_column), "benchmark-items")
    seeds = items.select("item", F.inline("seeds"))
    texts = materialize(texts_with_hits(documents, text_column, seeds), "texts-with-hits")
    # Text and item may agree along a line: the word at place i of the item meets the one at i - line of the text.
    lines = (
        texts.select("text_key", F.inline("hits"))
        .join(seeds.select("item", "hash", "item_place"), "hash")
        .select("text_key", "item", (F.col("item_place") - F.col("text_place")).alias("line"))
        .distinct()
    )
    item_size, text_size = F.length("item_words") / 8, F.length("text_words") / 8
    sized = (
        lines.join(items.select("item", "item_words"), "item")
        .join(texts.select("text_key", "text_words"), "text_key")
        .withColumn("first", F.greatest(F.lit(0), "line"))
        .withColumn("size", (F.least(item_size, F.col("line") + text_size) - F.col("first")).cast("int"))
        .withColumn("least", F.least(F.lit(LEAST_WORDS), item_size).cast("int"))
        .withColumn("text_start", F.col("first") - F.col("line"))
        .where("size >= least")
    )
    compared = sized.select(
        "text_key",
        "item",
        F.expr("substring(text_words, 8 * text_start + 1, 8 * size)").alias("text_part"),
        F.expr("substring(item_words, 8 * first + 1, 8 * size)").alias("item_part"),
        "text_start",
        "least",
    ).mapInArrow(_compare, "text_key binary, item binary, start_word int, end_word int, equal_words int")
    ids = benchmark.select(
        _key(F.col(item_text_column)).alias("item"), F.coalesce(F.col(item_column), F.lit(-1)).cast("long").alias("item_id")
    ).distinct()
    found = compared.join(ids, "item").select("text_key", "item_id", "start_word", "end_word", "equal_words")
    return materialize(found, "benchmark-overlaps")


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Adds `overlaps` to every row: its passages (item_id, start_word, end_word, equal_words) from the benchmark.

    A passage has at least 13 words, or all words of a shorter item, of which
    at least four in five are equal; so an item of fewer than five words must
    stand in the text unchanged. Both sides are read whole. Null or empty texts
    and items overlap with nothing; items without an id are number -1. A column
    of the name `overlaps` is replaced.
    """
    found = overlapping_texts(documents, benchmark, text_column, item_column, item_text_column)
    match = F.struct("item_id", "start_word", "end_word", "equal_words")
    by_text = materialize(
        found.groupBy(F.col("text_key").alias("_text_key")).agg(F.sort_array(F.collect_list(match)).alias("_found")), "overlaps-by-text"
    )
    return (
        documents.drop("overlaps")
        .join(by_text, _key(F.col(text_column)) == F.col("_text_key"), "left")
        .withColumn("overlaps", F.coalesce("_found", F.array()).cast(MATCHES))
        .drop("_text_key", "_found")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the passage's place in words."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = overlapping_texts(documents, read_table(spark, data_dir, "benchmark"))
    return documents.select("doc_id", _key(F.col("text")).alias("text_key")).join(found, "text_key").drop("text_key")
