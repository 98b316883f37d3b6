"""SimHash near-duplicate detection with ball hashing.

Every text gets a 64-bit fingerprint in which similar texts differ in few
bits. Texts whose fingerprints differ in at most `max_distance` bits are
linked, and linked texts form one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cadence.llm.common import as_bytes, cut_lineage, read_table, words_of
from cadence.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Bits are left out in this many blocks when candidates are sought.
BLOCKS = 3

# Shingles whose bits are counted at once, to bound memory for very long texts.
COUNTED_AT_ONCE = 1 << 16

ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is set if most of its shingle hashes have it set."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(first), COUNTED_AT_ONCE):
        spans = zip(first[i : i + COUNTED_AT_ONCE].tolist(), last[i : i + COUNTED_AT_ONCE].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<u8")[0])


def with_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row (id, fingerprint as a signed 64-bit integer) per row of `documents`."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["id", "fingerprint"])

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])
    return source.mapInArrow(per_batch, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(radius: int, positions: list[int]) -> list[int]:
    """Bit patterns with exactly `radius` of the positions set."""
    return [_signed(sum(1 << p for p in c)) for c in combinations(positions, radius)]


def _ball(radius: int, positions: list[int]) -> list[int]:
    return [x for r in range(radius + 1) for x in _flips(r, positions)]


def _variants(base: Column | str, patterns: list[int]) -> Column:
    column = F.col(base) if isinstance(base, str) else base
    return column.bitwiseXOR(F.explode(F.array(*map(F.lit, patterns))))


def _left_out_points(prints: DataFrame, radius: int) -> DataFrame:
    """Every variant within `radius` of every fingerprint, leaving out one block of bits at a time.

    The block's bits, which are free in the variant, carry the block's number.
    """
    parts = []
    for k in range(BLOCKS):
        block = [p for p in range(64) if p * BLOCKS // 64 == k]
        kept = ALL_BITS ^ sum(1 << p for p in block)
        number = _signed((k + 1) << block[0])
        base = F.col("fp").bitwiseAND(F.lit(_signed(kept))).bitwiseXOR(F.lit(number))
        outside = [p for p in range(64) if p not in block]
        points = prints.select("fp", base.alias("base"), F.explode(F.array(*map(F.lit, _ball(radius, outside)))).alias("flip"))
        parts.append(points.select("fp", F.col("base").bitwiseXOR(F.col("flip")).alias("point")))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (fp, other) that join all distinct fingerprints within `max_distance` bits.

    Two fingerprints within an even distance 2r share a variant within r bits
    of both. At an odd distance 2r + 1 they still share one once a block of
    bits that holds a differing bit is left out; a variant that only two
    fingerprints have gives a pair to verify. Where more meet, pairs would grow
    with the square of the group: there fingerprints with an odd number of set
    bits emit variants within r + 1 bits, the others within r. Fingerprints at
    an odd distance differ in parity, so they meet, and linking all to the
    smallest one with the smaller ball keeps every connection. Not every pair
    within the distance is listed, but every such pair is connected.
    """
    radius, odd = divmod(max_distance, 2)
    every_bit = list(range(64))
    at_point = Window.partitionBy("point")
    verified = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance

    if odd:
        met = cut_lineage(
            _left_out_points(prints, radius)
            .select(
                "fp",
                F.min("fp").over(at_point).alias("other"),
                F.count("*").over(at_point).alias("n"),
            )
            .where("n > 1")
            .groupBy("fp", "other")
            .agg(F.max("n").alias("n"))
        )
        pairs = met.where(F.col("fp") != F.col("other")).select("fp", "other").where(verified)
        crowded = met.where("n > 2").select("fp").distinct()
        set_bits_odd = F.bit_count("fp") % 2 == 1
        wide = crowded.where(set_bits_odd).select(
            "fp", F.explode(F.array(*map(F.lit, _flips(radius + 1, every_bit)))).alias("flip"), F.lit(False).alias("near")
        )
    else:
        pairs, crowded, wide = None, prints, None
        set_bits_odd = F.lit(False)

    near = crowded.select(
        "fp", F.explode(F.array(*map(F.lit, _ball(radius, every_bit)))).alias("flip"), F.lit(True).alias("near")
    )
    points = (near.union(wide) if odd else near).withColumn(
        "point", F.col("fp").bitwiseXOR(F.col("flip"))
    )
    lowest_even = F.min(F.when(~set_bits_odd, F.col("fp"))).over(at_point)
    lowest_near = F.min(F.when(F.col("near"), F.col("fp"))).over(at_point)
    linked = (
        points.select(
            "fp",
            F.coalesce(lowest_even, F.when(F.col("near"), lowest_near)).alias("other"),
        )
        .where(F.col("fp") != F.col("other"))
        .distinct()
        .where(verified)
    )
    return linked.union(pairs) if odd else linked


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Groups near-duplicate texts: one row (id, fingerprint, component_id) per input row.

    `component_id` is the smallest id that can be reached through fingerprints
    at most `max_distance` bits apart. A null or empty text, or one of white
    space, has fingerprint 0 and is linked like any other. Repeated ids give
    repeated rows; a null id is grouped too but is never a component's id
    unless all of its texts have none. An empty table gives an empty result.
    """
    prints = cut_lineage(with_fingerprints(documents, id_column, text_column, shingle_words))
    by_print = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("lowest"))
    roots = connected_components(close_links(by_print.select("fp"), max_distance), "fp", "other")
    rooted = by_print.join(roots.withColumnRenamed("id", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    classes = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    members = rooted.select("fp", "root").join(classes, "root").select(
        F.col("fp").alias("fingerprint"), "component_id"
    )
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
