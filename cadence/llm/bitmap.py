"""Bitmaps of hashes: tell in place which rows can match a large table, so that the others need not move.

A hash that was put in is always found; some others are too, so a match must be
verified. A bitmap grows with the number of hashes up to 2^29 bits (64 MB),
beyond which more rows are found that don't match.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 64
MOST_ADDRESS_BITS = 29

# A row of a bitmap's table holds 2^15 bits, as Spark's bitmap functions make them.
ROW_ADDRESS_BITS = 15


def address_bits(hashes: int) -> int:
    """How many bits of an address a bitmap for so many hashes needs."""
    wanted = (max(hashes, 1) * BITS_PER_HASH - 1).bit_length()
    return min(max(wanted, ROW_ADDRESS_BITS), MOST_ADDRESS_BITS)


def address(value: Column, bits: int, probe: int = 0) -> Column:
    """The place of a 64-bit hash in a bitmap; each probe gives another one."""
    low, high = value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)
    return (low + high * probe).bitwiseAND(F.lit((1 << bits) - 1))


def row_of(place: Column) -> Column:
    """The row of a bitmap's table that holds a place."""
    return F.shiftright(place, ROW_ADDRESS_BITS)


def bit_in_row(place: Column) -> Column:
    """The number of a place within its row."""
    return place.bitwiseAND(F.lit((1 << ROW_ADDRESS_BITS) - 1))


def is_set(row: Column, place: Column) -> Column:
    """Whether the bit of a place is set in its row; false where there is no such row."""
    byte = F.substring(row, (F.shiftright(bit_in_row(place), 3) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))


def as_array(hashes: DataFrame, column: str, bits: int, probes: int) -> np.ndarray:
    """The bitmap of a column of hashes, built by Spark and returned as bytes (64 MB at most)."""
    places = hashes.select(F.explode(F.array(*(address(F.col(column), bits, i) for i in range(probes)))).alias("place"))
    rows = places.groupBy(row_of(F.col("place")).alias("row")).agg(F.bitmap_construct_agg(bit_in_row(F.col("place"))).alias("bits"))
    result = np.zeros((1 << (bits - ROW_ADDRESS_BITS), 1 << (ROW_ADDRESS_BITS - 3)), np.uint8)
    for row, found in rows.collect():
        result[row] = np.frombuffer(found, np.uint8)
    return result.reshape(-1)


def found_in(bitmap: np.ndarray, hashes: np.ndarray, probes: int) -> np.ndarray:
    """Indexes of the hashes (unsigned, 64 bits) that all probes find in the bitmap."""
    last = np.uint64(8 * len(bitmap) - 1)
    at = np.arange(len(hashes))
    for probe in range(probes):
        value = hashes[at]
        place = ((value & np.uint64(0xFFFFFFFF)) + (value >> np.uint64(32)) * np.uint64(probe)) & last
        at = at[(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at
