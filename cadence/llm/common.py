"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of the data folder."""
    frame = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return frame.select(*columns) if columns else frame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes `df` to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def remainder_of_crc32(key: str, divisor: int) -> Column:
    """crc32 of the key's decimal text modulo `divisor`: a stable way to split rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def as_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; a null reads as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower-case ASCII letters, split at space, tab and line characters."""
    return text.lower().split()


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with more columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*batch.schema.names, *new])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that what is made of one batch takes little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class RecentResults(dict):
    """Results of a function by argument, of which those not asked for lately are dropped.

    When half of `size` is reached, the entries become the older half, which
    goes when the next one is full. An entry asked for again moves on.
    """

    def __init__(self, function: Callable[[bytes], bytes], size: int):
        super().__init__()
        self.function, self.half = function, size // 2
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, argument: bytes) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        result = self.older.get(argument)
        if result is None:
            result = self.function(argument)
        self[argument] = result
        return result
