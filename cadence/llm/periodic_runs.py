"""Periodic runs in texts: words that repeat in a cycle, as stuck generators and broken crawls leave them.

A text is read word by word. Every completed block of 4, 8, 16, ... words
gets a catcher, which fires when the latest words equal its block. Two equal
blocks at some distance may belong to a square, the same words twice in a row.
From then on every word read is compared with the one that far before it, and
squares that follow one another merge into a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import as_bytes, small_batches, with_columns

MIN_LENGTH = 24
MIN_PERIODS = 3

# Words in the smallest blocks.
SMALLEST = 4

RUN_TYPE = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


class Run(NamedTuple):
    """The words from `start` on repeat every `period` words, `length` words in all."""

    start: int
    length: int
    period: int


class Level:
    """The blocks of one size, and where equal ones ended last."""

    def __init__(self, size: int):
        self.size = size
        self.numbers: dict[tuple, int] = {}  # a block's words, or the numbers of its halves: its own number
        self.ends: list[list[int]] = []
        self.latest: list[tuple[int, int]] = [(-1, -1)] * size  # the last places that ended a known block, with its number


class SquareCatcher:
    """Finds the runs of a sequence of words while it is read.

    The period of a run is its smallest one, and neither neighbouring word
    goes on with it. Runs shorter than `min_length` words or `min_periods`
    periods are left out.
    """

    def __init__(self, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS):
        if min_length < 4 * SMALLEST or min_periods < 2:
            raise ValueError(f"a run needs {4 * SMALLEST} words and two periods at least")
        self.min_length, self.min_periods = min_length, min_periods
        self.words: list[bytes] = []
        self.levels = [Level(SMALLEST)]
        self.followed: dict[int, int] = {}  # distances at which the latest words repeat, and since which word
        self.runs: list[Run] = []

    def read(self, words: list[bytes]) -> None:
        """Appends words."""
        place = max(len(self.words), SMALLEST - 1)
        self.words += words
        recent = self.words[place - SMALLEST + 1 :]
        known = self.levels[0].numbers
        for place, block in enumerate(zip(*(recent[i:] for i in range(SMALLEST))), place):
            if self.followed:
                self._compare(place)
            if block in known or place % SMALLEST == SMALLEST - 1:
                self._end_block(place, block)

    def finish(self) -> list[Run]:
        """All runs, by start and period."""
        for distance in list(self.followed):
            self._close(distance, len(self.words))
        return sorted(self.runs, key=lambda run: (run.start, run.period))

    def _compare(self, place: int) -> None:
        word = self.words[place]
        for distance in [d for d in self.followed if self.words[place - d] != word]:
            self._close(distance, place)

    def _close(self, distance: int, end: int) -> None:
        start = self.followed.pop(distance)
        if end - start >= max(self.min_length, self.min_periods * distance):
            self.runs.append(Run(start, end - start, distance))

    def _end_block(self, place: int, block: tuple) -> None:
        """Fires the catchers of blocks that the words up to `place` equal, and sets new ones, from small to large."""
        for i in range(len(self.levels) + 1):
            if i == len(self.levels):
                self.levels.append(Level(2 * self.levels[-1].size))
            level = self.levels[i]
            size, completed = level.size, (place + 1) % level.size == 0
            number = level.numbers.get(block)
            if number is None:
                if not completed:
                    return
                number = level.numbers[block] = len(level.ends)
                level.ends.append([])
            ends = level.ends[number]
            for end in reversed(ends):
                # At a greater distance, a larger block lies within the first of the two copies.
                if place - end > 4 * size - 2:
                    break
                if place - end not in self.followed:
                    self._follow(place - end, place - size + 1)
            if completed:
                ends.append(place)
                del ends[:-4]  # the others are too far away by now
            before, left = level.latest[place % size]
            level.latest[place % size] = place, number
            if before != place - size:
                return
            block = left, number

    def _follow(self, distance: int, since: int) -> None:
        """The words from `since` on equal those at this distance: looks how far back that goes."""
        for shorter, start in self.followed.items():
            if distance % shorter == 0 and start <= since - distance:
                return  # it holds just as long as the shorter one
        while since > distance and self.words[since - 1] == self.words[since - 1 - distance]:
            since -= 1
        self.followed[distance] = since - distance


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[Run]:
    """All runs of a list of words, by start and period."""
    catcher = SquareCatcher(min_length, min_periods)
    catcher.read(words)
    return catcher.finish()


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return list(compress(words, kept))


def add_runs(
    documents: DataFrame,
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    min_periods: int = MIN_PERIODS,
) -> DataFrame:
    """Adds `runs` (start, length and period in words) and `collapsed`, the text with each run cut to one period.

    Words are separated by spaces, tabs and line characters; in `collapsed`,
    by one space. A null or empty text has no runs and collapses to an empty
    one. Every row is judged alone, so repeated rows give repeated results,
    and an empty table stays empty. Columns that already have these names are
    replaced.
    """
    kept = documents.drop("runs", "collapsed")
    added = [T.StructField("runs", T.ArrayType(RUN_TYPE, False)), T.StructField("collapsed", T.StringType())]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
        for batch in small_batches(batches):
            found, texts = [], []
            for text in as_bytes(batch.column(text_column)):
                words = text.split()
                runs = find_runs(words, min_length, min_periods)
                found.append([run._asdict() for run in runs])
                texts.append(b" ".join(collapse(words, runs) if runs else words))
            new = dict(runs=pa.array(found, kind), collapsed=pa.array(texts, pa.binary()).cast(pa.string()))
            yield with_columns(batch, new)

    return kept.mapInArrow(per_batch, T.StructType(kept.schema.fields + added))


def summarize_runs(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shorter period. Without a run its columns are null.
    """
    found = add_runs(documents.select("doc_id", "text"))
    most = F.reduce(
        "runs",
        F.lit(None).cast(RUN_TYPE),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
