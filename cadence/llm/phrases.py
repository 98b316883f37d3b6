"""Collocations: phrases of two or three words that occur together more often than their parts would suggest.

Each language's texts form a weighted de Bruijn graph. Its nodes are pairs of
neighbouring words, its edges three words in a row, each with the number of
its occurrences. Only edges are counted. A pair occurs as often as edges leave
its node, plus the times that a piece of text ends there; a word as often as
pairs begin with it, plus the ends again. Nodes that all occurrences enter and
leave by one edge are compacted, which gives the longer fixed expressions that
phrases belong to.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.common import as_bytes, cut_lineage, read_table

MIN_COUNT = 10
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

# A phrase is dropped if a longer one makes up this percentage of its occurrences.
PART_OF_LONGER = 50

# Text whose edges a task counts in memory before it sends them on, and text for each part of the graph, in bytes.
# Counting takes about 25 times the text's size; twice the text at once saves only 7 % of what is sent.
TEXT_AT_ONCE = 12 << 20
TEXT_PER_PART = 16 << 20

# Letters A-Z in lower case, tabs as spaces, and where a piece ends an A, which no text holds then.
END = b"A"
NORMAL_FORM = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * END)

WORDS = ["first", "second", "third"]


class Numbers(dict):
    """Numbers of words, given out on first sight; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class LocalGraph:
    """Edges of some texts of one language, counted in memory."""

    def __init__(self):
        self.numbers = Numbers()
        self.text = array("i")

    def add(self, text: bytes) -> None:
        words = text.translate(NORMAL_FORM).replace(END, b" " + END + b" ").split()
        self.text.extend(map(self.numbers.__getitem__, words))
        self.text.append(0)

    def lines(self, parts: int) -> Iterator[tuple[int, bytes]]:
        """For each part of the whole graph its share of this one: lines of three words and a number.

        Where a piece ends, the third word is empty. The flow of a single word
        has no second one, that of the language none at all. All edges of a
        node belong to one part.
        """
        text = np.concatenate((np.frombuffer(self.text, np.int32), np.zeros(2, np.int32)))
        at = np.flatnonzero(text)
        first, second = text[at], text[at + 1]
        third = np.where(second, text[at + 2], 0)
        words = [b"", *list(self.numbers)[1:]]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        part = (hashes[first] * np.uint64(31) + hashes[second]) % np.uint64(parts)
        # One sort of packed numbers. Where they don't fit, equal edges may be left apart, and are added up later.
        bits = (64 - parts.bit_length()) // 3
        key = part
        for x in (first, second, third):
            key = key << np.uint64(bits) | (x & (1 << bits) - 1).astype(np.uint64)
        order = np.argsort(key)
        columns = [x[order] for x in (first, second, third, part)]
        new = np.flatnonzero(np.any([np.diff(x, prepend=x[:1] + 1) != 0 for x in columns], axis=0))
        columns, counts = [x[new] for x in columns], np.diff(new, append=len(at))

        flow = np.bincount(columns[0], counts, len(words)).astype(np.int64)
        flow[0] = flow.sum()
        inner = columns[1] > 0
        *edges, part = (x[inner] for x in columns)
        yield from _lines(words, edges, counts[inner], part)
        alone, nothing = np.arange(len(words)), np.zeros(len(words), np.int64)
        part = hashes % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        yield from _lines(words, [alone[order], nothing, nothing], flow[order], part[order])


def _lines(words: list[bytes], numbers: list[np.ndarray], counts: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Lines for each part, cut out of one buffer; rows must be in order of their part."""
    names = pa.array(words, pa.binary())
    ends = pc.binary_join_element_wise(pa.array(counts).cast(pa.string()).cast(pa.binary()), b"", b"\n")
    lines = pc.binary_join_element_wise(*(names.take(pa.array(x)) for x in numbers), ends, b" ")
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(lines) + 1]
    begins = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(part)]):
        yield int(part[begin]), data[offsets[begin] : offsets[end]].to_pybytes()


def _merge(lines: bytes, min_count: int) -> pa.Table:
    """Adds up one part of the graph: its frequent edges, and its frequent nodes with all that leaves them."""
    table = csv.read_csv(
        pa.BufferReader(lines),
        csv.ReadOptions(use_threads=False, block_size=len(lines) + 1, column_names=[*WORDS, "n"]),
        csv.ParseOptions(delimiter=" ", quote_char=False, double_quote=False),
        csv.ConvertOptions(column_types=dict.fromkeys(WORDS, pa.string()) | {"n": pa.int64()}),
    )
    edges = table.group_by(WORDS, use_threads=False).aggregate([("n", "sum")]).rename_columns([*WORDS, "n"])
    nodes = edges.group_by(WORDS[:2], use_threads=False).aggregate([("n", "sum")]).rename_columns([*WORDS[:2], "n"])
    edges = edges.filter((pc.field("third") != "") & (pc.field("n") >= min_count))
    nodes = nodes.filter((pc.field("first") == "") | (pc.field("n") >= min_count))
    return pa.concat_tables([edges, nodes], promote_options="default")


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Occurrences of all words, pairs and triples with at least `min_count` of them: lang, first, second, third, n.

    Words that a phrase doesn't have are null. A row without any word has the
    number of words of its language.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // TEXT_PER_PART

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs: dict[str, LocalGraph] = defaultdict(LocalGraph)
        waiting = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, graph in graphs.items():
                for part, lines in graph.lines(parts):
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "part": [part], "lines": [lines]})
            graphs.clear()

        for batch in batches:
            for text, lang in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                graphs[lang].add(text)
                waiting += len(text)
                if waiting >= TEXT_AT_ONCE:
                    yield from rows()
                    waiting = 0
        yield from rows()

    def merge(keys: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        merged = _merge(b"".join(group["lines"].to_pylist()), min_count)
        words = [pc.if_else(pc.equal(merged[c], ""), None, merged[c]) for c in WORDS]
        return pa.table([pa.repeat(keys[0], len(merged)), *words, merged["n"]], ["lang", *WORDS, "n"])

    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(count, "lang string, part long, lines binary")
    return cut_lineage(
        counted.groupBy("lang", "part").applyInArrow(merge, "lang string, first string, second string, third string, n long")
    )


def compact_paths(phrases: DataFrame) -> DataFrame:
    """The fixed expression around every triple that belongs to one: lang, phrase, expression.

    A node is compacted if as many occurrences enter it by one edge and leave
    it by one edge as it has in all. Every edge then learns where its path
    begins from the edge before it, from the one that this knows, and so on in
    doubling steps. No path is a ring, since every text has a beginning.
    """
    edge = F.concat_ws(" ", "first", "second", "third")
    edges = phrases.where("third IS NOT NULL")
    nodes = phrases.where("second IS NOT NULL AND third IS NULL")
    leaving = edges.join(nodes.drop("third"), ["lang", "first", "second", "n"]).select(
        "lang", F.col("first").alias("b"), F.col("second").alias("c"), F.col("third").alias("last"), "n", edge.alias("phrase")
    )
    entering = edges.select("lang", F.col("second").alias("b"), F.col("third").alias("c"), "n", edge.alias("start"))
    links = cut_lineage(
        leaving.join(entering, ["lang", "b", "c", "n"]).select("lang", "phrase", "start", F.lit(1).alias("steps"), "last")
    )
    while True:
        further = links.select("lang", F.col("phrase").alias("start"), F.col("start").alias("_start"), F.col("steps").alias("_steps"))
        joined = cut_lineage(links.join(further, ["lang", "start"], "left"))
        links = joined.select(
            "lang",
            "phrase",
            F.coalesce("_start", "start").alias("start"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            "last",
        )
        if joined.where("_start IS NOT NULL").isEmpty():
            break
    words = F.transform(F.array_sort(F.collect_list(F.struct("steps", "last"))), lambda x: x["last"])
    paths = links.groupBy("lang", "start").agg(words.alias("words"))
    paths = paths.select("lang", "start", F.concat_ws(" ", "start", "words").alias("expression"))
    members = links.select("lang", "phrase", "start")
    members = members.union(members.select("lang", "start", "start").distinct())
    return members.join(paths, ["lang", "start"]).drop("start")


def rank_phrases(
    phrases: DataFrame, per_language: int = PER_LANGUAGE, part_of_longer: int = PART_OF_LONGER
) -> DataFrame:
    """Each language's phrases whose words attract each other most.

    A phrase of `a` occurrences can be cut into two parts with `l` and `r`;
    its score is a million times a * a / (l * r), rounded down, at the weakest
    cut, the first of equal ones. Phrases that mostly occur within a longer
    one are left out.
    """
    phrase = F.concat_ws(" ", "first", "second", "third")
    counted = phrases.where("first IS NOT NULL").select("lang", phrase.alias("phrase"), "n")
    candidates = phrases.where("second IS NOT NULL").withColumn("phrase", phrase)
    longer = candidates.where("third IS NOT NULL")
    within = (
        longer.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("n").alias("longer"))
        .union(longer.select("lang", F.concat_ws(" ", "second", "third"), "n"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = candidates.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < part_of_longer * F.col("n"))
    )
    cut = lambda k, left, right: F.struct(
        F.lit(k).alias("k"), F.concat_ws(" ", *left).alias("left"), F.concat_ws(" ", *right).alias("right")
    )
    cuts = F.array(cut(1, ["first"], ["second", "third"]), cut(2, ["first", "second"], ["third"]))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.slice(cuts, 1, F.when(F.isnull("third"), 1).otherwise(2))))
    parts = cuts.select("lang", "phrase", "a", "col.*")
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.expr("1000000 * wide.a * wide.a div (wide.l * wide.r)")
    scored = parts.withColumn("wide", F.struct(*(x.alias(c) for c, x in wide.items()))).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    totals = phrases.where("first IS NULL").select("lang", F.col("n").alias("total"))
    return ranked.where(F.col("rank") <= per_language).join(F.broadcast(totals), "lang").withColumnRenamed("total", "n")


def find_phrases(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    per_language: int = PER_LANGUAGE,
    part_of_longer: int = PART_OF_LONGER,
) -> DataFrame:
    """The collocations of a table with `text` and `lang`, best first by `rank` within each language.

    `a` is a phrase's number of occurrences, `l` and `r` those of its parts,
    `n` that of all words; `expression` is the longer fixed expression that it
    always occurs in, if there is one. A-Z count as lower case. Punctuation
    and line ends separate pieces, spaces and tabs separate words. Null texts
    are empty, rows without a language form one of their own, repeated rows
    count each time, other columns don't matter, and an empty table has no
    phrases.
    """
    phrases = count_phrases(documents, min_count)
    ranked = rank_phrases(phrases, per_language, part_of_longer)
    return ranked.join(compact_paths(phrases), ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "expression"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first collocations of each language of the documents."""
    return find_phrases(read_table(spark, data_dir, "documents", "text", "lang"))
