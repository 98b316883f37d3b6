"""Quality rules whose thresholds follow the corpus.

Each text is measured once. Quantile sketches of the measurements, built per
language and source and merged, say what is usual there; a text far above
what is usual is dropped, as is one that breaks a fixed rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage, read_table
from cadence.llm.expressions import WHITE, count_characters, let, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Sketches of one group are built in this many parts, so that a large group isn't one task.
SKETCH_PARTS = 32
SKETCH_ACCURACY = 400

# The corpus's limits count in each group's as much as this many texts of its own.
CORPUS_WEIGHT = 100


@dataclass(frozen=True)
class AdaptiveRule:
    """A share that may exceed the group's usual values by `spreads` times their spread plus `slack`."""

    share: str
    part: str
    whole: str
    slack: float
    spreads: float = 3.0


# Every share lies between 0 and 1, and lower is better.
ADAPTIVE_RULES = (
    AdaptiveRule("symbol_share", "n_symbols", "word_chars", 0.02),
    AdaptiveRule("capital_share", "n_capitals", "word_chars", 0.03),
    AdaptiveRule("repeated_share", "n_repeat_words", "n_words", 0.25),
)
# What is usual in a group: from these quantiles of its shares.
USUAL = (0.25, 0.5, 0.75)


def _repeated_words(tokens: Column) -> Column:
    """Words in windows of three words that occur more than once in the text.

    Windows are compared by 64-bit hashes. Texts without a repeated window end
    at the count of distinct hashes; in others, the hashes are sorted with
    their positions, and repeated windows, in order, add the words that the
    one before didn't cover.
    """
    windows = let(
        F.transform(tokens, lambda word: F.xxhash64(word)),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - WINDOW_WORDS + 1, F.lit(0))),
            lambda first, i: F.xxhash64(first, h[i + 1], h[i + 2]),
        ),
    )

    def repeated_positions(ordered: Column) -> Column:
        def repeated(pair: Column, i: Column) -> Column:
            beside = [F.get(ordered, i + step)["hash"].eqNullSafe(pair["hash"]) for step in (-1, 1)]
            return F.when(beside[0] | beside[1], pair["at"])

        marked = F.transform(ordered, repeated)
        return F.sort_array(F.array_compact(marked))

    def covered(positions: Column) -> Column:
        def add(seen: Column, at: Column) -> Column:
            more = F.least(F.lit(WINDOW_WORDS), at - seen["last"])
            return F.struct((seen["n"] + more).alias("n"), at.alias("last"))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(positions, start, add, lambda seen: seen["n"])

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            covered(let(pairs, repeated_positions))
        )

    return let(windows, count)


def measure_texts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds counts of words, their characters, symbols, capitals, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    counts = let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            _repeated_words(found).cast("long").alias("n_repeat_words"),
        ),
    )
    return documents.select(
        "*",
        counts.alias("_counts"),
        count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_characters(text, "A-Z").cast("long").alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "_counts.*").drop("_counts")


def usual_limits(measured: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """The highest usual value of every share per group, from merged quantile sketches.

    A group's sketches are built in parts and merged, so no group's rows meet
    in one task. All groups' sketches merge into the corpus's. A group's limits
    are drawn towards the corpus's, the more so the fewer texts it has. Large
    sketches choose what they keep at random, so limits can differ a little
    between runs.
    """
    shares = [r.share for r in ADAPTIVE_RULES]
    merged = [F.kll_merge_agg_double(c, SKETCH_ACCURACY).alias(c) for c in shares]

    def limits(sketches: DataFrame) -> dict[str, Column]:
        found = {}
        for rule in ADAPTIVE_RULES:
            low, middle, high = (F.kll_sketch_get_quantile_double(rule.share, F.lit(q)) for q in USUAL)
            spread = F.least(high - middle, middle - low)
            found[rule.share] = high + rule.spreads * spread + rule.slack
        return found

    part = F.pmod(F.xxhash64("n_words", "word_chars", *shares), F.lit(SKETCH_PARTS))
    parts = measured.groupBy(*groups, part.alias("_part")).agg(
        F.count("*").alias("n_rows"),
        *[F.kll_sketch_agg_double(c, SKETCH_ACCURACY).alias(c) for c in shares],
    )
    by_group = cut_lineage(parts.groupBy(*groups).agg(F.sum("n_rows").alias("n_rows"), *merged))
    corpus = by_group.groupBy().agg(*merged).where(F.lit(not by_group.isEmpty()))
    whole = corpus.select([x.alias(c) for c, x in limits(corpus).items()]).first()
    blended = {
        c: (F.col("n_rows") * x + F.lit(CORPUS_WEIGHT * whole[c] if whole else None)) / (F.col("n_rows") + CORPUS_WEIGHT)
        for c, x in limits(by_group).items()
    }
    return by_group.select(*groups, *[x.alias(f"{c}_limit") for c, x in blended.items()])


def judge_texts(
    documents: DataFrame,
    text_column: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Every row with its measurements, `base_failed`, each share with its limit, and `kept`.

    A null or empty text has no words and fails the fixed rules. Null
    languages and sources form groups of their own. Columns of the input that
    have the name of a measurement are replaced; an empty table stays empty.
    """
    new = {r.share for r in ADAPTIVE_RULES} | {f"{r.share}_limit" for r in ADAPTIVE_RULES} | {*COUNTS, "n_capitals", "base_failed", "kept"}
    measured = measure_texts(documents.drop(*new), text_column)
    measured = cut_lineage(
        measured.drop(text_column).select(
            "*",
            (
                (F.col("n_words") < LEAST_WORDS)
                | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
            ).alias("base_failed"),
            *[(F.col(r.part) / F.greatest(r.whole, F.lit(1))).alias(r.share) for r in ADAPTIVE_RULES],
        )
    )
    limits = usual_limits(measured.where(~F.col("base_failed")), groups)
    renamed = limits.select(*[F.col(c).alias(f"_{c}") for c in groups], *limits.columns[len(groups) :])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]
    usual = F.lit(True)
    for rule in ADAPTIVE_RULES:
        usual &= F.coalesce(F.col(rule.share) <= F.col(f"{rule.share}_limit"), F.lit(True))
    return (
        measured.join(renamed, same, "left")
        .drop(*[f"_{c}" for c in groups])
        .withColumn("kept", ~F.col("base_failed") & usual)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document."""
    judged = judge_texts(read_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
