"""Quality scores learned from preferences.

A Bradley-Terry model gives every text a strength so that, of two texts, the
one of better quality is likely the stronger. Strengths are linear in a few
measurements of the text and are learned by logistic loss on the differences
between the texts of a pair. Every labelled text takes part in the pairs. The
share of poor texts among the labelled ones sets the quantile of their
strengths at which texts are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import seeded_hash
from cadence.llm.common import as_bytes, read_table, remainder_of_crc32, with_columns
from cadence.operators.ordering import hash_bucket, rank_within_groups
from cadence.session import materialize

# Every poor text is compared with at least this many good ones.
PAIRS_PER_TEXT = 20

ACCEPTED_SCORE = 0.3

# Texts are rejected below the middle between the strengths this much under and over the quantile.
CUT_WIDTH = 0.01

SYMBOLS = b"#*$%&|<>~^_\\{}@="
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))

MEASURES = (
    "symbols", "bars", "capitals", "exclamations", "digits", "repeated_words", "repeated_neighbours",
    "repeated_lines", "word_length",
)


def measure(text: bytes) -> list[float]:
    """The measurements of one text, each between 0 and 1; 0 in an empty text.

    Shares that are small in ordinary texts are stretched, so that a text
    which is poor in parts stands out; a few characters added to every text's
    length keep the shares of very short ones low.
    """
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    size, count = sum(map(len, words)), len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / (size + 20)
    return [
        min(1.0, 5 * share(SYMBOLS)),
        min(1.0, 5 * share(b"|")),
        min(1.0, 2 * share(CAPITALS)),
        min(1.0, 5 * share(b"!")),
        share(DIGITS),
        (1 - len(set(words)) / count) ** 2,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        1 - len(set(lines)) / len(lines),
        min(1.0, size / count / 20),
    ]


@dataclass(frozen=True)
class PreferenceModel:
    weights: np.ndarray
    offset: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ACCEPTED_SCORE lies at the learned quantile."""
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights + self.offset, -500, 500)))


def preference_pairs(labelled: DataFrame, good: int, poor: int, seed: int = 0) -> DataFrame:
    """Pairs of measurements: columns turn, winner (of a good text) and loser (of a poor one).

    Expects columns id, is_good and measures, and how many texts of each kind
    there are. Both kinds are dealt out in turns, in the order of a hash, so
    every text is in a pair and no pair comes twice before all others came.
    """
    order = [seeded_hash("id", seed), F.col("id"), F.col("measures")]
    ranked = rank_within_groups(labelled, ["is_good"], hash_bucket(order[0]), order)
    turns = F.sequence(F.col("rank") - 1, F.lit(max(good, PAIRS_PER_TEXT * poor) - 1), F.lit(good).cast("long"))
    winners = ranked.where("is_good").select(F.col("measures").alias("winner"), F.explode(turns).alias("turn"))
    losers = ranked.where("NOT is_good").select(F.col("measures").alias("loser"), "rank")
    opponent = (F.col("turn") + F.floor(F.col("turn") / F.lit(math.lcm(good, poor)))) % poor + 1
    return winners.withColumn("rank", opponent).join(losers, "rank").select("turn", "winner", "loser")


def fit_preferences(labelled: DataFrame, seed: int = 0, penalty: float = 1e-3) -> PreferenceModel:
    """Learns strengths from pairs of a good and a poor text: columns id, is_good and measures.

    Without texts of both kinds there is nothing to prefer, and every text is accepted.
    """
    sizes = {r["is_good"]: r["count"] for r in labelled.groupBy("is_good").count().collect()}
    if len(sizes) < 2:
        return PreferenceModel(np.zeros(len(MEASURES)), 0.0)
    # Every other pair is turned round, as the regression needs both outcomes.
    outcome = F.col("turn") % 2
    difference = F.zip_with("winner", "loser", lambda a, b: (a - b) * (2 * outcome - 1))
    pairs = preference_pairs(labelled, sizes[True], sizes[False], seed)
    regression = LogisticRegression(regParam=penalty, fitIntercept=False, standardization=False, tol=1e-8)
    pairs = materialize(pairs.select(difference.alias("difference"), outcome.cast("double").alias("label")), "text-pairs")
    weights = regression.fit(pairs.select(array_to_vector("difference").alias("features"), "label")).coefficients.toArray()

    strength = sum(F.col("measures")[i] * float(w) for i, w in enumerate(weights))
    rank = sizes[False] / sum(sizes.values())
    around = [min(1.0, max(0.0, r)) for r in (rank - CUT_WIDTH, rank + CUT_WIDTH)]
    cut = np.mean(labelled.select(F.percentile_approx(strength, around, 100_000)).first()[0])
    return PreferenceModel(weights, float(np.log(ACCEPTED_SCORE / (1 - ACCEPTED_SCORE)) - cut))


def _map_measures(documents: DataFrame, text_column: str, new: str, kind: str, finish) -> DataFrame:
    kept = documents.drop(new)
    schema = kept.withColumn(new, F.lit(None).cast(kind)).schema

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = np.array([measure(t) for t in as_bytes(batch.column(text_column))]).reshape(-1, len(MEASURES))
            yield with_columns(batch, {new: finish(measures)})

    return kept.mapInArrow(per_batch, schema)


def learn_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> PreferenceModel:
    """Fits the model to all labelled texts (1: good, 0: poor).

    Texts are measured before they are joined with their labels, so that only measurements are shuffled.
    """
    labelled = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("is_good")).dropna().distinct()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    as_lists = lambda measures: pa.array(list(measures), pa.list_(pa.float64()))
    measured = _map_measures(texts, "text", "measures", "array<double>", as_lists).drop("text")
    return fit_preferences(materialize(measured.join(labelled, "id"), "labelled-texts"))


def score_texts(documents: DataFrame, model: PreferenceModel, text_column: str = "text") -> DataFrame:
    """Adds `score`, the learned quality of every text; a null text is scored as an empty one."""
    return _map_measures(documents, text_column, "score", "double", lambda measures: pa.array(model.score(measures)))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(remainder_of_crc32("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").where(~held_out)
    scored = score_texts(documents, learn_quality(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )
