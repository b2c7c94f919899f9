"""Document quality learned from preferences between documents.

A Bradley-Terry model gives every document a strength, linear in features of
its text, such that the better document of a pair wins with a probability that
follows the difference in strength. It is fitted by logistic loss on feature
differences of (good, bad) pairs. A quantile of the strengths then separates the
two classes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table, text_or_empty
from ledgerlark.session import new_run_folder

#: Documents of the larger class in a block, within which all good ones are compared with all bad ones.
BLOCK_ROWS = 256
#: Documents of the smaller class in a block, on average at least; all of them if there are fewer.
LEAST_PARTNERS = 64
#: The threshold's rank is exact to one in so many rows.
QUANTILE_ACCURACY = 100_000
PENALTY = 1e-3
ROUNDS = 25

PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def text_features(text: str) -> np.ndarray:
    """Make-up of a text: its characters, the length of its words, and repetition."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    words, lines = text.split(), text.split("\n")
    n_words = max(1, len(words))
    most_common = Counter(words).most_common(1)[0][1] if words else 0
    shares = [
        *(counts[PUNCTUATION] / n_words),
        counts[48:58].sum() / size,
        upper / max(1, upper + lower),
        counts[10] / n_words,
        sum(map(str.isupper, words)) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        most_common / n_words,
        1 - len(set(words)) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    # Square roots tell a little of something from none of it.
    return np.sqrt([*shares, np.log1p(len(words)), size / n_words / 10])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the strength at which a document counts as good."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 at the threshold."""
        margin = (features - self.centre) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def preference_blocks(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """(good, bad): the features of all ``rows`` in blocks, each with documents of both classes.

    A document of the larger class is in one block. When the other class is much
    smaller, its documents are in several blocks, so that none lacks partners.
    """
    n_blocks = math.ceil(max(n_good, n_bad) / BLOCK_ROWS)
    copies = min(n_blocks, math.ceil(n_blocks * LEAST_PARTNERS / min(n_good, n_bad)))
    n_copies = F.when(F.col("good") == (n_good < n_bad), copies).otherwise(1)
    placed = rows.select("good", "features", "draw", F.explode(F.sequence(F.lit(0), n_copies - 1)).alias("copy"))
    return (
        placed.groupBy(F.expr(f"pmod(pmod(draw, {n_blocks}) + copy, {n_blocks})").alias("block"))
        .agg(*(F.sort_array(F.collect_list(F.when(is_in, F.col("features")))).alias(name)
               for name, is_in in (("good", F.col("good")), ("bad", ~F.col("good")))))
        .select("good", "bad")
    )


def preference_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over all pairs of a good and a bad row: their number, then slope and curvature of the logistic loss."""
    lost = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
    curve = lost * (1 - lost)
    slope = lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad
    mixed = good.T @ curve @ bad
    own = (good.T * curve.sum(axis=1)) @ good + (bad.T * curve.sum(axis=0)) @ bad
    return np.concatenate([[lost.size], slope, (own - mixed - mixed.T).ravel()])


def sums_of_blocks(blocks: DataFrame, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """:func:`preference_sums` over all ``blocks``; each task returns one row."""
    width = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            for block in zip(batch["good"], batch["bad"], strict=True):
                good, bad = (
                    (rows.values.flatten().to_numpy().reshape(-1, width) - centre) / spread for rows in block
                )
                total += preference_sums(good, bad, weights)
        yield pa.record_batch({"sums": pa.array([total], pa.list_(pa.float64()))})

    parts = blocks.mapInArrow(add_up, "sums array<double>").toArrow()
    return np.sum(parts["sums"].to_pylist(), axis=0)


def fit_preferences(rows: DataFrame, store: str) -> QualityModel:
    """Fit strengths to (good, bad) pairs of the stored ``rows`` (draw, good, features), by Newton steps.

    Every row takes part and meets all rows of the other class in its block, so
    the work grows with the rows and not with their square. The threshold lies
    at the quantile of all strengths that leaves below it as large a share as is
    labelled bad. With labels of one kind only there is nothing to prefer; every
    document then gets that kind.
    """
    width = len(text_features(""))
    columns = [F.col("features")[n] for n in range(width)]
    n_good, n_rows, *moments = rows.agg(
        F.count_if("good"), F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)
    ).first()
    if not n_rows:
        raise ValueError("no document has a quality label")
    centre, spread = np.array(moments[:width]), np.array(moments[width:]) + 1e-6
    if n_good in (0, n_rows):
        return QualityModel(centre, np.zeros(width), -30.0 if n_good else 30.0)
    n_bad = n_rows - n_good
    preference_blocks(rows, n_good, n_bad).write.parquet(f"{store}/blocks")
    blocks = rows.sparkSession.read.parquet(f"{store}/blocks")
    weights = np.zeros(width)
    for _ in range(ROUNDS):
        n_pairs, *sums = sums_of_blocks(blocks, centre, spread, weights)
        slope, curve = np.array(sums[:width]) / n_pairs, np.reshape(sums[width:], (width, width)) / n_pairs
        step = np.linalg.solve(curve + PENALTY * np.eye(width), slope - PENALTY * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= spread
    products = F.zip_with("features", F.lit(weights.tolist()), lambda x, weight: x * weight)
    strength = F.aggregate(products, F.lit(-float(centre @ weights)), lambda total, x: total + x)
    around = [(n_bad - 0.5) / n_rows, (n_bad + 0.5) / n_rows]
    between = rows.select(F.percentile_approx(strength, around, QUANTILE_ACCURACY)).first()[0]
    return QualityModel(centre, weights, float(np.mean(between)))


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel:
    """A model from ``labels`` (key, quality 0 or 1) and the texts of ``documents``.

    All labelled documents are learned from; only sums over them reach the
    driver. Rows without a label or document are left out. No labelled document
    at all is an error.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull()).select(key, (F.col("quality") == 1).alias("good"))
    # Features first, so that a join of many labels moves them and not the texts.
    described = documents.select(key, features(text_or_empty("text")).alias("features"))
    store = new_run_folder(documents.sparkSession, "quality")
    described.join(known, key).select(F.xxhash64(key).alias("draw"), "good", "features").write.parquet(f"{store}/features")
    return fit_preferences(documents.sparkSession.read.parquet(f"{store}/features"), store)


def features(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(x.as_py()) for x in texts), pa.list_(pa.float64()))

    return of_texts(text)


def score_quality(frame: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts, to every row.

    Whole texts are judged; a null text counts as an empty one. An existing
    ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([text_features(x.as_py()) for x in texts])))

    return frame.withColumn("score", score(text_or_empty(text)))


def is_held_out(key: str = "doc_id") -> Column:
    """Whether a document's label serves to test models and must not be learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def learn_from_tables(spark: SparkSession, tables: str) -> QualityModel:
    """A model from the labels that are not held out."""
    labels = read_table(spark, tables, "labels").where(~is_held_out())
    return learn_quality(read_table(spark, tables, "documents"), labels)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and class of every document."""
    model = learn_from_tables(spark, tables)
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
