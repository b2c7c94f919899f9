"""Compression of embeddings to short codes, with codebooks learned by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are learned in whole
numbers, so every run gives the same codes on any number of machines.

The parts nearest to an entry form a ball around it. Another entry can only be as
near to a part as its own when it is at most twice as far from the ball's entry
as the part is. So only entries within twice the ball's radius are neighbours,
parts closer to the middle than half the way to the first neighbour are the
stable core and keep their entry unseen, and each further neighbour is compared
with the ring of parts beyond half the way to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table
from ledgerlark.session import new_run_folder

#: Components become whole multiples of one part in so many.
SCALE = 4096
#: Largest whole number of a component, so that squared distances fit 64 bits.
MOST = 2**27


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return np.square(a - b).sum(axis=-1)


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray, balls: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, lowest index first, and its squared distance.

    ``balls`` holds an entry for each part to start from. The answer is the same
    for any start; a good one leaves most parts in stable cores.
    """
    best, best_square = balls.copy(), _squares(parts, entries[balls])
    gaps = _squares(entries[:, None], entries[None])
    outward = np.lexsort((best_square, balls))
    starts = np.searchsorted(balls[outward], np.arange(len(entries) + 1))
    for ball in np.unique(balls):
        members = outward[starts[ball] : starts[ball + 1]]
        reach = 4 * best_square[members]
        neighbours = np.flatnonzero(gaps[ball] <= reach[-1])
        for entry in neighbours[neighbours != ball]:
            ring = members[np.searchsorted(reach, gaps[ball, entry]) :]
            square = _squares(parts[ring], entries[entry])
            nearer = (square < best_square[ring]) | (
                (square == best_square[ring]) & (entry < best[ring])
            )
            best[ring[nearer]], best_square[ring[nearer]] = entry, square[nearer]
    return best, best_square


def _as_parts(vectors: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Whole-number vectors as an array of (row, part, component)."""
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, *codebooks.shape[::2])


def assign(frame: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``frame`` with new ``codes`` (one byte a part) and ``error`` for its ``vector`` and old codes."""

    @F.arrow_udf("codes binary, error long")
    def nearest(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        parts = _as_parts(vectors, codebooks)
        old = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(parts.shape[:2])
        found = [
            nearest_entries(parts[:, p], entries, old[:, p].astype(np.int64))
            for p, entries in enumerate(codebooks)
        ]
        new = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
        error = sum(square for _, square in found)
        return pa.StructArray.from_arrays(
            [pa.array(map(bytes, new), pa.binary()), pa.array(error)], ["codes", "error"]
        )

    others = [c for c in frame.columns if c not in ("codes", "error")]
    found = frame.select(*others, nearest.asNondeterministic()("vector", "codes").alias("found"))
    return found.select(*others, "found.*")


def entry_means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the rounded-down mean of its parts.

    Batches are summed where they lie; only one row per entry reaches the driver.
    """
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, 1 + width), np.int64)
        for batch in batches:
            parts = _as_parts(batch["vector"], codebooks)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8)
            slots = codes.reshape(-1, n_parts) + np.arange(n_parts) * n_entries
            ones = np.ones((*parts.shape[:2], 1), np.int64)
            np.add.at(total, slots, np.concatenate([ones, parts], axis=2))
        used = np.flatnonzero(total[:, 0])
        columns = [pa.array(used), *map(pa.array, total[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "n", *(f"s{i}" for i in range(width))])

    names = ["n", *(f"s{i}" for i in range(width))]
    schema = ", ".join(f"{name} long" for name in ["slot", *names])
    partial = assigned.select("vector", "codes").mapInArrow(sums, schema)
    rows = partial.groupBy("slot").agg(*(F.sum(name) for name in names)).collect()
    moved = codebooks.copy().reshape(-1, width)
    for slot, count, *total in rows:
        moved[slot] = [s // count for s in total]
    return moved.reshape(codebooks.shape)


def whole_number_vectors(frame: DataFrame, vector: str, n_parts: int) -> DataFrame:
    """``frame`` with ``vector`` as whole numbers, without the rows that can't be coded."""
    bad = f"exists(`{vector}`, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    usable = f"size(`{vector}`) > 0 and size(`{vector}`) % {n_parts} = 0 and not {bad}"
    whole = f"int(greatest(-{MOST}, least({MOST}, floor(double(x) * {SCALE}))))"
    return frame.where(usable).withColumn("vector", F.expr(f"transform(`{vector}`, x -> {whole})"))


def learn_codebooks(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks (part, entry, component) learned from all rows of (id, vector).

    The entries start as the parts of the vectors with the smallest ids (fewer
    rows: fewer entries) and keep their order. Each round's codes are the next
    one's start; only the latest are kept in the executors' storage. None
    without rows.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(n_entries).collect()
    if not first:
        return None
    start = np.array([row.vector for row in first], np.int64)
    codebooks = start.reshape(len(first), n_parts, -1).swapaxes(0, 1)
    state = vectors.withColumn("codes", F.lit(bytes(n_parts)))
    for _ in range(rounds):
        assigned = assign(state, codebooks).persist()
        codebooks = entry_means(assigned, codebooks)
        state.unpersist()
        state = assigned
    state.unpersist()
    return codebooks


def compress_vectors(
    frame: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray | None]:
    """(key, label, codes, error) per usable vector, and the codebooks.

    ``codes`` has one byte a part, ``error`` the squared distances between parts
    and entries summed, in units of 1/4096. Null vectors, vectors with a null or
    non-finite component, and vectors whose length is no multiple of ``n_parts``
    or differs from that of the smallest usable id are left out. Components
    beyond 32,768 count as that. Rows that share an id, or have none, are coded
    one by one. The rows are stored in the run's folder.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a code is one byte, so a codebook has 1 to 256 entries")
    spark = frame.sparkSession
    folder = new_run_folder(spark, "vector_codes")
    columns = frame.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    whole_number_vectors(columns, "vector", n_parts).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    length = vectors.agg(F.min_by(F.size("vector"), F.struct(F.col("id").isNull(), "id", F.size("vector")))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(length))
    codebooks = learn_codebooks(vectors, n_parts, n_entries, rounds)
    if codebooks is None:
        coded = vectors.selectExpr("id", "label", "binary('') as codes", "0L as error")
    else:
        coded = assign(vectors.withColumn("codes", F.lit(bytes(n_parts))), codebooks).drop("vector")
    coded.write.parquet(f"{folder}/codes")
    stored = spark.read.parquet(f"{folder}/codes")
    return stored.select(F.col("id").alias(key), F.col("label").alias(label), "codes", "error"), codebooks


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, tables, "embeddings"))
    numbers = "" if codebooks is None else ",".join(map(str, codebooks.ravel().tolist()))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )
