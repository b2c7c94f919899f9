"""Codes of embeddings. All vectors are made up for the tests."""

import math
from hashlib import sha256

import numpy as np

from ledgerlark.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, codes string, error string"


def plain_codes(rows, n_parts=8, n_entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks, comparing every part with every entry."""
    kept = {r[0]: [math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in sorted(rows)}
    width = len(next(iter(kept.values()))) // n_parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(n_parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in list(cut)[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for parts in cut.values():
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            for i, group in members.items():
                book[i] = [sum(xs) // len(group) for xs in zip(*group)]
    found = {k: [nearest(part, books[p]) for p, part in enumerate(parts)] for k, parts in cut.items()}
    return {k: ("".join(f"{i:02x}" for _, i in v), sum(d for d, _ in v)) for k, v in found.items()}, books


def test_codes_equal_those_of_plain_k_means(spark, scratch):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 32))
    vectors = np.concatenate([
        centres[random.integers(0, 20, 300)] + random.normal(size=(300, 32)) / 5,
        random.integers(-1, 2, (100, 32)) / 2048,  # many equal distances
        np.zeros((20, 32)),
    ])
    vectors = vectors[random.permutation(len(vectors))]
    rows = [(i * 3 - 50, v.tolist(), None if i % 4 == 0 else i % 3, "x", "y") for i, v in enumerate(vectors)]
    odd = [
        (-99, None, 1, "", ""), (-98, [], 1, "", ""), (-97, [math.nan] * 32, 1, "", ""),
        (-96, [math.inf] + [0.0] * 31, 1, "", ""), (-95, [None] + [0.0] * 31, 1, "", ""),
        (9999, [1.0] * 16, 1, "", ""), (9998, [1.0] * 31, 1, "", ""),
    ]
    spark.createDataFrame(rows + odd, COLUMNS).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch).collect()
    expected, books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(rows)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {sha256(numbers.encode()).hexdigest()}
    labels = {r[0]: r[2] for r in rows}
    totals = {}
    for key, (_, error) in expected.items():
        totals[labels[key]] = totals.get(labels[key], 0) + error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)


def test_any_start_gives_the_nearest_entries():
    random = np.random.default_rng(8)
    parts, entries = random.integers(-3, 4, (500, 4)), random.integers(-3, 4, (9, 4))
    entries[5] = entries[2]
    square = np.square(parts[:, None] - entries[None]).sum(axis=2)
    for start in (np.zeros(500, np.int64), random.integers(0, 9, 500), square.argmin(axis=1)):
        best, far = vector_codes.nearest_entries(parts, entries, start)
        assert (best == square.argmin(axis=1)).all() and (far == square.min(axis=1)).all()


def test_few_rows_large_components_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>, label string"
    frame = spark.createDataFrame([(None, [1e300, 0.0], "a"), (4, [0.25, -1e-9], None), (4, [0.5, 0.0], "a")], schema)
    coded, books = vector_codes.compress_vectors(frame, n_parts=2)
    assert books.tolist() == [[[1024], [2048], [vector_codes.MOST]], [[-1], [0], [0]]]
    assert sorted((r.codes.hex(), r.error) for r in coded.collect()) == [("0000", 0), ("0101", 0), ("0201", 0)]
    coded, books = vector_codes.compress_vectors(frame.where("vec_id = 5"))
    assert books is None and coded.count() == 0
