"""Operators that compare rows with each other. All texts are made up for the tests."""

import itertools

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlark.llm import chats, components, lines, neighbours, simhash


def test_components_of_a_chain_a_star_and_a_self_link(spark):
    links = [(n, n + 1) for n in range(20)] + [(50, n) for n in range(51, 60)] + [(70, 70), (None, 3), (1, 0)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(n, 0) for n in range(21)} | {(n, 50) for n in range(50, 60)} | {(70, 70)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_components(values, most):
    """{value: smallest value reachable}, comparing all pairs; values without a link are left out."""
    links = [p for p in itertools.combinations(values, 2) if ((p[0] ^ p[1]) % 2**64).bit_count() <= most]
    found = {value: value for pair in links for value in pair}
    while any(found[a] != found[b] for a, b in links):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_every_pair_of_close_fingerprints_is_linked(spark):
    random = np.random.default_rng(5)
    values = {0, -1, 2**63 - 1, -(2**63)}
    for centre in random.integers(-(2**63), 2**63 - 1, 12):
        for n_bits in (1, 2, 3, 4, 4, 5, 6):
            flips = sum(1 << int(b) for b in random.choice(64, n_bits, replace=False))
            values |= {int(centre), int(np.int64(np.uint64(int(centre) % 2**64 ^ flips)))}
    # A large group around one value, chains that leave it, and one pair per cell of its own.
    centre = int(random.integers(0, 2**62))
    values |= {centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (7 << 40 if n % 9 == 0 else 0) for n, (a, b) in enumerate(random.integers(0, 62, (200, 2)))}
    for low in (0b1111, 0b11110000, 0b11111111):
        values |= {low << 20, (low << 20) ^ (1 << 50)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 2, 4):
        found = simhash.close_components(frame, most).collect()
        assert {r.node: r.component for r in found} == plain_components(values, most)
    with pytest.raises(ValueError):
        simhash.close_components(frame, 5)


def test_near_duplicate_groups_fold_copies_and_empty_texts(spark):
    story = " ".join(f"word{n}" for n in range(400))
    rows = [(3, story), (5, story.upper()), (4, None), (8, " "), (6, "other text"), (9, "Other\ttext")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {3: 3, 5: 3, 4: 4, 8: 4, 6: 6, 9: 6}
    assert {r.fingerprint for r in found if r.doc_id in (4, 8)} == {0}


def pieces_of(words, zero_bits):
    """Words in tuples that end where a word's hash has enough trailing zeros."""
    pieces = [[]]
    for word in words:
        pieces[-1].append(word)
        if xxh64_intdigest(word.encode(), 42) % 2**zero_bits == 0:
            pieces.append([])
    return [tuple(piece) for piece in pieces if piece]


def distance(a, b):
    """Edit distance between two lists of pieces."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(words, others):
    """Whether two lines are equal but for a word, or for two pieces with at most a quarter of the words."""
    scales = [{max(0, int(n).bit_length() - 4) for n in (len(x), int(len(x) * 0.9))} for x in (words, others)]
    for zero_bits in set.intersection(*scales):
        a, b = pieces_of(words, zero_bits), pieces_of(others, zero_bits)
        if zero_bits == 0:
            without_one = [{tuple(x), *(tuple(x[:i] + x[i + 1 :]) for i in range(len(x)))} for x in (a, b)]
            if without_one[0] & without_one[1]:
                return True
        elif all(sum(map(len, set(x) - set(y))) <= sum(map(len, x)) / 4 for x, y in ((a, b), (b, a))):
            if distance(a, b) <= 2:
                return True
    return False


def without_repeats(documents):
    """Plain comparison of every line with all earlier ones."""
    split = {key: [line.strip(" ").split(" ") for line in text.split("\n")] for key, text in documents}
    seen, kept = [], {}
    for key, text in sorted(documents):
        kept[key] = []
        for line, words in zip(text.split("\n"), split[key], strict=True):
            if len(words) < 5:
                kept[key].append(line)
                continue
            if not (words in seen or any(near(words, other) for other in seen)):
                kept[key].append(line)
            seen.append(words)
    return {key: "\n".join(left) for key, left in kept.items()}


def test_lines_with_scattered_edits_are_removed(spark):
    random = np.random.default_rng(4)
    vocabulary = np.array([f"w{n}" for n in range(3000)])
    rows = []
    for key in range(0, 80, 2):
        words = list(random.choice(vocabulary, random.integers(20, 300)))
        other = list(words)
        for _ in range(1 + key % 4 // 2):
            place = random.integers(0, len(other))
            other[place : place + random.integers(0, 2)] = random.choice(vocabulary, random.integers(0, 2))
        rows += [(key, " ".join(words)), (key + 1, " ".join(other))]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == without_repeats(rows)
    # Keys that 4 divides have one edit, in one case within a piece of over a quarter of the words; the others have two.
    removed = [sum(found[key + 1] == "" for key in range(first, 80, 4)) for first in (0, 2)]
    assert removed[0] >= 19 and removed[1] >= 10


def test_near_lines_may_start_and_end_differently(spark):
    random = np.random.default_rng(8)
    rows = []
    for key, n_words in enumerate([6, 8, 12, 40, 60, 90, 200]):
        words = [f"w{n}" for n in random.integers(0, 10**6, n_words)]
        rows += [(2 * key, " ".join(words)), (2 * key + 1, " ".join([*words[1:], "other"] if n_words < 16 else ["new", *words[1:-1], "other"]))]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == without_repeats(rows)
    assert sum(text == "" for text in found.values()) >= 5


def test_lines_near_a_later_one_with_the_same_half(spark):
    random = np.random.default_rng(9)
    rows = []
    for group in range(0, 120, 12):
        first, last, *others = ([f"w{n}" for n in random.integers(0, 10**6, 60)] for _ in range(6))
        texts = [first + others[0], others[1] + last, first + others[2], others[3] + last, first + last]
        for edits in ([30], [90], [20, 100], [10, 40], [70, 110]):
            edited = list(first + last)
            for place in edits:
                edited[place : place + random.integers(0, 2)] = ["new"] * random.integers(0, 2)
            texts.append(edited)
        rows += [(group + n, " ".join(text)) for n, text in enumerate(texts)]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == without_repeats(rows)
    assert sum(text == "" for text in found.values()) >= 25


def test_repeated_lines_agree_with_comparing_all(spark):
    random = np.random.default_rng(11)
    documents = []
    for key in range(60):
        text = [" ".join(random.choice(["a", "b"], random.integers(3, 13))) for _ in range(5)]
        documents.append((key, "\n".join([*text, "", " the same line in all documents "])))
    frame = spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, line_no int")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame).collect()}
    assert found == without_repeats(documents)


def test_repeated_lines_of_odd_rows(spark):
    rows = [(None, "one two three four five"), (1, None), (2, "one two three four five"), (3, "one two three four six"), (2, "one two three four five")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [
        (0, rows[0][1]), (1, ""), (2, rows[2][1]), (2, rows[2][1]), (3, ""),
    ]
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_neighbours_agree_with_comparing_all(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(600, 6)) * random.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(600), -scores))[:10]
        assert [got[query, n] for n in range(1, 11)] == expected.tolist()
    assert len(found) == 300


def test_equally_near_vectors_come_by_id_also_below_zero(spark):
    # 900 different vectors in three dimensions, most of them equally near to the query.
    random = np.random.default_rng(6)
    vectors = np.column_stack([np.where(np.arange(900) % 7 == 0, 0.3, 0.7), random.normal(size=(900, 2))])
    ids = random.permutation(900) - 450
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)] + [(1000, [1.0, 0.0, 0.0]), (None, [9.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id = 1000"), 30).orderBy("rank").collect()
    assert [r.vec_id for r in found] == sorted(int(i) for i, v in zip(ids, vectors) if v[0] == 0.7)[:30]
    assert neighbours.nearest_neighbours(frame.where("false"), frame, 5).count() == 0


def test_snapshots_of_conversations_collapse(spark):
    dialogue = [("user", "hi"), ("assistant", "hello <|im_end|>"), (None, None)]
    rows = [(1, n, *turn) for n, turn in enumerate(dialogue[:1])]
    rows += [(2, n, *turn) for n, turn in enumerate(dialogue)]
    rows += [(3, n + 5, *turn) for n, turn in enumerate(dialogue)]  # a copy with other turn numbers
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "bye"), (4, 1, "assistant", "bye"), (None, 0, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chats.format_chats(frame).collect()}
    assert set(found) == {2, 4}
    assert found[4] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n")
    assert found[2][1].count("<|im_end|>") == found[2][0] == 3
    assert chats.format_chats(frame.where("false")).count() == 0
