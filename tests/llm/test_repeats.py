"""Removal of repeated passages. All texts are made up for the tests."""

import numpy as np
import pytest

from ledgerlark.llm import repeats


def plain_cut(rows, length):
    """[(id, n_bytes, n_removed, n_spans, kept)], comparing every window of every text."""
    first = {}
    data = [(key, (text or "").encode()) for key, text in rows]
    for key, text in data:
        for i in range(len(text) - length + 1) if key is not None else ():
            window = text[i : i + length]
            first[window] = min(first.get(window, key), key)
    found = []
    for key, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1) if key is not None else ():
            if first[text[i : i + length]] < key:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((key, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return found


def made_up_texts(seed, n):
    """Texts put together from common passages, letters of a small alphabet and each other's ends."""
    random = np.random.default_rng(seed)

    def noise(size):
        return "".join(random.choice(list("ab é"), size))

    passages = [noise(int(size)) for size in random.integers(10, 200, 12)] + ["a" * 90, "ab" * 60]
    texts = [None, "", "a", noise(49), noise(50), "a" * 3000]
    while len(texts) < n:
        pieces = [passages[i] for i in random.integers(0, len(passages), random.integers(0, 5))]
        copied = texts[random.integers(0, len(texts))] or ""
        pieces += [noise(random.integers(0, 60)), copied[random.integers(0, len(copied) + 1) :]]
        texts.append("".join(pieces[i] for i in random.permutation(len(pieces))))
    return texts


@pytest.mark.parametrize(("length", "crowd"), [(50, 2_000), (50, 3), (16, 2_000), (23, 10)])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "LEAST_PART_BYTES", 5_000)
    texts = made_up_texts(length + crowd, 150)
    keys = np.random.default_rng(1).permutation(len(texts)) * 5 - 70
    rows = [(int(key), text) for key, text in zip(keys, texts)]
    rows += [(None, texts[-1]), (None, texts[-1]), (3, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id int, text string, part string, id int")
    found = repeats.drop_repeated_passages(frame.repartition(3), length=length, crowd=crowd)
    by_row = sorted(repr((*row[:4], bytes(row.kept))) for row in found.collect())
    assert by_row == sorted(map(repr, plain_cut(rows, length)))


def test_a_passage_is_found_wherever_it_stands(spark, scratch):
    passage = "".join(np.random.default_rng(2).choice(list("abcdefgh "), 50))
    rows = [(9, f"x{passage}"), (4, f"{'y' * 70_000}{passage}zz"), (5, passage), (6, passage[1:]), (7, passage.upper())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in repeats.documents_without_repeated_passages(spark, scratch).collect()}
    assert {k: (r.n_removed, r.n_spans) for k, r in found.items()} == {9: (50, 1), 4: (0, 0), 5: (50, 1), 6: (0, 0), 7: (0, 0)}
    assert found[5].kept_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_rows_and_too_short_passages(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.drop_repeated_passages(empty).count() == 0
    with pytest.raises(ValueError):
        repeats.drop_repeated_passages(empty, length=15)
