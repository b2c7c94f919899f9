"""Merkle manifests. All rows are made up for the tests."""

import zlib
from hashlib import sha256

import pytest

from ledgerlark.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, siblings, members):
    """Digest over ``nodes``, adding the siblings met on the way to each member's list."""
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    siblings[member] += [nodes[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    """{doc_id: (leaf, subroot, root, proof_sha256)}, one tree after the other."""
    siblings, subroots, groups = {row[0]: [] for row in rows}, {}, {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        ids = [row[0] for row in groups[lang]]
        subroots[lang] = climb([leaf(row) for row in groups[lang]], siblings, [[i] for i in ids])
    ids = [[row[0] for row in groups[lang]] for lang in order]
    root = climb([subroots[lang] for lang in order], siblings, ids)
    return {r[0]: (leaf(r), subroots[r[2]], root, digest("".join(siblings[r[0]]))) for r in rows}


def test_manifest_equals_a_plain_tree(spark, scratch):
    sizes = {"en": 130, "": 1, None: 9, "de": 8, "￿": 64, "\U0001f600": 65, **{f"x{n}": 1 for n in range(6)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = ["Ab C", None, "", "é\n", "plain", "Z" * 5000]
    rows = [(i * 7 % 1009 - 20, None if i % 5 else f"S{i}", lang, i, texts[i % 6]) for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_manifest(spark, scratch).collect()}
    expected = plain_manifest(rows)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in found.items()} == expected
    for key, _, _, _, text in rows:
        changed = zlib.crc32(str(key).encode()) % 3 == 0 and text not in (None, "", "é\n", "plain")
        assert found[key].verified is not changed
        assert (found[key].folded_root == found[key].root) is not changed


@pytest.mark.parametrize("n", [8, 9, 64, 65, 130])
def test_trees_of_many_blocks_equal_those_of_one(spark, n):
    rows = [("a", i, digest(str(i)), digest(str(i))) for i in range(n)]
    leaves = spark.createDataFrame([*rows, ("b", 0, "d", "d")], "tree string, id long, digest string, held string")
    one, many = (sorted(manifest.prove_rows(leaves, levels).collect()) for levels in (5, 1))
    assert one == many and all(r.folded_root == r.root for r in many)


def test_manifest_of_one_row_and_of_none(spark):
    schema = "tree string, id string, digest string, held string"
    (only,) = manifest.prove_rows(spark.createDataFrame([("a", None, "d1", "d1")], schema)).collect()
    assert tuple(only) == (None, "d1", "d1", "d1", digest(""), "d1")
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0


def test_rows_that_share_an_id_each_get_a_proof(spark):
    schema = "tree string, id long, digest string, held string"
    rows = [("a", 1, "d2", "d2"), ("a", 1, "d1", "d1"), ("a", 1, "d1", "other")]
    found = manifest.prove_rows(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.leaf for r in found) == ["d1", "d1", "d2"]
    assert {r.root for r in found} == {digest("d1d1d2")}
    assert sum(r.folded_root == r.root for r in found) == 2
