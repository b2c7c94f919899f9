"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves. Per group (a language, say) leaves stand in the order of their
ids, and every eight consecutive nodes become one until one is left. These
subroots are joined to one root in the same way. Who holds a row, its proof and
the root can tell whether the row is the one the manifest was made of.

Nodes are labelled by level and place, and a parent's label is always later than
its children's. So one sweep in the order of labels is enough: a priority queue
hands each node the digests its children have sent ahead. A second sweep in
reverse hands each node the path from its parent to the root. Trees of any size
are swept in blocks of 8^4 neighbouring nodes, dealt out by Spark; the tops of
the blocks are the leaves of the next, far smaller, tier.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table
from ledgerlark.session import new_run_folder

#: Children of a node.
FAN = 8

#: A node of some tier: its tree, its place among the nodes of its level, and the levels above it.
NODE = "tree string, place long, digest string, height int"
#: How to get from a node to the root: digests to its left and right on each level.
PATH = "lefts array<string>, rights array<string>, subroot string, root string"
PROOF = "id {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def combined(digests: str) -> str:
    """Digest of concatenated digests."""
    return sha256(digests.encode()).hexdigest()


def sweep_up(places: list[int], digests: list[str], levels: int) -> tuple[str, dict]:
    """The digest ``levels`` above the given nodes, and every inner node's children.

    Children are listed by their parent's label (level, place), in sweep order.
    """
    if not levels:
        return digests[0], {}
    queue = [(1, place // FAN, place, digest) for place, digest in zip(places, digests)]
    heapq.heapify(queue)
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place = label = queue[0][:2]
        arrived = children[label] = []
        while queue and queue[0][:2] == label:
            arrived.append(heapq.heappop(queue)[3])
        digest = combined("".join(arrived))
        if level < levels:
            heapq.heappush(queue, (level + 1, place // FAN, place, digest))
    return digest, children


def sweep_down(children: dict, top: tuple) -> dict[int, tuple]:
    """Path of each node below the given labels, by place; ``top`` is that of the highest one.

    A path is (left siblings, right siblings, path of the parent), or () at the root.
    """
    paths = {}
    for level, place in reversed(children):
        path = paths.pop((level, place), top)
        arrived = children[level, place]
        for i in range(len(arrived)):
            step = ("".join(arrived[:i]), "".join(arrived[i + 1 :]), path)
            paths[level - 1, place * FAN + i] = step
    return {place: path for (_, place), path in paths.items()}


def steps(path: tuple) -> Iterator[tuple[str, str]]:
    """(left siblings, right siblings) from a node up to the root."""
    while path:
        left, right, path = path
        yield left, right


def folded(digest: str, path: tuple) -> str:
    """The root that a node's digest and its path lead to."""
    for left, right in steps(path):
        digest = combined(left + digest + right)
    return digest


def _block(nodes: pa.Table) -> tuple[list[int], list[str], int]:
    """Places, digests and levels to climb of one block's nodes, in order."""
    nodes = nodes.sort_by("place")
    return nodes["place"].to_pylist(), nodes["digest"].to_pylist(), nodes["levels"][0].as_py()


def in_blocks(nodes: DataFrame, most_levels: int) -> DataFrame:
    """Add ``block``, and the ``levels`` from its nodes up to its top."""
    return nodes.selectExpr(
        "*", f"place div {FAN**most_levels} as block", f"least(height, {most_levels}) as levels"
    )


def block_tops(blocks: DataFrame) -> DataFrame:
    """The tops of all blocks, as the nodes of the next tier."""

    def climb(key: tuple, nodes: pa.Table) -> pa.Table:
        digest, _ = sweep_up(*_block(nodes))
        tree, block = key
        height = nodes["height"][0].as_py() - nodes["levels"][0].as_py()
        return pa.table({"tree": [tree], "place": [block], "digest": [digest], "height": pa.array([height], pa.int32())})

    inner = blocks.select("tree", "place", "digest", "height", "block", "levels")
    return inner.groupBy("tree", "block").applyInArrow(climb, NODE)


def _paths_below(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, list[tuple]]:
    """One block's nodes in order, and the path of each, given that of the block's top."""
    nodes = nodes.sort_by("place")
    places, digests, levels = _block(nodes)
    top: tuple = ()
    given = above.to_pylist()[0]
    for left, right in zip(reversed(given["lefts"]), reversed(given["rights"])):
        top = (left, right, top)
    paths = sweep_down(sweep_up(places, digests, levels)[1], top) if levels else {places[0]: top}
    return nodes, [paths[place] for place in places]


def paths_down(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, PATH) of every node, given the same for the tops of its blocks."""

    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, paths = _paths_below(nodes, above)
        every = [list(steps(path)) for path in paths]
        texts = pa.list_(pa.string())
        columns = {
            "tree": nodes["tree"],
            "place": nodes["place"],
            "lefts": pa.array([[left for left, _ in path] for path in every], texts),
            "rights": pa.array([[right for _, right in path] for path in every], texts),
        }
        same = {name: pa.repeat(above[name][0], len(nodes)) for name in ("subroot", "root")}
        return pa.table(columns | same)

    return (
        blocks.select("tree", "place", "digest", "height", "block", "levels")
        .groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "place"))
        .applyInArrow(descend, f"tree string, place long, {PATH}")
    )


def proofs_down(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Each leaf's proof, and the root folded from its ``held`` digest, given the paths of the blocks' tops."""

    def descend(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, paths = _paths_below(leaves, above)
        proofs = (combined("".join(left + right for left, right in steps(path))) for path in paths)
        roots = (folded(held, path) for held, path in zip(leaves["held"].to_pylist(), paths))
        return pa.table({
            "id": leaves["id"],
            "leaf": leaves["digest"],
            "subroot": pa.repeat(above["subroot"][0], len(leaves)),
            "root": pa.repeat(above["root"][0], len(leaves)),
            "proof_sha256": pa.array(proofs, pa.string()),
            "folded_root": pa.array(roots, pa.string()),
        })

    return (
        leaves.groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "place"))
        .applyInArrow(descend, PROOF.format(key=leaves.schema["id"].dataType.simpleString()))
    )


def number_leaves(rows: DataFrame, order: list[str], store: str) -> DataFrame:
    """Add ``place`` (from 0 in ``order``, per ``tree``) and ``height``, that of the tree.

    The rows are stored in order, with their numbers in their slice. A slice's
    rows of one tree then only need the count of those in earlier slices, so no
    task ever holds a whole tree.
    """
    numbered = rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id())
    numbered.write.parquet(store)
    stored = rows.sparkSession.read.parquet(store).withColumn("slice", F.expr("shiftright(at, 33)"))
    runs = stored.groupBy("tree", "slice").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    offsets = runs.selectExpr(
        "tree",
        "slice",
        "sum(n) over (partition by tree order by slice) - n - start as shift",
        "sum(n) over (partition by tree) as size",
    )
    # Levels above the leaves: octal digits of the last leaf's place.
    height = "if(size = 1, 0, length(conv(size - 1, 10, 8)))"
    return stored.join(offsets, ["tree", "slice"]).selectExpr(
        *rows.columns, "at + shift as place", f"int({height}) as height"
    )


def build_tiers(leaves: DataFrame, block_levels: int, store: str) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of nodes below the tops of all trees, in blocks, and those tops."""
    tiers, nodes = [], leaves
    while True:
        tiers.append(in_blocks(nodes, block_levels))
        path = f"{store}/tier{len(tiers)}"
        block_tops(tiers[-1]).write.parquet(path)
        nodes = leaves.sparkSession.read.parquet(path)
        if not nodes.where("height > 0").head(1):
            return tiers, nodes


def prove_rows(leaves: DataFrame, block_levels: int = 4) -> DataFrame:
    """Proof and root of every leaf, given (tree, id, digest, held).

    ``tree`` names the leaf's group and is never null. ``digest`` is what the
    manifest is made of and ``held`` the digest of the row to be checked against
    it. Leaves stand in the order of their ids, null first; leaves that share an
    id in that of their digests. No leaves, no rows. ``block_levels`` sets how many
    nodes one task sweeps at a time. Returns (id, leaf, subroot, root,
    proof_sha256, folded_root).
    """
    folder = new_run_folder(leaves.sparkSession, "manifest")
    leaves.write.parquet(f"{folder}/digests")
    digests = leaves.sparkSession.read.parquet(f"{folder}/digests")
    numbered = number_leaves(digests, ["id", "digest", "held"], f"{folder}/leaves")
    tiers, subroots = build_tiers(numbered, block_levels, f"{folder}/trees")

    of_tree = subroots.selectExpr("'' as tree", "tree as member", "digest")
    members = number_leaves(of_tree, ["member"], f"{folder}/members")
    upper_tiers, root = build_tiers(members, block_levels, f"{folder}/forest")
    none = F.array().cast("array<string>")
    above = root.select(
        "tree", "place", none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    for nodes in reversed(upper_tiers):
        above = paths_down(nodes, above)
    named = members.select("place", "member", F.col("digest").alias("subroot"))
    above = above.drop("tree", "subroot").join(named, "place").select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", "subroot", "root"
    )
    for nodes in reversed(tiers[1:]):
        above = paths_down(nodes, above)
    return proofs_down(tiers[0], above)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as text after its byte count, nulls as a dash."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of every document against the manifest of all, by language.

    To show that changes are found, the text of about a third of the documents
    (by the checksum of the id) is lower-cased before it is checked.
    """
    documents = read_table(spark, tables, "documents")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    changed = F.translate("text", upper, upper.lower())
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    digest = row_digest(*others, F.col("text"))
    leaves = documents.select(
        # Sorts null before every language, the empty one included.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").alias("id"),
        digest.alias("digest"),
        F.when(tampered, row_digest(*others, changed)).otherwise(digest).alias("held"),
    )
    return prove_rows(leaves).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
