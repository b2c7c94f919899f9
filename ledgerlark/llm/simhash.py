"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints are linked when few bits differ. To find all links
without comparing all pairs, a fingerprint is cut into 32 segments of two bits
and embedded as the vector of its segments' bit counts. The Manhattan distance
of two such vectors is a lower bound of the number of differing bits. With at
most four differing bits, one half of the vector (16 segments) is at distance
two or less, so both fingerprints lie within one step of a common grid cell of
that half. An equal join on the cells in reach finds every candidate, and the
bits themselves decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlark.llm.components import connected_components
from ledgerlark.llm.tables import read_table, text_or_empty
from ledgerlark.session import shared_folder

HASH_SEED = 42
#: The range join over half vectors is complete up to this many differing bits.
MOST_BITS = 4


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def add_fingerprints(frame: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (long) of each whole text.

    Letters A-Z count as lower case and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; null, empty and blank
    texts get fingerprint zero.
    """

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x.as_py(), shingle_words) for x in texts), pa.int64())

    return frame.withColumn("fingerprint", of_texts.asNondeterministic()(text_or_empty(text)))


#: Bit counts of the 16 two-bit segments of half a fingerprint, each in the place of its segment.
SEGMENT_COUNTS = "bits - (shiftright(bits, 1) & 1431655765L)"
#: The cell itself, and every cell one step up or down in one of its 16 segments (counts 0 to 2).
CELLS_IN_REACH = """
    flatten(array(
        array(cell),
        transform(filter(sequence(0, 30, 2), s -> (shiftright(cell, s) & 3) < 2),
                  s -> cell + shiftleft(1L, s)),
        transform(filter(sequence(0, 30, 2), s -> (shiftright(cell, s) & 3) > 0),
                  s -> cell - shiftleft(1L, s))
    ))
"""


def cells_in_reach(fingerprints: DataFrame) -> DataFrame:
    """``fingerprints`` with the (half, cell) of every grid cell that a half's segment counts can step to."""
    halves = fingerprints.selectExpr(
        "*",
        """posexplode(array(fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32)))
           as (half, bits)""",
    ).selectExpr(*fingerprints.columns, "half", f"{SEGMENT_COUNTS} as cell")
    return halves.selectExpr(*fingerprints.columns, "half", f"explode({CELLS_IN_REACH}) as cell")


def close_components(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """(node, component) of distinct ``fingerprint`` values, linked within ``most_bits`` bits.

    Fingerprints without a link are left out. First each one is linked to the
    smallest of each of its cells, where they are close. That joins most of a
    large group, and the range join then only returns links between groups.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the range join covers up to {MOST_BITS} differing bits")
    close = f"bit_count(a ^ b) <= {int(most_bits)}"
    smallest = "min(fingerprint) over (partition by half, cell) as b"
    stars = cells_in_reach(fingerprints).selectExpr("fingerprint as a", smallest).where(f"a <> b and {close}")
    stars = stars.distinct().checkpoint()
    groups = connected_components(stars).withColumnRenamed("node", "fingerprint")
    grouped = fingerprints.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )
    reach = cells_in_reach(grouped)
    a, b = (reach.withColumnsRenamed({"fingerprint": x, "group": f"group_{x}"}) for x in "ab")
    between = a.join(b, ["half", "cell"]).where(f"a < b and group_a <> group_b and {close}").select("a", "b")
    return connected_components(stars.unionByName(between))


def near_duplicate_groups(
    frame: DataFrame, key: str = "doc_id", shingle_words: int = 4, most_bits: int = 4
) -> DataFrame:
    """(key, fingerprint, component_id) per row: rows linked directly or through others.

    ``component_id`` is the smallest key in the row's group. Rows with equal
    fingerprints are folded into one before the join, so a group of any number
    of copies costs one row there. Null and empty texts share one group. Rows
    with a null key are kept; they count as members but never name a group
    that has other keys.
    """
    shared_folder(frame.sparkSession)
    texts = frame.select(F.col(key).alias("id"), "text")
    prints = add_fingerprints(texts, shingle_words).select("id", "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    component = close_components(classes.select("fingerprint"), most_bits)
    named = (
        classes.join(component, classes.fingerprint == component.node, "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))"))
