"""Removal of passages that documents with smaller ids already hold.

Every stretch of ``length`` bytes (a window) is the start of a suffix. Suffixes
are radix sorted from their first byte on, but no deeper than a window: those
still equal then are exactly the repeated windows.

A cluster can't move every suffix. So the first pass deals them out by their
anchor, the window's 16 bytes with the smallest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so they travel as one run.
Anchors are counted first, by hash alone, and only runs whose anchor several
documents hold are sent. Texts are handled in parts of some megabytes, which
send equal runs once: a passage that a third of all documents share costs one
run per part. The windows of an anchor that stands in very many documents are
dealt out one by one, by all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlark.llm.tables import read_table, text_or_empty

ANCHOR = 16
#: Bytes of text that are handled together.
PART_BYTES = 5_000_000
#: Below this size a part isn't worth a task of its own.
LEAST_PART_BYTES = 250_000
#: Windows hashed at a time, so that the work stays in the processor's cache.
HASHED_WINDOWS = 2**16
#: Odd multipliers that spread bits: the golden ratio, and the next odd digits of pi.
MIX, MIX_AGAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x243F6A8885A308D3)


def digits_at(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each place on as one number, in byte order ``<`` or ``>``."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).view(f"{order}u8")[:, 0]


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest hash of 16 bytes in it."""
    digits = digits_at(data, "<")
    hashes = digits[:-8] * MIX + digits[8:] * MIX_AGAIN
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    reach, span = length - ANCHOR + 1, 1
    while span * 2 <= reach:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    rest = reach - span
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, start, count) of the runs of windows with one anchor, in texts that end at ``ends``."""
    inside = np.ones(len(data), bool)
    start = 0
    for end in ends.tolist():
        inside[max(start, end - length + 1) : end] = False
        start = end
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(data) - length + 1, HASHED_WINDOWS):
        anchors = smallest_hashes(data[at : at + HASHED_WINDOWS + length - 1], length)
        here = inside[at : at + len(anchors)]
        changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (here[1:] != here[:-1])) + 1
        starts = np.concatenate([[0], changes])
        counts = np.diff(starts, append=len(anchors))
        starts, counts = starts[here[starts]], counts[here[starts]]
        found.append((anchors[starts], starts + at, counts))
    return tuple(np.concatenate(column) for column in zip(*found))


def anchor_codes(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket of each anchor in the upper half of a number, 32 bits of its hash in the lower."""
    mixed = anchors * MIX_AGAIN
    mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32) | mixed & np.uint64(2**32 - 1)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed."""
    return zstandard.compress(np.array(columns, np.int64).tobytes(), 1)


def unpack(packed: bytes, n_columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64).reshape(n_columns, -1)


def part_texts(texts: pa.Table) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Ids, joined texts and ends of the texts of one part, in an order that every reading gives."""
    texts = texts.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")])
    each = texts["text"].to_pylist()
    return texts["id"].to_numpy(), b"".join(each), np.cumsum([len(text) for text in each])


def per_bucket(codes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(bucket, where) for each bucket of sorted codes."""
    buckets = (codes >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(codes)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield int(buckets[start]), slice(start, end)


def as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


PACKED = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("packed", pa.binary())])
PASSAGES = PACKED.append(pa.field("passages", pa.binary()))
PACKED_SQL = "bucket long, part long, packed binary"


def count_anchors(texts: DataFrame, n_buckets: int, length: int) -> DataFrame:
    """Per part and bucket: its anchors, and how many documents of the part hold each."""

    def count(key: tuple, texts: pa.Table) -> pa.Table:
        _, joined, ends = part_texts(texts)
        anchors, starts, _ = anchored_runs(np.frombuffer(joined, np.uint8), ends, length)
        codes, documents = anchor_codes(anchors, n_buckets), np.searchsorted(ends, starts, "right")
        order = np.lexsort((documents, codes))
        codes, documents = codes[order], documents[order]
        new_code = np.diff(codes, prepend=codes[:1] + np.uint64(1)) != 0
        new_pair = new_code | (np.diff(documents, prepend=-1) != 0)
        first = np.flatnonzero(new_code)
        holders = np.add.reduceat(new_pair, first, dtype=np.int64) if len(first) else first
        codes, part = codes[first], key[0].as_py()
        low = codes & np.uint64(2**32 - 1)
        rows = [(bucket, part, pack(low[at], holders[at])) for bucket, at in per_bucket(codes)]
        return as_table(rows, PACKED)

    return texts.groupBy("part").applyInArrow(count, PACKED_SQL)


def shared_anchors(counted: DataFrame, crowd: int) -> DataFrame:
    """The anchors of each part that several documents hold, and whether ``crowd`` or more do."""

    def share(key: tuple, parts: pa.Table) -> pa.Table:
        columns = [unpack(packed, 2) for packed in parts["packed"].to_pylist()]
        anchors, holders = np.concatenate(columns, axis=1)
        known, place = np.unique(anchors, return_inverse=True)
        total = np.bincount(place, holders, len(known))
        rows = []
        for part, (anchors, _) in zip(parts["part"].to_pylist(), columns):
            n_holders = total[np.searchsorted(known, anchors)]
            kept = n_holders > 1
            if kept.any():
                rows.append((key[0].as_py(), part, pack(anchors[kept], n_holders[kept] >= crowd)))
        return as_table(rows, PACKED)

    return counted.groupBy("bucket").applyInArrow(share, PACKED_SQL)


def repeated_in_part(ids: list[int], passages: list[bytes]) -> np.ndarray:
    """Which passages an owner with a smaller id also has, as a whole."""
    first: dict[bytes, int] = {}
    for owner, passage in zip(ids, passages):
        if first.setdefault(passage, owner) > owner:
            first[passage] = owner
    return np.fromiter((first[p] < owner for owner, p in zip(ids, passages)), bool, len(ids))


def deal_runs(texts: DataFrame, shared: DataFrame, n_buckets: int, length: int) -> DataFrame:
    """Runs of windows whose anchors are shared, by bucket; equal ones once per part.

    What a part finds repeated by itself goes to a bucket of its own (below zero),
    as ranges of bytes and without passages.
    """

    def deal(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(shared):
            return as_table([], PASSAGES)
        part = shared["part"][0].as_py()
        ids, joined, ends = part_texts(texts)
        anchors, starts, counts = anchored_runs(np.frombuffer(joined, np.uint8), ends, length)
        codes = anchor_codes(anchors, n_buckets)
        wanted, crowded = [], []
        for bucket, packed in zip(shared["bucket"].to_pylist(), shared["packed"].to_pylist()):
            anchor, is_crowded = unpack(packed, 2)
            wanted.append(anchor.astype(np.uint64) | np.uint64(bucket << 32))
            crowded.append(is_crowded > 0)
        wanted, crowded = np.concatenate(wanted), np.concatenate(crowded)
        order = np.argsort(wanted)
        wanted, crowded = wanted[order], crowded[order]
        place = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
        sent = wanted[place] == codes
        alone = sent & crowded[place]
        single = np.repeat(starts[alone], counts[alone]) + _steps(counts[alone])
        together = sent & ~alone
        starts = np.concatenate([starts[together], single])
        counts = np.concatenate([counts[together], np.ones(len(single), np.int64)])
        codes = np.concatenate([codes[together], np.zeros(len(single), np.uint64)])

        owners = ids[np.searchsorted(ends, starts, "right")]
        passages = [joined[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())]
        known = repeated_in_part(owners.tolist(), passages)
        rows = [(-1 - part, part, pack(starts[known], (starts + counts + length - 1)[known]), None)]
        left = np.flatnonzero(~known)
        for i in left[codes[left] == 0].tolist():
            codes[i] = xxh64_intdigest(passages[i]) % n_buckets << 32
        left = left[np.argsort(codes[left] >> np.uint64(32), kind="stable")]
        for bucket, at in per_bucket(codes[left]):
            runs = left[at]
            text = zstandard.compress(b"".join(passages[i] for i in runs.tolist()), 1)
            rows.append((bucket, part, pack(owners[runs], starts[runs], counts[runs]), text))
        return as_table(rows, PASSAGES)

    grouped = texts.groupBy("part").cogroup(shared.groupBy("part"))
    return grouped.applyInArrow(deal, f"{PACKED_SQL}, passages binary")


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def repeated_windows(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Which windows also start in a text of an owner with a smaller id.

    Radix sort by eight bytes a pass, most significant first. After each pass
    only groups with several owners go on, and ``length`` bytes are the depth limit.
    """
    digits = digits_at(data, ">")
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        digit = digits[starts[left] + min(depth, length - 8)].astype(np.uint64)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        first = np.flatnonzero(new)
        if not len(first):
            break
        owner, group = owners[left], np.cumsum(new) - 1
        lowest = np.minimum.reduceat(owner, first)
        several = (lowest < np.maximum.reduceat(owner, first))[group]
        left, group = left[several], group[several]
    repeated = np.zeros(len(starts), bool)
    if len(left):
        repeated[left] = owners[left] > lowest[group]
    return repeated


def sort_runs(dealt: DataFrame, length: int) -> DataFrame:
    """(part, packed): ranges of bytes that repeat those of documents with smaller ids."""
    schema = pa.schema([("part", pa.int64()), ("packed", pa.binary())])

    def find(key: tuple, runs: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return runs.select(["part", "packed"])
        columns = [unpack(packed, 3) for packed in runs["packed"].to_pylist()]
        part = np.repeat(runs["part"].to_numpy(), [c.shape[1] for c in columns])
        owners, starts, counts = np.concatenate(columns, axis=1)
        text = b"".join(map(zstandard.decompress, runs["passages"].to_pylist()))
        ends = np.cumsum(counts + length - 1)
        places = ends - counts - length + 1
        passages = [text[a:b] for a, b in zip(places.tolist(), ends.tolist())]
        whole = repeated_in_part(owners.tolist(), passages)

        # Only the first owner's passages can still hold windows of others.
        first = np.flatnonzero(~whole)
        step, run = _steps(counts[first]), np.repeat(first, counts[first])
        hit = repeated_windows(np.frombuffer(text, np.uint8), places[run] + step, owners[run], length)
        begins = hit & ~np.concatenate([[False], hit[:-1] & (run[1:] == run[:-1])])
        stops = hit & ~np.concatenate([hit[1:] & (run[1:] == run[:-1]), [False]])
        part = np.concatenate([part[whole], part[run[begins]]])
        start = np.concatenate([starts[whole], (starts[run] + step)[begins]])
        end = np.concatenate([(starts + counts)[whole], (starts[run] + step + 1)[stops]]) + length - 1
        order = np.argsort(part, kind="stable")
        part, start, end = part[order], start[order], end[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        rows = [(int(part[a]), pack(start[a:b], end[a:b])) for a, b in zip(cuts, cuts[1:]) if a < b]
        return as_table(rows, schema)

    return dealt.groupBy("bucket").applyInArrow(find, "part long, packed binary")


def cut_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every text."""
    names = ["id", "n_bytes", "n_removed", "n_spans"]
    schema = pa.schema([*((name, pa.int64()) for name in names), ("kept", pa.binary())])

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, joined, ends = part_texts(texts)
        sizes = np.diff(ends, prepend=0)
        ranges = [unpack(packed, 2) for packed in repeated["packed"].to_pylist()]
        start, end = np.concatenate([np.empty((2, 0), np.int64), *ranges], axis=1)
        order = np.argsort(start)
        start, reached = start[order], np.maximum.accumulate(end[order])
        owner = np.searchsorted(ends, start, "right")
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] > reached[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        start, owner = start[first], owner[first]
        end = reached[np.append(first[1:], len(new)) - 1] if len(first) else start
        removed = np.bincount(owner, end - start, len(ids)).astype(np.int64)
        spans = np.bincount(owner, minlength=len(ids))
        kept, at, nth = [], 0, np.concatenate([[0], np.cumsum(spans)]).tolist()
        start, end = start.tolist(), end.tolist()
        for i, stop in enumerate(ends.tolist()):
            left = []
            for n in range(nth[i], nth[i + 1]):
                left.append(joined[at : start[n]])
                at = end[n]
            left.append(joined[at:stop])
            kept.append(b"".join(left))
            at = stop
        return pa.table([ids, sizes, removed, spans, pa.array(kept, pa.binary())], schema=schema)

    grouped = texts.groupBy("part").cogroup(repeated.groupBy("part"))
    return grouped.applyInArrow(cut, ", ".join(f"{name} long" for name in names) + ", kept binary")


def drop_repeated_passages(
    frame: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, crowd: int = 2_000
) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) per row: its text without repeated passages.

    A byte of the UTF-8 text is removed when it lies in a stretch of ``length``
    bytes that also starts in a row with a smaller key. Whole input texts are
    compared, whatever is removed from them. ``kept`` holds the bytes that stay,
    ``n_spans`` counts the stretches removed. The key is a whole number. Rows
    that share one don't remove each other's text; rows without a key are kept
    whole and remove nothing. A null text counts as empty. From ``crowd`` rows
    on, windows with a common anchor are no longer compared in one task.
    """
    if length < ANCHOR:
        raise ValueError(f"passages have {ANCHOR} bytes or more")
    spark = frame.sparkSession
    rows = frame.select(F.col(key).cast("long").alias("id"), text_or_empty(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = 1 + max(size // PART_BYTES, min(tasks, size // LEAST_PART_BYTES))
    # The texts are shuffled once: all three steps below read them from the same exchange.
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts))
    texts = rows.where("id is not null").select(part.alias("part"), "id", "text")
    shared = shared_anchors(count_anchors(texts, n_parts, length), crowd)
    repeated = sort_runs(deal_runs(texts, shared, n_parts, length), length)
    untouched = rows.where("id is null").selectExpr(
        "id", "bigint(octet_length(text)) as n_bytes", "0L as n_removed", "0L as n_spans", "text as kept"
    )
    return cut_texts(texts, repeated).unionByName(untouched).withColumnRenamed("id", key)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its size, what was removed as repeated, and a digest of what is left."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    cut = drop_repeated_passages(documents)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
