"""Benchmark passages in training documents, also when slightly edited.

If a passage stands in a document with at most k edits, the two share at least
(length - q + 1) - k * q character q-grams (the q-gram lemma), on diagonals no
more than k apart. So shared q-grams are counted in overlapping diagonal bands,
and a band with enough of them is verified by an alignment within the band.
Passages shorter than a q-gram must stand in the text unedited, as whole words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table, text_or_empty

Q = 8
#: Edits allowed per character of a passage.
EDIT_SHARE = 0.1
#: Characters of passages that travel to the tasks at once; a larger benchmark takes more passes.
BLOCK_CHARS = 4_000_000
#: Bits of a q-gram's hash that a first, coarse lookup uses.
COARSE_BITS = 22

FOUND = "array<struct<item:int,edits:int,start:int,end:int>>"
#: First and last characters of scripts that put no spaces between words: Thai to Burmese, Khmer, and
#: Chinese and Japanese.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
LEAKS = pa.list_(pa.struct([(name, pa.int32()) for name in ("item", "edits", "start", "end")]))


def folded(text: str) -> np.ndarray:
    """Code points with A-Z as small letters and white space as spaces, one for each character."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    codes[(codes - 65) < 26] += 32
    codes[(codes - 9) < 5] = 32
    return codes


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of eight characters, built from runs of two and four."""
    hashes = codes
    for width, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (4, 0xC2B2AE3D)):
        hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
    return hashes * np.uint32(0x27D4EB2F)


def joins_words(code: int) -> bool:
    """Whether a character forms one word with a letter or digit beside it."""
    return chr(code).isalnum() and not any(low <= code <= high for low, high in UNSPACED)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` characters."""
    hashes = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for at in range(length if len(hashes) else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(hashes)]
    return hashes


def exact_place(passage: np.ndarray, codes: np.ndarray, low: int, width: int) -> int:
    """Where a passage stands unedited on the given diagonals, or -1."""
    start = max(0, low)
    part, sought = codes[start : max(0, low + width - 1 + len(passage))].tobytes(), passage.tobytes()
    at = part.find(sought)
    while at % 4 and at >= 0:
        at = part.find(sought, at + 1)
    return start + at // 4 if at >= 0 else -1


def align(passage: np.ndarray, codes: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits of a whole passage against any part of ``codes``, and where that part ends.

    Only diagonals (place in the text minus place in the passage) from ``low``
    on, ``width`` of them, are looked at.
    """
    steps = np.arange(width)
    padded = np.zeros(len(passage) + width, np.uint32)  # code 0 matches no character of a passage
    start, end = max(0, low), min(len(codes), low + len(padded))
    padded[start - low : end - low] = codes[start:end]
    edits = np.zeros(width, np.int64)
    for at, code in enumerate(passage):
        best = edits + (padded[at : at + width] != code)
        best[:-1] = np.minimum(best[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(best - steps) + steps
    last = int(edits.argmin())
    return int(edits[last]), low + last + len(passage)


class Passages:
    """The q-grams of a block of passages, to search documents for."""

    def __init__(self, texts: tuple[str, ...]):
        self.codes = [folded(text) for text in texts]
        self.short = self.short_passages()
        grams = [gram_hashes(codes) if len(codes) >= Q else codes[:0] for codes in self.codes]
        sizes = np.array([len(codes) for codes in self.codes])
        self.most_edits = np.minimum((sizes * EDIT_SHARE).astype(int), (sizes - Q) // Q)
        self.least_shared = sizes - Q + 1 - self.most_edits * Q
        self.step = self.most_edits + 1
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known, self.first = np.unique(hashes[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(hashes)))
        self.coarse = np.zeros(1 << COARSE_BITS, bool)
        self.coarse[self.known >> np.uint32(32 - COARSE_BITS)] = True

    def short_passages(self) -> dict[int, tuple[np.ndarray, dict[int, list[int]]]]:
        """By length, the sorted hashes of passages shorter than a q-gram, and the items of each hash."""
        short: dict[int, dict[int, list[int]]] = {}
        for item, codes in enumerate(self.codes):
            if len(codes) < Q:
                name = int(run_hashes(codes, len(codes))[0])
                short.setdefault(len(codes), {}).setdefault(name, []).append(item)
        return {length: (np.array(sorted(items), np.uint64), items) for length, items in short.items()}

    def whole_words(self, codes: np.ndarray) -> dict[int, tuple[int, int]]:
        """(0, end) by item of the short passages that stand in a text as whole words, at their first place."""
        found: dict[int, tuple[int, int]] = {}
        for length, (known, items) in self.short.items():
            hashes = run_hashes(codes, length)
            near = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)]
            for at in np.flatnonzero(near == hashes).tolist():
                end = at + length
                if any(joins_words(codes[n - 1]) and joins_words(codes[n]) for n in (at, end) if 0 < n < len(codes)):
                    continue
                for item in items[int(hashes[at])]:
                    if item not in found and np.array_equal(self.codes[item], codes[at:end]):
                        found[item] = (0, end)
        return found

    def bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(item, band) with enough shared q-grams. Band b covers steps b and b + 1 of diagonals."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.coarse[hashes >> np.uint32(32 - COARSE_BITS)])
        found = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[found] == hashes[at]
        at, found = at[same], found[same]
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place = self.item[entry], self.place[entry]
        step = (np.repeat(at, count) - place) // self.step[item]
        keys, shared = np.unique(item * (1 << 32) + step + (1 << 31), return_counts=True)
        # A band that starts in an empty step holds no more than the one after it.
        shared[:-1] += np.where(np.diff(keys) == 1, shared[1:], 0)
        enough = keys[shared >= self.least_shared[keys >> 32]]
        bands = zip((enough >> 32).tolist(), ((enough & 0xFFFFFFFF) - (1 << 31)).tolist(), strict=True)
        # A text that repeats itself meets the same q-gram of a passage again and again; it counts once.
        return [
            (i, band)
            for i, band in bands
            if len(np.unique(place[(item == i) & ((step == band) | (step == band + 1))])) >= self.least_shared[i]
        ]

    def search(self, text: str) -> list[dict[str, int]]:
        """The passages in a text, each with its best place."""
        codes = folded(text)
        best = self.whole_words(codes)
        for item, band in self.bands(codes) if len(codes) >= Q and len(self.known) else ():
            step = int(self.step[item])
            passage, diagonals = self.codes[item], (band * step, 2 * step)
            if best.get(item, (1, 0))[0] == 0:
                continue
            if (start := exact_place(passage, codes, *diagonals)) >= 0:
                best[item] = (0, start + len(passage))
                continue
            edits, end = align(passage, codes, *diagonals)
            if edits <= self.most_edits[item]:
                best[item] = min(best.get(item, (edits, end)), (edits, end))
        return [self.placed(codes, item, *place) for item, place in sorted(best.items())]

    def placed(self, codes: np.ndarray, item: int, edits: int, end: int) -> dict[str, int]:
        """A passage's start follows from aligning both backwards from the end."""
        passage, length = self.codes[item], len(self.codes[item])
        if edits:
            most = int(self.most_edits[item])
            _, length = align(passage[::-1], codes[:end][::-1], -most, 2 * most + 1)
        return {"item": item, "edits": edits, "start": max(0, end - length), "end": min(end, len(codes))}


@lru_cache(maxsize=1)
def passages(texts: tuple[str, ...]) -> Passages:
    """One search index per block and Python worker."""
    return Passages(texts)


def searcher(texts: Broadcast) -> Callable[[str], Column]:
    """A function of a text column that lists the given passages in it."""

    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        index = passages(texts.value)
        return pa.array([index.search(x.as_py()) for x in column], LEAKS)

    return search


def benchmark_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The passages that are not blank, in blocks of bounded size."""
    items = benchmark.select("item_id", F.trim(text_or_empty("text")).alias("text")).where(F.col("text").rlike(r"\S"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = -(-chars // BLOCK_CHARS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, n_blocks)))
    return [items.where(block == number) for number in range(n_blocks)]


def find_leaks(frame: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, edits, start_char, end_char): every benchmark passage in every text.

    A passage counts when at most a tenth of its characters were edited; each
    one is reported once per row, at its best place. Case and kind of white
    space don't matter. Passages under eight characters count as whole words only,
    wherever the script has spaces between words. Null texts, on either side, hold nothing; an
    empty benchmark finds nothing. Repeated rows are reported alike.
    """
    texts = frame.select(key, text_or_empty("text").alias("text"))
    schema = "item_id " + benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for block in benchmark_blocks(benchmark):
        items = sorted(block.collect(), key=lambda x: (x.text, str(x.item_id)))
        searched = frame.sparkSession.sparkContext.broadcast(tuple(x.text for x in items))
        names = frame.sparkSession.createDataFrame([(n, x.item_id) for n, x in enumerate(items)], f"item int, {schema}")
        leaks = (
            texts.select(key, F.inline(searcher(searched)("text")))
            .join(F.broadcast(names), "item")
            .select(key, "item_id", "edits", F.col("start").alias("start_char"), F.col("end").alias("end_char"))
        )
        found = leaks if found is None else found.union(leaks)
    if found is None:
        types = [frame.schema[key].dataType, benchmark.schema["item_id"].dataType]
        ids = ", ".join(f"`{n}` {t.simpleString()}" for n, t in zip((key, "item_id"), types, strict=True))
        return frame.sparkSession.createDataFrame([], f"{ids}, edits int, start_char int, end_char int")
    return found


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return find_leaks(documents, read_table(spark, tables, "benchmark"))
