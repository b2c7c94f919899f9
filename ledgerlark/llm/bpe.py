"""Byte-level BPE encoding and decoding of whole documents.

The rank file of a byte-level vocabulary is turned into a sentencepiece BPE
model: every token becomes a piece spelled with one character per byte, scored
by its negative rank, under identity normalisation. The merge order is then
that of the ranks, so each pre-token gets the ids the vocabulary defines.
Token ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlark.llm.tables import read_table, text_or_empty

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Byte b is spelled as the character FIRST_CHAR + b; none of these is white space.
FIRST_CHAR = 0x100
#: A byte that UTF-8 never uses, to spell many pre-tokens at once.
GAP = b"\xff"
#: Pre-tokens a Python worker remembers before it starts afresh.
MEMORY_ENTRIES = 100_000
#: Characters of text that are split before their new pre-tokens are worked out.
GROUP_CHARS = 500_000


def parse_ranks(rank_file: bytes) -> list[bytes]:
    """Token bytes by id, from lines of base64 token and rank."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(by_rank) != list(range(len(by_rank))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    return [by_rank[i] for i in range(len(by_rank))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a small integer or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    wire, size = (0, value) if isinstance(value, int) else (2, len(value))
    varint = bytearray()
    while size > 127:
        varint.append(size & 127 | 128)
        size >>= 7
    varint.append(size)
    return bytes([number << 3 | wire]) + bytes(varint) + (value if wire else b"")


def spell(data: bytes) -> str:
    """Bytes as the characters that the model's pieces are written in."""
    return (np.frombuffer(data, np.uint8) + np.uint16(FIRST_CHAR)).tobytes().decode("utf-16-le")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the token ids."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, spell(token).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, token in enumerate(tokens)
    ]
    # The format needs a piece for unknown characters; all 256 bytes are known, so it never occurs.
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes with one vocabulary, remembering pre-tokens it has met."""

    def __init__(self, rank_file: bytes):
        self.tokens = parse_ranks(rank_file)
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Work out the ids of pre-tokens, in one call of the model."""
        spelled = spell(GAP.join(word.encode() for word in words)).split(spell(GAP))
        found = self.model.encode(spelled, num_threads=1)
        self.known.update(zip(words, (array("I", ids).tobytes() for ids in found)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; texts given together share one call of the model."""
        split = [self.split(text) for text in texts]
        if len(self.known) >= MEMORY_ENTRIES:
            self.known.clear()
        if new := list(set().union(*split).difference(self.known)):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def joined_tokens(tokens: list[bytes], ids: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def in_groups(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of ``most`` characters or a single longer text."""
    group, size = [], 0
    for text in map(pa.StringScalar.as_py, texts):
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def token_bytes(rank_file: bytes) -> list[bytes]:
    """The inverse mapping, all that decoding needs."""
    return parse_ranks(rank_file)


def load_rank_file(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(frame: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit integers).

    Every whole text is encoded, special-token strings as ordinary text. A null
    or empty text gets no ids. An existing ``token_ids`` column is replaced;
    repeated rows are encoded alike. A vocabulary is a few MB and travels with
    the task.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(rank_file)
        groups = in_groups(texts, GROUP_CHARS)
        return pa.array((ids for group in groups for ids in own.encode(group)), pa.binary())

    return frame.withColumn("token_ids", encode.asNondeterministic()(text_or_empty(text)))


def decode_ids(frame: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the ids of each row stand for.

    Null ids decode to no bytes. Any prefix of ids can be decoded, so the bytes
    need not be whole UTF-8.
    """

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = token_bytes(rank_file)
        return pa.array((joined_tokens(tokens, ids.as_py()) for ids in column), pa.binary())

    known = F.coalesce(F.col(ids), F.lit(b""))
    return frame.withColumn("decoded", decode.asNondeterministic()(known))


def encode_and_decode(frame: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, as :func:`encode_texts` and :func:`decode_ids` do.

    Both are worked out in one Python process per task, a few texts at a time.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        own, ids, decoded = encoder(rank_file), [], []
        for group in in_groups(texts, GROUP_CHARS):
            encoded = own.encode(group)
            ids.append(pa.array(encoded, pa.binary()))
            decoded.append(pa.array((joined_tokens(own.tokens, i) for i in encoded), pa.binary()))
        columns = [pa.chunked_array(chunks, pa.binary()).combine_chunks() for chunks in (ids, decoded)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    others = [c for c in frame.columns if c not in ("token_ids", "decoded")]
    both = round_trip.asNondeterministic()(text_or_empty(text)).alias("_both")
    return frame.select(*others, both).select(*others, "_both.*")


def token_count(ids: str = "token_ids"):
    """Number of ids in a binary ids column."""
    return F.expr(f"cast(octet_length({ids}) div 4 as bigint)")


def document_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the decoded bytes.

    Equal decoded digests before and after a change of vocabulary or library
    show that nothing was lost; equal id digests show that nothing moved.
    """
    rank_file = load_rank_file()
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return encode_and_decode(documents, rank_file).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
