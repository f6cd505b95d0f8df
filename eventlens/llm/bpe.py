"""Byte-level BPE over Spark rows, encoded and decoded by tree reduction.

A text is halved down to short leaves; neighbours are then joined on the way
up. A join re-encodes only a window around the border. The window grows until
each side ends where a new piece of the split pattern must start whatever
stands around it, so the tokens outside the window are proven final. The time
for a long text grows with its length, and any grouping of the joins gives
the same ids.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare
from eventlens.llm.textrows import pieces

# Split pattern of the vocabulary's tokenizer: each match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048  # characters, or ids when decoding
WINDOW = 16  # characters on each side of a border at first


class TreeCodec:
    """Encoder and decoder for one vocabulary of byte-level ranks."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pieces = {rank: token for token, rank in ranks.items()}
        self.names = {rank: str(rank) for rank in self.pieces}
        self.leaf = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text, as one pass over it would give."""
        return self._encode(text, 0, len(text)) if text else []

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= LEAF:
            return self.leaf(text[low:high])
        middle = (low + high) // 2
        return self._join(text, low, middle, high, self._encode(text, low, middle), self._encode(text, middle, high))

    def _join(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int]:
        start, end = _settled(text, middle, low, -1), _settled(text, middle, high, 1)
        if start == end:
            return left + right
        keep, size = len(left), len(text[start:middle].encode())
        while size > 0:
            keep -= 1
            size -= len(self.pieces[left[keep]])
        skip, rest = 0, len(text[middle:end].encode())
        while rest > 0:
            rest -= len(self.pieces[right[skip]])
            skip += 1
        return left[:keep] + self.leaf(text[start:end]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, joined up a tree of halves."""
        if len(ids) <= LEAF:
            return b"".join(map(self.pieces.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _settled(text: str, middle: int, limit: int, step: int) -> int:
    """The nearest place from ``middle`` towards ``limit`` where a piece must start; else ``limit``.

    White space that follows another character starts a piece in every
    context: no piece goes on from other characters into white space, and no
    choice before that place looks past it. The searched window doubles.
    """
    width = WINDOW
    while True:
        edge = max(limit, middle - width) if step < 0 else min(limit, middle + width)
        places = range(middle, edge, -1) if step < 0 else range(middle, edge)
        for at in places:
            if text[at].isspace() and not text[at - 1].isspace():
                return at
        if edge == limit:
            return limit
        middle, width = edge, width * 2


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> TreeCodec:
    return TreeCodec(rank_file)


def _column_encoder(rank_file: bytes, text_column: str, keep_ids: bool):
    def run(batches):
        codec = _codec(rank_file)
        for batch in pieces(batches, text_column):
            counts, digests, decoded, lists = [], [], [], []
            for text in batch.column(text_column):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                if keep_ids:
                    lists.append(pa.array(ids, pa.int32()))
                else:
                    digests.append(hashlib.sha256(" ".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            rest = [c for c in batch.schema.names if c != text_column or keep_ids]
            made = {"n_tokens": pa.array(counts, pa.int64())}
            if keep_ids:
                made["token_ids"] = pa.array([x.to_numpy() for x in lists], pa.list_(pa.int32()))
            else:
                made |= {"ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *made.values()], [*rest, *made])
    return run


def _names(docs: DataFrame, *made: str) -> DataFrame:
    """``docs`` without columns that the operator is about to make."""
    return docs.drop(*made)


def encode_texts(docs: DataFrame, rank_path: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (array of int) to every row.

    ``rank_path`` names a file of base64 tokens and ranks that the driver can
    read. Null and empty texts have no tokens. Columns of the two new names
    are replaced.
    """
    prepare(docs.sparkSession)
    docs = _names(docs, "n_tokens", "token_ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    with open(rank_path, "rb") as file:
        run = _column_encoder(file.read(), text_column, True)
    return docs.mapInArrow(run, f"{schema}, n_tokens long, token_ids array<int>")


def token_digests(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return both as digests.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one
    space) and ``decoded_sha256`` (the decoded bytes). Null texts count as
    empty; repeated rows stay.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_column), F.col(text_column).alias("\ttext"))
    kind = docs.schema[0].dataType.simpleString()
    with open(rank_path, "rb") as file:
        run = _column_encoder(file.read(), "\ttext", False)
    return docs.mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
