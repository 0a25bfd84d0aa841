"""Packing tokenised documents into fixed-length sequences, class by class.

Lengths fall into reciprocal-capacity classes: a sequence holds exactly k
pieces of a k-th of its capacity, for k = 1, 2, 4 and so on.  Documents are cut
to those lengths, longest pieces first, so full sequences have no padding.
Each task fills its own sequences; no rows are exchanged.  What a task leaves
over at its end makes shorter sequences of power-of-two lengths.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from airlayer.llm.common import read_table, spread

CAPACITY = 2048
END_ID = 1
#: How the vocabulary parts a text before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is too long for the faster encoder, which looks past its end.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")

PIECE_FIELDS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@functools.cache
def plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@functools.cache
def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian 32-bit integers.

    The byte-level vocabulary is read from its tokenizer file and applied by the
    faster of two equal encoders: a merge's id is also its rank.  A special
    token in a text becomes its single id.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary = tokenizer["model"]["vocab"]
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    # Visible Latin-1 characters stand for their own byte, later ones for the rest in order.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= set(byte_of)}
    ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in special}
    encoding = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        ids, at = [], 0
        for found in LONG_SPACE.finditer(text):
            # The last character goes with what follows, unless the part ends here.
            ends = found.end() == len(text) or text.startswith(tuple(special), found.end())
            stop = found.end() if ends else found.end() - 1
            ids += encoding.encode(text[at : found.start()], allowed_special="all")
            ids += plain_tokenizer(path).encode(text[found.start() : stop], add_special_tokens=False).ids
            at = stop
        ids += encoding.encode(text[at:], allowed_special="all")
        return np.array(ids, "<u4").tobytes()

    return encode


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document: full sequences, then falling powers of two."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1
    ]


class ClassBins:
    """Open sequences of one task, one per length class.

    Full sequences are handed out at once.  At most capacity - 1 tokens wait in
    all, so memory stays bounded.
    """

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity = first_id, capacity
        self.waiting: dict[int, list[tuple]] = {}

    def place(self, pieces: list[tuple], length: int) -> list[tuple]:
        placed = [(*piece, self.next_id, i * length) for i, piece in enumerate(pieces)]
        self.next_id += 1
        return placed

    def add(self, piece: tuple, length: int) -> list[tuple]:
        waiting = self.waiting.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length < self.capacity:
            return []
        del self.waiting[length]
        return self.place(waiting, length)

    def close(self) -> list[tuple]:
        """Sequences of power-of-two lengths for all that still waits."""
        out = []
        for length, pieces in sorted(self.waiting.items(), reverse=True):
            at = 0
            for count in cut(len(pieces), self.capacity):
                out += self.place(pieces[at : at + count], length)
                at += count
        self.waiting = {}
        return out


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack ``documents`` (doc_id, text) into sequences of ``capacity``
    tokens, a power of two; one row per piece.

    Each document ends with an end id, so a null or empty text is one token.
    Repeated rows are packed as often as they occur.
    """
    names = [f.split()[0] for f in PIECE_FIELDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        bins = ClassBins(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py() or "") + end)
                total, at = len(ids) // 4, 0
                for length in cut(total, capacity):
                    check = zlib.crc32(ids[4 * at : 4 * (at + length)])
                    out += bins.add((doc_id, at, length, check, total), length)
                    at += length
            yield batch_of(out)
        yield batch_of(bins.close())

    return spread(documents.select("doc_id", "text")).mapInArrow(pack, PIECE_FIELDS)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
