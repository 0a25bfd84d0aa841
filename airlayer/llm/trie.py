"""Compact arrays of a word-pair trie, stored as files that are mapped into memory."""

from __future__ import annotations

import io

import numpy as np
from pyarrow import fs

#: Steps per power of two in which probabilities are kept.
STEPS = 2048


def save_array(values: np.ndarray, uri: str) -> None:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_output_stream(path) as out:
        buffer = io.BytesIO()
        np.save(buffer, values)
        out.write(buffer.getbuffer())


def open_array(uri: str) -> np.ndarray:
    """The stored array, mapped where the shared folder is mounted, read otherwise."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with store.open_input_file(path) as data:
        return np.load(io.BytesIO(data.read()))


def make_folder(uri: str) -> None:
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)


class Monotone:
    """Elias-Fano coding of rising integers.

    Low bytes are kept as they are.  High parts are the distances between the
    ones of a bit vector, of which each 64-bit word knows the ones before it.
    """

    NAMES = ("low", "high", "before")

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.low, self.high, self.before = low, high, before

    @classmethod
    def encode(cls, values: np.ndarray) -> Monotone:
        places = (values >> 8) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(places) else 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(high).astype(np.int64)
        return cls((values & 0xFF).astype(np.uint8), high, np.cumsum(ones) - ones)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        bits, left = self.high[word], at - self.before[word]
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            past = left >= ones
            left = left - np.where(past, ones, 0)
            place = place + np.where(past, half, 0)
            bits = np.where(past, bits >> np.uint64(half), bits)
        return ((place - at) << 8) + self.low[at]


def to_codes(probabilities: np.ndarray) -> np.ndarray:
    """Logarithmic 16-bit codes, rounded so that no probability grows."""
    return np.minimum(np.ceil(-np.log2(probabilities) * STEPS), 0xFFFF).astype(np.uint16)


def from_codes(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes / -float(STEPS))


def find_successors(words: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each context's range of ``words``, the place of the first word that is
    not below the wanted one; all ranges are halved together."""
    start, end = start.copy(), end.copy()
    open_ = np.flatnonzero(start < end)
    while len(open_):
        middle = (start[open_] + end[open_]) // 2
        below = words[middle] < wanted[open_]
        start[open_[below]] = middle[below] + 1
        end[open_[~below]] = middle[~below]
        open_ = open_[start[open_] < end[open_]]
    return start
