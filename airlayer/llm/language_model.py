"""Scoring texts with a language model of word pairs, kept as a compact trie.

Counts are gathered from all training texts.  The first level holds every word,
the second the words seen after it, with discounted and quantised
probabilities.  Both are cut into shards by the hash of the first word and lie
as array files in the shared work folder; scoring tasks map them into memory
and touch only what their texts need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import read_table, spread, words
from airlayer.llm.trie import Monotone, find_successors, from_codes, make_folder, open_array, save_array, to_codes
from airlayer.operators.lineage import work_root

#: Tokens that a task counts or scores at a time.
CHUNK_TOKENS = 1_000_000
#: The token that ends a text and precedes the next; no word is a space.
END = xxhash.xxh3_64_intdigest(b" ")
USUAL_DISCOUNT = 0.75


def pack(values: np.ndarray) -> bytes:
    """Rising integers as compressed differences, byte plane by byte plane."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel())


def token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, their lower-cased words as one run of hashes with an end after each
    text, and the texts' token counts.  The run begins with an end, too."""
    for batch in batches:
        first, parts, total = 0, [], 0
        for i, text in enumerate(batch.column("text")):
            tokens = [*map(xxhash.xxh3_64_intdigest, map(bytes.lower, words(text.as_py()))), END]
            parts.append(np.array(tokens, np.uint64))
            total += len(tokens)
            if total >= CHUNK_TOKENS or i == batch.num_rows - 1:
                sizes = np.array([len(p) for p in parts])
                yield batch.slice(first, len(parts)), np.concatenate([[np.uint64(END)], *parts]), sizes
                first, parts, total = i + 1, [], 0


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], np.add.reduceat(counts, new)


def shard_rows(keys: np.ndarray, counts: np.ndarray, limits: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts, one packed row per shard that has any."""
    edges = [0, *np.searchsorted(keys, limits), len(keys)]
    rows = [
        (i, pack(keys[a:b]), zstandard.compress(counts[a:b].astype(np.uint32).tobytes(), 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b
    ]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
        names=["shard", "keys", "counts"],
    )


def merged_shard(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return merged(
        [unpack(k) for k in rows["keys"]],
        [np.frombuffer(zstandard.decompress(c), np.uint32).astype(np.int64) for c in rows["counts"]],
    )


class PairModel:
    """Where the shards lie, and the corpus totals.  Words are numbered through
    all shards in the order of their hashes."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.words: dict[int, str] = {}
        self.pairs: dict[int, str] = {}
        self.starts = np.zeros(shards + 1, np.int64)
        self.tokens = 0

    @property
    def vocabulary(self) -> int:
        return int(self.starts[-1])

    @property
    def width(self) -> int:
        """Numbers that can follow a word: all words and one for any unknown word."""
        return self.vocabulary + 1

    def array(self, name: str) -> np.ndarray:
        return open_array(f"{self.folder}/{name}.npy")

    def hash_limits(self) -> np.ndarray:
        """Hashes at which the second and later shards begin."""
        return np.arange(1, self.shards, dtype=np.uint64) * np.uint64((1 << 64) // self.shards)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of sorted word hashes; -1 and 0 for unknown words."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        edges = [0, *np.searchsorted(hashes, self.hash_limits()), len(hashes)]
        for shard, name in self.words.items():
            own = slice(edges[shard], edges[shard + 1])
            if own.start < own.stop:
                known = self.array(f"{name}-words")
                at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                there = known[at] == hashes[own]
                numbers[own] = np.where(there, at + self.starts[shard], -1)
                counts[own] = np.where(there, self.array(f"{name}-counts")[at], 0)
        return numbers, counts

    def pair_limits(self) -> np.ndarray:
        return (self.starts[1:-1] * self.width).astype(np.uint64)

    def pair_parts(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted pairs, the probability of the pair itself and the weight that
        its first word leaves to single words, unknown ones included."""
        seen, rest = np.zeros(len(pairs)), np.ones(len(pairs))
        edges = [0, *np.searchsorted(pairs, self.pair_limits()), len(pairs)]
        for shard, name in self.pairs.items():
            own = slice(edges[shard], edges[shard + 1])
            if own.start < own.stop:
                first, second = np.divmod(pairs[own].astype(np.int64), self.width)
                first -= self.starts[shard]
                pointers = Monotone(*(self.array(f"{name}-{part}") for part in Monotone.NAMES))
                following = self.array(f"{name}-following")
                end = pointers[first + 1]
                at = find_successors(following, pointers[first], end, second)
                there = at < end
                there[there] = following[at[there]] == second[there]
                part = np.zeros(len(first))
                part[there] = from_codes(self.array(f"{name}-codes")[at[there]])
                seen[own], rest[own] = part, self.array(f"{name}-rest")[first]
        return seen, rest


def discounts(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The discount of each pair, from how often pairs occur once and twice after
    words of about the same frequency.  Single occurrences say nothing about
    themselves and borrow from the next class."""
    classes = np.maximum(np.log2(totals).astype(np.int64), 1)
    ones = np.bincount(classes[counts == 1], minlength=65)
    twos = np.bincount(classes[counts == 2], minlength=65)
    by_class = (ones + 10 * USUAL_DISCOUNT) / (ones + 2 * twos + 10)
    return np.clip(by_class, 0.05, 0.98)[classes]


def train(texts: DataFrame, folder: str, shards: int) -> PairModel:
    """Gather the model from all rows of ``texts`` (text) into files in ``folder``.

    Each task writes under a name of its own and only the names of finished
    tasks are used, so a repeated task does no harm.
    """
    model = PairModel(folder, shards)
    make_folder(folder)
    row = "shard int, keys binary, counts binary"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in token_chunks(batches):
            yield shard_rows(*np.unique(tokens[1:], return_counts=True), model.hash_limits())

    def store_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, counts = merged_shard(rows)
        name = f"words-{key[0]}-{TaskContext.get().taskAttemptId()}"
        save_array(found, f"{folder}/{name}-words.npy")
        save_array(counts, f"{folder}/{name}-counts.npy")
        return pd.DataFrame({"shard": [key[0]], "name": name, "words": len(found), "tokens": counts.sum()})

    stored = texts.mapInArrow(count_words, row).groupBy("shard").applyInPandas(
        store_words, "shard int, name string, words long, tokens long"
    ).collect()
    sizes = np.zeros(shards, np.int64)
    for part in stored:
        model.words[part["shard"]], sizes[part["shard"]] = part["name"], part["words"]
        model.tokens += part["tokens"]
    model.starts = np.append(0, np.cumsum(sizes))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in token_chunks(batches):
            distinct, which = np.unique(tokens, return_inverse=True)
            numbers = model.look_up(distinct)[0][which]
            pairs = (numbers[:-1] * model.width + numbers[1:]).astype(np.uint64)
            yield shard_rows(*np.unique(pairs, return_counts=True), model.pair_limits())

    def store_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = merged_shard(rows)
        first, second = np.divmod(pairs.astype(np.int64), model.width)
        first -= model.starts[key[0]]
        size = int(sizes[key[0]])
        totals = np.bincount(first, counts, size)
        discount = discounts(totals[first], counts)
        rest = np.bincount(first, discount, size) / np.maximum(totals, 1)
        name = f"pairs-{key[0]}-{TaskContext.get().taskAttemptId()}"
        pointers = Monotone.encode(np.searchsorted(first, np.arange(size + 1)))
        narrow = np.uint32 if model.vocabulary < 1 << 32 else np.uint64
        arrays = {part: getattr(pointers, part) for part in Monotone.NAMES} | {
            "following": second.astype(narrow),
            "codes": to_codes((counts - discount) / totals[first]),
            "rest": np.where(totals > 0, rest, 1).astype(np.float32),
        }
        for part, values in arrays.items():
            save_array(values, f"{folder}/{name}-{part}.npy")
        return pd.DataFrame({"shard": [key[0]], "name": name})

    for part in texts.mapInArrow(count_pairs, row).groupBy("shard").applyInPandas(
        store_pairs, "shard int, name string"
    ).collect():
        model.pairs[part["shard"]] = part["name"]
    return model


def probabilities(model: PairModel, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token after the first: its count in training, and its probability
    by itself and by the model.  All unknown words count as one."""
    distinct, which = np.unique(tokens, return_inverse=True)
    numbers, counts = (values[which] for values in model.look_up(distinct))
    single = (counts[1:] + 1) / (model.tokens + model.vocabulary + 1)
    known = np.flatnonzero(numbers[:-1] >= 0)
    following = np.where(numbers < 0, model.vocabulary, numbers)[known + 1]
    pairs, place = np.unique((numbers[known] * model.width + following).astype(np.uint64), return_inverse=True)
    seen, rest = np.zeros(len(single)), np.ones(len(single))
    seen[known], rest[known] = (values[place] for values in model.pair_parts(pairs))
    return counts[1:], single, seen + rest * single


def score_texts(texts: DataFrame, model: PairModel) -> DataFrame:
    """Add to ``texts`` (doc_id, held_out, text) the text's tokens, how many of
    them training has seen, and its log10 probability by single words and by
    the model.  The text itself is left out."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, sizes in token_chunks(batches):
            counts, single, modelled = probabilities(model, tokens)
            starts = np.cumsum(sizes) - sizes
            sums = [
                np.add.reduceat(values, starts)
                for values in ((counts > 0).astype(np.int64), np.log10(single), np.log10(modelled))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), rows.column("held_out"), pa.array(sizes, pa.int64()), pa.array(sums[0]),
                    pa.array(np.full(len(sizes), model.tokens), pa.int64()), pa.array(sums[1]), pa.array(sums[2]),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return texts.select("doc_id", "held_out", "text").mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of all but a seventh of them.

    Null and empty texts hold their end only.  A null doc_id counts as empty
    text where the held-out seventh is drawn.
    """
    work = f"{work_root(spark)}/scores-{uuid.uuid4().hex}"
    work = work if "://" in work or work.startswith("file:") else f"file://{work}"
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.crc32(name) % 7 == 2).alias("held_out")
    )
    # Read three times, so dealt out and stored once.
    spread(documents).write.option("compression", "zstd").parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    shards = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    return score_texts(texts, train(texts.where("not held_out"), f"{work}/model", shards))
