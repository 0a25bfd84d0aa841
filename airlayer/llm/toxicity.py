"""Toxic passages: the highest-scoring stretches of a text, judged against chance.

Labelled texts tell how much likelier each word is in a toxic text than in a
clean one.  Words are read letter by letter, and every step has a Dirichlet prior
around what both kinds of text share, so an unseen word scores as its known
beginning.  A linear scan then finds all stretches of a text whose words add up
to more than any longer or shorter stretch.  How high such stretches get in clean
texts by chance follows an extreme-value law, fitted on labelled texts that the
words were not learned from; it turns all stretches of a text into one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import computed, read_table
from airlayer.operators.lineage import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
#: Labelled rows that are learned from, and calibrated on, at most.
FITTED_ROWS, CALIBRATION_ROWS = 200_000, 20_000
#: Word beginnings in the model, the commonest first, and letters that they have at most.
BEGINNINGS, LETTERS = 300_000, 12
#: Weight of the Dirichlet prior, in words.
PRIOR = 20
#: What every word costs, so that chance alone never adds up.
COST = 0.3
#: Passages that score this much are located in the text.
NOTABLE = 3.0

SEGMENTS = "n_words long, segments array<double>, passages array<struct<start:long,stop:long,score:double>>"


def word_odds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """What each beginning of a word says for a toxic text, as shrunken log-odds.

    ``counts`` has the toxic and the clean texts' words that start so.  A whole
    word ends in a space.
    """
    odds = {"": 0.0}
    for start, (toxic, clean) in sorted(counts.items()):
        parent = counts.get(start[:-1])
        if start and parent and start[:-1] in odds:
            share = PRIOR * (toxic + clean) / sum(parent)
            odds[start] = odds[start[:-1]] + math.log(
                (toxic + share) * (parent[1] + PRIOR) / ((clean + share) * (parent[0] + PRIOR))
            )
    # Few toxic texts say little.
    return {s: o - 1 / math.sqrt(counts.get(s, (0, 0))[0] + 0.5) - COST for s, o in odds.items()}


def word_score(word: str, odds: dict[str, float]) -> float:
    """The odds of the word's longest known beginning."""
    word = (word + " ")[:LETTERS]
    while word not in odds:
        word = word[:-1]
    return odds[word]


def best_segments(scores: Sequence[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring stretches as (score, start, stop), in order, in linear time."""
    values = np.asarray(scores, np.float64)
    after = np.cumsum(values)
    found: list[tuple[float, float, int, int]] = []
    for i in np.flatnonzero(values > 0).tolist():
        low, high, start = float(after[i] - values[i]), float(after[i]), i
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][0] >= low:
                at -= 1
            if at < 0 or found[at][1] >= high:
                break
            low, start = found[at][0], found[at][2]
            del found[at:]
        found.append((low, high, start, i + 1))
    return [(high - low, start, stop) for low, high, start, stop in found]


def toxic_segments(text: str | None, odds: dict[str, float]) -> tuple[int, list[float], list[dict]]:
    """How many distinct words the text has, its segments' scores from the highest,
    and where the notable ones stand.  A word counts where it first occurs."""
    words = dict.fromkeys(map(str.lower, WORD.findall(text or "")))
    found = best_segments([word_score(w, odds) for w in words])
    notable, passages = [f for f in found if f[0] >= NOTABLE], []
    if notable:
        spans: dict[str, tuple[int, int]] = {}
        for match in WORD.finditer(text):
            spans.setdefault(match[0].lower(), match.span())
        at = list(spans.values())
        passages = [{"start": at[i][0], "stop": at[j - 1][1], "score": s} for s, i, j in notable]
    return len(words), sorted((s for s, _, _ in found), reverse=True), passages


class Chance(NamedTuple):
    """The extreme-value law of segment scores in clean texts, and what a text's
    evidence against it means for its label."""

    scale: float = 1.0
    log_rate: float = 0.0
    weight: float = 1.0
    offset: float = -3.0

    def evidence(self, n_words: int, segments: Sequence[float]) -> float:
        """Minus the log of the chance that a clean text has segments this high.

        The best one, two, three ... segments are judged by their sum.
        """
        start = self.log_rate + math.log(max(n_words, 1))
        best = total = self.scale * (segments[0] if len(segments) else 0.0) - start
        for r, score in enumerate(segments[1:], 2):
            total += self.scale * score - start
            if self.scale * score <= start:
                break
            chance = total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2)
            best = max(best, chance)
        return best

    def probability(self, n_words: int, segments: Sequence[float]) -> float:
        x = self.weight * self.evidence(n_words, segments) + self.offset
        return 1 / (1 + math.exp(-max(min(x, 500.0), -500.0)))


def fit_chance(n_words: Sequence[int], segments: Sequence[Sequence[float]], toxic: Sequence[int]) -> Chance:
    """Fit the law to the clean texts' best segments, by median and ninth decile,
    then evidence to labels by logistic regression."""
    toxic = np.asarray(toxic, np.float64)
    best = np.array([s[0] if len(s) else 0.0 for s in segments])
    sizes = np.log(np.maximum(np.asarray(n_words, np.float64), 1))
    law = Chance()
    clean = toxic == 0
    if clean.sum() >= 10:
        middle, high = (-math.log(-math.log(p)) for p in (0.5, 0.9))
        low_scale, high_scale = 0.05, 20.0
        for _ in range(60):
            scale = math.sqrt(low_scale * high_scale)
            a, b = np.quantile(scale * best[clean] - sizes[clean], (0.5, 0.9))
            low_scale, high_scale = (low_scale, scale) if b - a > high - middle else (scale, high_scale)
        law = law._replace(scale=scale, log_rate=float(a) - middle)
    seen = np.array([law.evidence(n, s) for n, s in zip(n_words, segments)])
    start = at = np.array([law.weight, law.offset])
    if len(seen):
        x = np.stack([np.clip(seen, -20, 20), np.ones(len(seen))], 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            slope = x.T @ (toxic - p) - 0.5 * (at - start)
            at = at + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), slope), -1, 1)
    return law._replace(weight=max(float(at[0]), 0.01), offset=float(at[1]))


def learn_odds(labelled: DataFrame) -> dict[str, float]:
    """Word odds from ``labelled`` texts (text, toxic).  Only the commonest
    ``BEGINNINGS`` reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update(set(map(str.lower, WORD.findall(text.as_py() or ""))))
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([seen[t][w] for w in words], pa.int64()) for t in (1, 0))],
                names=["word", "toxic", "clean"],
            )

    start = F.explode(
        F.transform(F.sequence(F.lit(0), F.least(F.length("word") + 1, F.lit(LETTERS))), lambda n: F.substring(F.concat("word", F.lit(" ")), F.lit(1), n))
    )
    sums = [F.sum(n).alias(n) for n in ("toxic", "clean")]
    rows = (
        labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
        .groupBy("word").agg(*sums).select(start.alias("start"), "toxic", "clean").groupBy("start").agg(*sums)
        .where("toxic + clean > 2")
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), F.length("start"), "start").limit(BEGINNINGS)
    )
    return word_odds({r["start"]: (r["toxic"], r["clean"]) for r in rows.toArrow().to_pylist()})


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each of ``documents`` (doc_id, text) is toxic, by ``labels`` (doc_id, toxic).

    Returns doc_id, score, and the passages that speak for it as code-point
    spans.  Null and empty texts have no passage and score as low as any; without
    labels all texts do.  Repeated documents each get their row.  Labels that are
    null, or without a doc_id, are left out; of several for one document the
    highest counts.  At most ``FITTED_ROWS`` labels are drawn to learn from.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    known = cut_lineage(
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(FITTED_ROWS)
    )
    texts = documents.select("doc_id", "text")
    odds = learn_odds(texts.join(F.broadcast(known.where(draw != 0)), "doc_id"))
    found = cut_lineage(computed(texts, "text", SEGMENTS, lambda text: toxic_segments(text, odds)))
    held = (
        found.join(F.broadcast(known.where(draw == 0).limit(CALIBRATION_ROWS)), "doc_id")
        .select("n_words", F.slice("segments", 1, 50).alias("segments"), "toxic").limit(CALIBRATION_ROWS).toArrow()
    )
    law = fit_chance(*(held.column(n).to_pylist() for n in ("n_words", "segments", "toxic")))
    return computed(
        found.select("doc_id", "passages", F.struct("n_words", "segments").alias("seen")), "seen", "score double",
        lambda seen: (law.probability(seen["n_words"], seen["segments"]),),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
