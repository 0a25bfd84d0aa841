"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one failure bit per rule, so that policies can be applied, compared and
ablated later without reading a text again.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import computed, read_table, spread, window_hashes, words

#: Length in words of the windows that count as repeated passages.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALLS = b"abcdefghijklmnopqrstuvwxyz"

#: Each rule and the measurements that fail it; its place is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "capitals": "n_capitals > 20 and 2 * n_capitals > n_capitals + n_smalls",
    "exclamations": "5 * n_exclamations > n_words",
    "stutters": "2 * n_stutters > n_words",
}

#: Named rule sets.  A document passes a policy if none of its rules failed.
POLICIES = {
    "basic": ("few_words", "repeated_passages"),
    "strict": tuple(RULES),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_smalls", "n_exclamations", "n_stutters",
)


def repeated_words(tokens: list[bytes], width: int = WINDOW) -> int:
    """Words covered by ``width``-word windows that occur at least twice."""
    windows = window_hashes(tokens, width)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(tokens) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; a missing text is empty."""
    text = text or ""
    tokens, raw = words(text), text.encode("utf-8", "replace")
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return (
        len(tokens),
        len(text) - sum(map(text.count, " \t\n\r\v\f")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(tokens),
        len(raw) - len(raw.translate(None, CAPITALS)),
        len(raw) - len(raw.translate(None, SMALLS)),
        text.count("!"),
        sum(map(operator.eq, tokens, tokens[1:])),
    )


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, every measurement and the failure bits.

    Null and empty texts measure zero everywhere and so fail ``few_words``.
    Repeated rows each get their own entry.
    """
    return judged(spread(documents.select("doc_id", "text")))


def judged(rows: DataFrame) -> DataFrame:
    """The rows with their text replaced by its measurements and failure bits."""
    measured = computed(rows, "text", ", ".join(f"{m} long" for m in MEASURES), measure)
    bits = [f"if({test}, {1 << i}L, 0L)" for i, test in enumerate(RULES.values())]
    return measured.withColumn("failed", F.expr(" | ".join(bits)))


def mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> F.Column:
    """Whether a ledger entry passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it rejects, and those only it rejects.

    The ledger is first counted per distinct failure mask, of which there are
    at most two to the number of rules.
    """
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("m")).agg(
        F.count("*").alias("n")
    )
    rules = F.explode(
        F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, rule in enumerate(RULES) if rule in POLICIES[policy]
        ])
    ).alias("r")
    return (
        masks.select("m", "n", rules)
        .groupBy("r.rule")
        .agg(
            F.expr("sum(if(m & r.bit != 0, n, 0))").alias("rejected"),
            F.expr("sum(if(m = r.bit, n, 0))").alias("rejected_alone"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide by the strict policy whether it stays."""
    return ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("basic")).alias("base_failed"),
        passes("strict").alias("kept"),
        "failed",
    )


def keep_good(documents: DataFrame, policy: str = "strict") -> DataFrame:
    """The rows of ``documents`` that pass the policy, unchanged."""
    rows = spread(documents).select(F.struct("*").alias("row"), "text")
    return judged(rows).where(passes(policy)).select("row.*")
