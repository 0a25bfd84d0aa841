"""Toxicity scores: segments against brute force, and accuracy on held-out texts.

The insults here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from airlayer.llm import toxicity
from tests.conftest import scale_dir


def brute_segments(values: list[float], start: int = 0) -> list[tuple]:
    """The best stretch, then the best ones to its left and right."""
    sums = {(i, j): sum(values[i:j]) for i in range(len(values)) for j in range(i + 1, len(values) + 1)}
    if not sums or max(sums.values()) <= 0:
        return []
    i, j = max(sums, key=sums.get)
    return [*brute_segments(values[:i], start), (start + i, start + j), *brute_segments(values[j:], start + j)]


@pytest.mark.parametrize("seed", range(20))
def test_segments_against_brute_force(seed):
    values = np.random.default_rng(seed).normal(-0.2, 1, 25).tolist()
    found = toxicity.best_segments(values)
    assert [(i, j) for _, i, j in found] == brute_segments(values)
    assert [s for s, _, _ in found] == pytest.approx([sum(values[i:j]) for _, i, j in found])


def test_passages_are_found_in_odd_texts(spark):
    plain = "the river runs past the old mill and the quiet field"
    rows = [(i, f"{plain} {'you grobling snarkface' if i % 3 == 0 else 'said the miller'} {'x' * (i % 7)}", "x") for i in range(300)]
    odd = [
        (None, None, "x"), (900, "", None), (901, "12 345 ---", "x"), (902, f"İ {plain}. GROBLINGS, snarkface! {plain}", "x"),
        (902, "repeated id", "x"), (903, f"{plain} " * 20_000, "x"),
    ]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (6, 0)], "doc_id long, toxic int"
    )
    found = toxicity.score_toxicity(documents, labels).collect()
    assert len(found) == len(rows + odd)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in found if r["doc_id"] is not None and r["doc_id"] < 300)
    assert all(r["score"] < 0.5 and not r["passages"] for r in found if r["doc_id"] in (None, 900, 901, 903))
    text = odd[3][1]
    (passage,) = [p for r in found if r["doc_id"] == 902 for p in r["passages"]]
    assert text[passage["start"] : passage["stop"]] == "GROBLINGS, snarkface"
    unlabelled = toxicity.score_toxicity(documents, labels.limit(0)).collect()
    assert len(unlabelled) == len(rows + odd) and all(0 <= r["score"] < 0.5 for r in unlabelled)
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0


def test_held_out_texts_are_told_apart(spark):
    labels = spark.read.parquet(f"{scale_dir('sf0.1')}/labels.parquet").where("toxic is not null")
    found = toxicity.document_toxicity(spark, scale_dir("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    caught = [r["predicted"] for r in found if r["toxic"]]
    wrong = [r["predicted"] for r in found if not r["toxic"]]
    assert sum(caught) >= 0.85 * len(caught) and sum(wrong) <= 0.01 * len(wrong)
