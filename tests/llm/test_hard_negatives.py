"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airlayer.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    values = {i: [math.floor(256 * x) for x in v] for i, v, _, _ in rows}
    labels = {i: label for i, _, label, _ in rows}
    found = []
    for anchor in sorted(anchors):
        scores = sorted((-sum(map(int.__mul__, values[anchor], values[i])), i) for i in values if i != anchor)
        same = [(-s, i) for s, i in scores if labels[i] == labels[anchor]][:5]
        other = [(-s, i) for s, i in scores if labels[i] != labels[anchor]]
        for high, positive in same:
            close = [(s, i) for s, i in other if 80 * high <= 100 * s <= 100 * high][:5]
            found += [(anchor, positive, rank, i, high, s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors_at_once", [7, 8192])
def test_negatives_against_all_pairs(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    monkeypatch.setattr(hard_negatives, "PAIRS", 500)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 18))
    rows = [
        (i, (centres[i % 6] * 0.2 + draw.normal(size=18) * (0.02 if i % 2 else 0.2)).tolist(), i % 4, "x")
        for i in range(400)
    ]
    rows[9] = (9, rows[13][1], 1, None)
    rows[20] = (20, [0.0] * 18, 0, None)
    rows[40] = (40, [0.001] * 18, 9, None)  # The only row of its label.
    odd = [
        (500, None, 1, "x"), (501, [math.nan] * 18, 1, "x"), (502, [None] * 18, 1, "x"), (503, [1.0], 1, "x"),
        (504, rows[1][1], None, "x"), (None, rows[1][1], 1, "x"), (505, [math.inf] * 18, 1, "x"), (3, rows[3][1], 3, "y"),
    ]
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    found = hard_negatives.mine_negatives(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, set(range(0, 400, 20)))


def test_no_vectors_give_no_negatives(spark):
    none = hard_negatives.labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine_negatives(none, none).count() == 0


@pytest.mark.parametrize("dims", [16, 18, 3])
def test_summaries_bound_every_score(dims):
    values = np.floor(np.random.default_rng(1).normal(size=(60, dims)) * 256)
    vectors = hard_negatives.Vectors(np.arange(60), np.zeros(60), values)
    scores = values @ values.T
    last = np.inf
    for means, offs in vectors.levels:
        reach = offs @ offs.T + 1e-6
        assert (np.abs(scores - means @ means.T) <= reach).all() and reach.mean() <= last
        last = reach.mean()
