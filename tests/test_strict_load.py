"""Strict typing of live readings: all or nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from airlayer.plans import reference_sql as ref
from airlayer.sources.landing import bronze_documents
from airlayer.streaming.live import LISTING_SCHEMA
from airlayer.streaming.store import LayerStore
from airlayer.streaming.strict import STRICT_READINGS, load_strictly, strict_cast_measures
from tests.compare import assert_same_rows, duck
from tests.conftest import scale_dir
from tests.fixture import RECORDS, _doc


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_failing_text_is_named(spark, scale):
    assert_same_rows(strict_cast_measures(spark, scale_dir(scale)), duck(scale_dir(scale)), ref.STRICT_CAST_MEASURES_SQL)


def test_one_bad_text_keeps_everything_out(spark, tmp_path):
    store = LayerStore(str(tmp_path))

    def load(records):
        text = _doc(records)
        return load_strictly(bronze_documents(spark.createDataFrame(
            [("a.json", dt.datetime(2026, 9, 1), len(text), text)], LISTING_SCHEMA
        )), store)

    bad = load([*RECORDS[:2], {**RECORDS[0], "avg_value": ""}])
    assert [tuple(r) for r in bad.collect()] == [("avg_value", "", 1, 1)]
    assert not spark.catalog.tableExists(store.named(STRICT_READINGS))
    assert load([*RECORDS[:2], {**RECORDS[0], "avg_value": None}]).isEmpty()
    stored = spark.table(store.named(STRICT_READINGS)).collect()
    assert sorted(r["pollutant_avg"] or 0 for r in stored) == [0, 80, 100]
