"""Station hours with a column per pollutant, built by one aggregate."""

from __future__ import annotations

import datetime as dt

import pytest

from airlayer.plans import imputation
from airlayer.plans.archive import SILVER_MEASURES

FIRST, SECOND = sorted(SILVER_MEASURES)[:2]


@pytest.fixture(scope="module")
def hourly(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("S", "C", "A", FIRST, start + dt.timedelta(hours=h), float(h)) for h in range(40)]
    rows += [("S", "C", "A", SECOND, start + dt.timedelta(hours=h), 5.0 - 2 * h) for h in range(35)]
    return spark.createDataFrame(
        rows, "state string, city string, station string, pollutant_id string, observation_time timestamp, value double"
    )


def test_imputation_input_is_grouped_once(hourly, capsys):
    wide = imputation.station_hours(hourly)
    wide.explain()
    assert capsys.readouterr().out.count("HashAggregate") == 2
    assert wide.count() == 40
    assert sum(r[4:].count(None) for r in wide.collect()) == 40 * 3 + 5
