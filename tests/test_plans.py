"""Physical plan checks: no Python in the hot path, broadcasts, pushed filters."""

from __future__ import annotations

from airlayer.plans import archive, gold, live
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_and_archive_paths_stay_in_the_jvm(spark):
    folder = scale_dir("sf0.001")
    for df in (live.silver_live(spark, folder), archive.silver_archive(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_archive_dimension_is_broadcast(spark):
    plan = _plan(archive.silver_archive(spark, scale_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_alert_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "silver")
    live.silver_live(spark, scale_dir("sf0.001")).write.parquet(path)
    plan = _plan(gold.critical_alerts(spark.read.parquet(path)))
    assert "GreaterThan(pollutant_avg,80.0)" in plan


def test_small_dimension_falls_back_to_shuffle_past_the_bound(spark):
    from airlayer.operators.joins import sized_broadcast

    dim = spark.range(10)
    assert "ResolvedHint" in dim.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    big = sized_broadcast(dim, max_rows=5)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
