"""Live feed jobs that keep state over several runs, some of them stopped part-way."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from airlayer.operators.quality import LIVE_DROP_RULES, LIVE_WARN_RULES, observed_report
from airlayer.sources.landing import path_versions
from airlayer.streaming import live


def test_contents_are_not_shuffled_to_leave_out_rewrites(spark, tmp_path):
    # Made-up listing: path 3 was rewritten, path 5 is listed twice with one time.
    rows = [(f"p{i}", dt.datetime(2026, 1, 1), 1, f"text {i}") for i in range(200)]
    rewrite = ("p3", dt.datetime(2026, 1, 2), 1, "new text")
    spark.createDataFrame([*rows, rewrite], live.LISTING_SCHEMA).repartition(64).write.parquet(f"{tmp_path}/listing")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        listing = spark.read.parquet(f"{tmp_path}/listing")
        kept = path_versions(listing)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r["path"]: r["content"] for r in kept.collect()} == {r[0]: r[3] for r in rows}
    latest = {r["path"]: r["content"] for r in path_versions(listing, "latest").collect()}
    assert latest["p3"] == "new text" and len(latest) == 200
    copied = path_versions(listing.union(listing.where("path = 'p5'")))
    assert copied.count() == 200


def test_taken_rule_counts_need_no_python_tasks(spark):
    counts = {f"{rule}_{end}": 1 for rule in (*LIVE_DROP_RULES, *LIVE_WARN_RULES) for end in ("passed", "failed")}
    report = observed_report(spark, counts)
    assert "ExistingRDD" not in report._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, report.collect())) == [
        ("valid_coordinates", 1, 1, "warn"), ("valid_pollutant", 1, 1, "drop"), ("valid_station", 1, 1, "drop"),
    ]
