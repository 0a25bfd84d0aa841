"""Named data-quality rules: drop failing rows, or only count them.

A rule is a SQL predicate over the typed output.  A rule that evaluates to
null fails.  The report counts every rule before any row is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Rules that drop live readings.
LIVE_DROP_RULES = {
    "valid_station": "station IS NOT NULL",
    "valid_pollutant": "pollutant_id IS NOT NULL",
}

# Rules that only count failing live readings.
LIVE_WARN_RULES = {
    "valid_coordinates": "latitude IS NOT NULL AND longitude IS NOT NULL",
}


def holds(rule: str) -> Column:
    """True only when the predicate is true (null counts as a failure)."""
    return F.coalesce(F.expr(rule), F.lit(False))


def enforce(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows that pass every rule."""
    if not rules:
        return df
    cond = None
    for rule in rules.values():
        cond = holds(rule) if cond is None else cond & holds(rule)
    return df.filter(cond)


def monitor(df: DataFrame, rules: Mapping[str, str], observed: Observation | str) -> DataFrame:
    """Count per rule how many rows pass and fail, while the rows pass through.

    The counts are in ``observed`` once the rows have been written.  On a stream,
    give a name: each micro-batch's progress holds the counts under it.
    """
    metrics = []
    for rule_name, rule in rules.items():
        metrics.append(F.count_if(holds(rule)).alias(f"{rule_name}_passed"))
        metrics.append(F.count_if(~holds(rule)).alias(f"{rule_name}_failed"))
    return df.observe(observed, *metrics)


def observed_report(
    spark: SparkSession,
    counts: Mapping[str, int],
    drop_rules: Mapping[str, str] = LIVE_DROP_RULES,
    warn_rules: Mapping[str, str] = LIVE_WARN_RULES,
) -> DataFrame:
    """The counts that ``monitor`` took, as ``quality_report`` gives them."""
    rows = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(counts[f"{rule}_passed"]).cast("long").alias("passed"),
            F.lit(counts[f"{rule}_failed"]).cast("long").alias("failed"),
            F.lit(action).alias("action"),
        )
        for rules, action in ((drop_rules, "drop"), (warn_rules, "warn")) for rule in rules
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def quality_report(
    df: DataFrame,
    drop_rules: Mapping[str, str] = LIVE_DROP_RULES,
    warn_rules: Mapping[str, str] = LIVE_WARN_RULES,
) -> DataFrame:
    """(rule, passed, failed, action): one aggregate pass, one row per rule."""
    rules = [(n, r, "drop") for n, r in drop_rules.items()] + [
        (n, r, "warn") for n, r in warn_rules.items()
    ]
    aggs = []
    for i, (_, rule, _) in enumerate(rules):
        aggs.append(F.count_if(holds(rule)).alias(f"p{i}"))
        aggs.append(F.count_if(~holds(rule)).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("rule"),
                F.col(f"p{i}").alias("passed"),
                F.col(f"f{i}").alias("failed"),
                F.lit(a).alias("action"),
            )
            for i, (n, _, a) in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))
