"""The clean fact table over live and archive readings, stored under its name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from airlayer.operators.enrich import harmonize_labels, unify
from airlayer.operators.rollups import obs_date
from airlayer.plans.conformed import conform
from airlayer.streaming.archive import silver_archive_table
from airlayer.streaming.catalog import replace_days
from airlayer.streaming.live import silver_live_table
from airlayer.streaming.store import LayerStore

CLEAN_FACTS = "conformed_station_readings"
ABOUT_FACTS = ("One clean reading per station, pollutant and time over live and archive data", "gold")


def refresh_clean_facts(spark: SparkSession, store: LayerStore) -> None:
    """Replace the fact table with what stored silver gives now.

    Every day is written anew, as a station's latest coordinates go to all its
    readings.  Silver only grows, so no day of the table can be left over.
    """
    silver = unify(silver_live_table(spark, store), silver_archive_table(spark, store))
    facts = conform(harmonize_labels(silver)).withColumn("observation_date", obs_date())
    replace_days(facts, store, CLEAN_FACTS, ABOUT_FACTS, "observation_date")
