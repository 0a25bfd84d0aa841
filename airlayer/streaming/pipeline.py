"""One entry point that refreshes every layer in dependency order.

Bronze (live documents, station rows, archive lines), then silver (live,
archive), then gold: the append-only alert stream and the snapshot tables.
Tables of daily facts are recomputed only for the days that new silver rows
touch, and only those days are replaced.  Every layer resumes from its own
checkpoint, so a run that stops part-way is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.operators import enrich, rollups
from airlayer.operators.joins import join_dimension
from airlayer.operators.lineage import cut_lineage
from airlayer.plans.audits import table_profile
from airlayer.streaming import archive as arch
from airlayer.streaming import live
from airlayer.streaming.catalog import create_table, replace_days, replace_whole, show_new_files
from airlayer.streaming.store import LayerStore, read_table, run_until_caught_up

GOLD_CITY_DAILY = "gold_city_daily_summary"
GOLD_STATE_RANKING = "gold_state_ranking"
GOLD_UNIFIED = "gold_unified_telemetry"
GOLD_STATION_DAILY = "gold_station_daily"
GOLD_GEOGRAPHY = "geography_dimension"
GOLD_BACKFILLED = "backfill_coordinates"

# The column that parts the tables of single readings by day.
OBSERVATION_DATE = "observation_date"

# Layer tables in refresh order.
LAYER_TABLES = (
    live.BRONZE_LIVE,
    arch.BRONZE_ARCHIVE,
    arch.BRONZE_STATIONS,
    live.SILVER_LIVE,
    arch.SILVER_ARCHIVE,
    live.GOLD_ALERTS,
    GOLD_CITY_DAILY,
    GOLD_STATE_RANKING,
    GOLD_UNIFIED,
    GOLD_STATION_DAILY,
)


# What each layer table holds, and its layer, recorded with the table.
LAYER_DESCRIPTIONS = {
    live.BRONZE_LIVE: ("Landed live poll documents, one row per path as first landed", "bronze"),
    arch.BRONZE_ARCHIVE: ("Archive CSV data rows as landed", "bronze"),
    arch.BRONZE_STATIONS: ("Station-mapping rows as landed", "bronze"),
    live.SILVER_LIVE: ("Live readings flattened, typed and rule-checked", "silver"),
    arch.SILVER_ARCHIVE: ("Archive readings joined to stations and unpivoted", "silver"),
    live.GOLD_ALERTS: live.ABOUT_ALERTS,
    GOLD_CITY_DAILY: ("Daily mean, peak and reading count per state and city", "gold"),
    GOLD_STATE_RANKING: ("States ranked by the mean of all their live readings", "gold"),
    GOLD_UNIFIED: ("Live and archive readings stacked by column name", "gold"),
    GOLD_STATION_DAILY: ("Daily mean and maximum per station, coordinates and pollutant", "gold"),
    GOLD_GEOGRAPHY: ("The latest complete coordinate pair of each live station", "gold"),
    GOLD_BACKFILLED: ("Unified readings with missing coordinates filled from the geography", "gold"),
    live.LIVE_QUARANTINE: ("Landed live files that are not one JSON object, in every version", "bronze"),
    arch.ARCHIVE_QUARANTINE: ("Archive lines with a wrong number of cells or a bad time, with the reason", "bronze"),
}


WRITTEN_AS_FILES = (
    live.BRONZE_LIVE, arch.BRONZE_ARCHIVE, arch.BRONZE_STATIONS, live.SILVER_LIVE, arch.SILVER_ARCHIVE,
    live.LIVE_QUARANTINE, arch.ARCHIVE_QUARANTINE,
)


@dataclass(frozen=True)
class Arrivals:
    """Streams of the three raw inputs."""

    landing: DataFrame
    archive_lines: DataFrame
    registry: DataFrame


def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows observed on one of ``days``; a null time has the null day."""
    return rows.join(F.broadcast(days), rollups.obs_date().eqNullSafe(days["day"]), "left_semi")


def replace_touched_days(spark: SparkSession, store: LayerStore):
    """foreachBatch body: recompute the daily tables for the days in the batch.

    There are at most as many days as the calendar has.  A repeated batch gives
    the same tables again.
    """

    def replace(rows: DataFrame, name: str, day: str) -> None:
        replace_days(rows, store, name, LAYER_DESCRIPTIONS[name], day)

    def run(batch: DataFrame, batch_id: int) -> None:
        days = cut_lineage(batch.distinct())
        if days.isEmpty():
            return
        silver_live = live.silver_live_table(spark, store)
        silver_archive = arch.silver_archive_table(spark, store)
        facts = enrich.unify(silver_live, silver_archive)
        replace(rollups.daily_city_summary(of_days(silver_live, days)), GOLD_CITY_DAILY, "date")
        replace(of_days(facts, days).withColumn(OBSERVATION_DATE, rollups.obs_date()), GOLD_UNIFIED, OBSERVATION_DATE)
        replace(rollups.daily_station_rollup(of_days(facts, days)), GOLD_STATION_DAILY, "date")

        # A station that moved changes its filled coordinates on earlier days, too.
        # Its new place is stored last, so that a stopped batch finds it again.
        geography = cut_lineage(enrich.geography_dimension(silver_live))
        known = store.named(GOLD_GEOGRAPHY)
        if spark.catalog.tableExists(known):
            moved = geography.exceptAll(spark.table(known)).select("state", "city", "station").distinct()
            further = join_dimension(facts, moved, ["state", "city", "station"]).select(rollups.obs_date().alias("day"))
            days = cut_lineage(days.union(further).distinct())
        filled = enrich.backfill_coordinates(of_days(facts, days), geography)
        replace(filled.withColumn(OBSERVATION_DATE, rollups.obs_date()), GOLD_BACKFILLED, OBSERVATION_DATE)
        replace_whole(rollups.state_ranking(silver_live), store, GOLD_STATE_RANKING, LAYER_DESCRIPTIONS[GOLD_STATE_RANKING])
        replace_whole(geography, store, GOLD_GEOGRAPHY, LAYER_DESCRIPTIONS[GOLD_GEOGRAPHY])

    return run


def refresh_snapshots(spark: SparkSession, store: LayerStore) -> None:
    """Bring the gold snapshot tables up to date with silver."""
    touched = None
    for name in (live.SILVER_LIVE, arch.SILVER_ARCHIVE):
        schema = read_table(spark, store.table(name)).schema
        rows = spark.readStream.schema(schema).parquet(store.table(name)).select(rollups.obs_date().alias("day"))
        touched = rows if touched is None else touched.union(rows)
    writer = touched.writeStream.foreachBatch(replace_touched_days(spark, store))
    run_until_caught_up(writer, store.checkpoint("gold_snapshots"))


def publish_layers(spark: SparkSession, store: LayerStore) -> None:
    """Name the tables that were written as files, and show their new rows."""
    for name in WRITTEN_AS_FILES:
        show_new_files(spark, create_table(spark, store, name, LAYER_DESCRIPTIONS[name]))


def refresh_all(spark: SparkSession, arrivals: Arrivals, store: LayerStore) -> None:
    """Bronze, then silver, then gold; stations before archive silver, which also
    takes in earlier files whose station rows are new."""
    live.refresh_bronze_live(spark, arrivals.landing, store)
    arch.refresh_bronze_stations(spark, arrivals.registry, store)
    arch.refresh_bronze_archive(spark, arrivals.archive_lines, store)
    live.refresh_silver_live(spark, store)
    arch.repair_late_stations(spark, store)
    live.refresh_gold_alerts(spark, store)
    refresh_snapshots(spark, store)
    publish_layers(spark, store)


def read_layer_table(spark: SparkSession, store: LayerStore, name: str) -> DataFrame:
    """A layer table as it stands."""
    return spark.table(store.named(name))


def layer_row_counts(spark: SparkSession, store: LayerStore) -> DataFrame:
    """(table_name, row_count) of every layer table, one aggregate per table."""
    counts = None
    for name in LAYER_TABLES:
        one = read_layer_table(spark, store, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def layer_profiles(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Layer, comment, columns, rows, files and bytes of every published table."""
    out = None
    for name in LAYER_DESCRIPTIONS:
        published = store.named(name)
        layer = spark.sql(f"SHOW TBLPROPERTIES {published} ('quality')").first()["value"]
        one = table_profile(read_layer_table(spark, store, name), name).select(
            F.lit(layer).alias("layer"),
            "table_name",
            F.lit(spark.catalog.getTable(published).description).alias("table_comment"),
            "column_count", "row_count", "file_count", F.col("total_bytes").alias("byte_count"),
        )
        out = one if out is None else out.unionByName(one)
    return out
