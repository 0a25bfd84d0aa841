"""Audits of the raw inputs: quarantines, catalogues, inventories and key checks.

These read only the small columns they need; the landing content is parsed
only where a result depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.functions.names import fold_name
from airlayer.functions.numbers import round_half_up
from airlayer.functions.paths import file_key, landing_keys, partition_value, poll_time_from_name
from airlayer.functions.times import ARCHIVE_TIME_FORMAT, format_regex
from airlayer.operators.joins import join_dimension, sized_broadcast
from airlayer.operators.partitioning import spread
from airlayer.sources.archive import FROM_DATE, archive_headers, header_names, split_cells
from airlayer.sources.landing import (
    field,
    normalize_listing,
    parse_documents,
    path_versions,
    records_of,
)
from airlayer.plans.live import silver_live
from airlayer.sources.raw import read_raw
from airlayer.streaming.quarantine import quarantine_lines

# A late file landed at least this many seconds after its poll stamp.
LATE_FILE_SECONDS = 3600


def record_count(document: F.Column) -> F.Column:
    """Number of records elements (null ones included); null when not an array."""
    recs = records_of(document)
    return F.when(recs.isNotNull(), F.size(recs))


def _first_documents(spark: SparkSession, folder: str) -> DataFrame:
    listing = path_versions(normalize_listing(read_raw(spark, folder).landing), "earliest")
    return parse_documents(listing)


def corrupt_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version whose content is not exactly one JSON object."""
    docs = parse_documents(normalize_listing(read_raw(spark, folder).landing))
    return docs.filter(F.col("document").isNull()).select("path", "modification_time", "length")


def skip_empty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """First versions of documents that carry at least one record, with the count."""
    docs = _first_documents(spark, folder)
    counted = docs.select("path", record_count(F.col("document")).alias("record_count"))
    return counted.filter(F.col("record_count") > 0)


def landing_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Partition folders and file stamp for every landed row, from its UTC write time."""
    listing = read_raw(spark, folder).landing.select("path", "modification_time")
    keys = landing_keys("modification_time")
    return listing.select("path", "modification_time", *[c.alias(n) for n, c in keys.items()])


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """File counts and bytes per date partition of the current (latest) files.

    Only path, time and length are read; the latest version's length comes
    from a fixed-width ``max_by`` in a hash aggregate.
    """
    listing = read_raw(spark, folder).landing.select("path", "modification_time", "length")
    current = listing.groupBy("path").agg(F.max_by("length", "modification_time").alias("length"))
    parts = current.select(
        partition_value("path", "year").alias("year"),
        partition_value("path", "month").alias("month"),
        partition_value("path", "day").alias("day"),
        "length",
    )
    return parts.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
    )


def latest_ingests(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most recently landed bronze documents with envelope fields.

    The ranking runs on (path, first landing time) only; content is fetched
    and parsed for the ``n`` winners alone, through a broadcast of ``n`` rows.
    """
    listing = read_raw(spark, folder).landing
    firsts = listing.groupBy("path").agg(F.min("modification_time").alias("landed_at"))
    top = (
        firsts.orderBy(F.col("landed_at").desc(), F.col("path").asc())
        .limit(n)
        .select(F.col("path").alias("source_file"), "landed_at")
    )
    winners = listing.join(
        F.broadcast(top),
        (F.col("path") == F.col("source_file")) & (F.col("modification_time") == F.col("landed_at")),
    ).select("source_file", "landed_at", "content")
    docs = parse_documents(winners)
    doc = F.col("document")
    ranked = docs.select(
        "landed_at",
        "source_file",
        field(doc, "title").alias("title"),
        field(doc, "total", "bigint").alias("total"),
        field(doc, "count", "bigint").alias("count"),
        record_count(F.col("document")).alias("record_count"),
    )
    w = Window.orderBy(F.col("landed_at").desc(), F.col("source_file").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "*")


def landing_delay_daily(spark: SparkSession, folder: str, late_seconds: int = LATE_FILE_SECONDS) -> DataFrame:
    """Per poll day: files landed, mean and max delay after the poll stamp, late files."""
    listing = read_raw(spark, folder).landing.select("path", "modification_time")
    firsts = listing.groupBy("path").agg(F.min("modification_time").alias("landed_at"))
    poll = poll_time_from_name("path")
    delay = (
        F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("poll_time"))
    ) / F.lit(1_000_000.0)
    files = firsts.select(poll.alias("poll_time"), delay.alias("delay"))
    return files.groupBy(F.to_date("poll_time").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("file_count"),
        round_half_up(F.avg("delay")).alias("mean_delay_seconds"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
        F.count_if(F.col("delay") >= F.lit(late_seconds)).alias("late_files"),
    )


def _json_type(value) -> F.Column:
    """JSON type name of a VARIANT value; null for JSON null."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )


def live_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every field seen in the live documents: first appearance, documents, JSON types.

    Top-level keys and keys inside ``records`` elements are listed as
    ``name`` and ``records.name``.  Per document the key set is reduced
    first, so the final aggregate sees one row per (document, field).
    """
    docs = _first_documents(spark, folder).filter(F.col("document").isNotNull())
    as_map = "map<string,variant>"
    top = docs.select(
        "path",
        "modification_time",
        F.explode(F.try_variant_get("document", "$", as_map)).alias("key", "value"),
    )
    elems = docs.select("path", "modification_time", F.explode(records_of("document")).alias("rec"))
    inner = elems.select(
        "path",
        "modification_time",
        F.explode(F.try_variant_get("rec", "$", as_map)).alias("key", "value"),
    ).withColumn("key", F.concat(F.lit("records."), F.col("key")))
    fields = top.unionByName(inner).select(
        "path", "modification_time", F.col("key").alias("field_path"), _json_type(F.col("value")).alias("t")
    )
    per_doc = fields.groupBy("field_path", "path").agg(F.min("modification_time").alias("seen"))
    seen = per_doc.groupBy("field_path").agg(
        F.min("seen").alias("first_seen"), F.count(F.lit(1)).alias("doc_count")
    )
    # Distinct (field, type) pairs first, so each field collects at most five names.
    types = (
        fields.filter(F.col("t").isNotNull())
        .select("field_path", "t")
        .distinct()
        .groupBy("field_path")
        .agg(F.array_sort(F.collect_set("t")).alias("json_types"))
    )
    empty = F.array().cast("array<string>")
    return seen.join(types, "field_path", "left").select(
        "field_path", "first_seen", "doc_count", F.coalesce("json_types", empty).alias("json_types")
    )


def _header_dimension(lines: DataFrame) -> DataFrame:
    return archive_headers(lines).select(
        "file_path", "header", header_names("header").alias("names")
    )


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed archive lines with the reason: wrong cell count or bad From Date."""
    return quarantine_lines(read_raw(spark, folder).archive)


def _lines_per_file(lines: DataFrame) -> DataFrame:
    """(file_path, line_count) over lines after the header, empty ones included."""
    return lines.groupBy("file_path").agg(F.count_if(F.col("line_no") >= 1).alias("line_count"))


def archive_header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header lines with their column, file and line counts."""
    lines = read_raw(spark, folder).archive
    per_file = archive_headers(lines).select("file_path", "header").join(_lines_per_file(lines), "file_path")
    return per_file.groupBy("header").agg(
        F.size(F.split(F.first("header"), ",", -1)).alias("column_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.sum("line_count").alias("line_count"),
    ).select("header", "column_count", "file_count", "line_count")


def unmatched_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files whose station key has no registry row."""
    raw = read_raw(spark, folder)
    files = _lines_per_file(raw.archive).withColumn("file_key", file_key("file_path"))
    keys = raw.registry.select(F.col("file_name").alias("file_key")).distinct()
    return join_dimension(files, keys, "file_key", "left_anti").select(
        "file_path", "file_key", "line_count"
    )


def stations_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Registry keys that no archive file carries, with their listing counts."""
    raw = read_raw(spark, folder)
    listed = raw.registry.groupBy("file_name").agg(F.count(F.lit(1)).alias("listing_count"))
    carried = (
        raw.archive.select("file_path").distinct().select(file_key("file_path").alias("file_name")).distinct()
    )
    return listed.join(carried, "file_name", "left_anti")


def duplicate_station_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Registry keys listed more than once, and how many distinct variants they have."""
    reg = read_raw(spark, folder).registry
    return (
        reg.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.count_distinct(F.struct("state", "city", "station_location")).alias("variant_count"),
        )
        .filter(F.col("listing_count") > 1)
    )


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive station key: files, data lines, time span, distinct and repeated hours.

    Distinct hours are counted from a (key, hour) pre-aggregate, so a station
    key holding a large share of all lines never gathers its lines in one task.
    """
    lines = read_raw(spark, folder).archive
    headers = _header_dimension(lines).select(
        "file_path", F.array_position("names", F.lit(FROM_DATE)).cast("int").alias("from_pos")
    )
    body = spread(lines.filter(F.col("line_no") >= 1).select("file_path", "line_no", "line"), "file_path", "line_no")
    body = body.select("file_path", split_cells("line").alias("cells"))
    joined = join_dimension(body, headers, "file_path")
    cell = F.when(F.col("from_pos") > 0, F.try_element_at("cells", F.col("from_pos")))
    t = F.when(cell.rlike(format_regex(ARCHIVE_TIME_FORMAT)), F.try_to_timestamp(cell, F.lit(ARCHIVE_TIME_FORMAT)))
    timed = joined.select(file_key("file_path").alias("file_key"), t.alias("t")).filter(F.col("t").isNotNull())
    per_hour = timed.groupBy("file_key", "t").agg(F.count(F.lit(1)).alias("n"))
    stats = per_hour.groupBy("file_key").agg(
        F.sum("n").alias("line_count"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
        F.count(F.lit(1)).alias("hour_count"),
    )
    files = (
        lines.select("file_path").distinct()
        .groupBy(file_key("file_path").alias("file_key"))
        .agg(F.count(F.lit(1)).alias("file_count"))
    )
    out = files.join(stats, "file_key", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_key",
        "file_count",
        F.coalesce("line_count", zero).alias("line_count"),
        "first_time",
        "last_time",
        F.coalesce("hour_count", zero).alias("hour_count"),
        (F.coalesce("line_count", zero) - F.coalesce("hour_count", zero)).alias("repeated_hours"),
    )


def bronze_station_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Station-mapping rows as landed, with their source file as lineage."""
    reg = read_raw(spark, folder).registry
    return reg.select("file_name", "state", "city", "station_location", "source_file")


def station_dimension(registry: DataFrame) -> DataFrame:
    """One current row per key: the latest landed row (ties: greatest source
    file, then state, city, station name, nulls lowest), with its row count."""
    best = F.max(F.struct("landed_at", "source_file", "state", "city", "station_location"))
    return registry.groupBy("file_name").agg(best.alias("_b"), F.count(F.lit(1)).alias("version_count")).select(
        "file_name",
        F.col("_b.state").alias("state"),
        F.col("_b.city").alias("city"),
        F.col("_b.station_location").alias("station_location"),
        F.col("_b.landed_at").alias("landed_at"),
        "version_count",
    )


def station_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    return station_dimension(read_raw(spark, folder).registry)


def station_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Live and registry spellings of one station that differ only in spaces or case."""
    live_names = silver_live(spark, folder).select(
        F.col("state").alias("live_state"),
        F.col("city").alias("live_city"),
        F.col("station").alias("live_station"),
    ).distinct()
    reg_names = read_raw(spark, folder).registry.select(
        F.col("state").alias("registry_state"),
        F.col("city").alias("registry_city"),
        F.col("station_location").alias("registry_station"),
    ).distinct()
    lf = live_names.select("*", *[fold_name(F.col(c)).alias(f"_l{i}") for i, c in enumerate(("live_state", "live_city", "live_station"))])
    rf = reg_names.select("*", *[fold_name(F.col(c)).alias(f"_r{i}") for i, c in enumerate(("registry_state", "registry_city", "registry_station"))])
    cond = (F.col("_l0") == F.col("_r0")) & (F.col("_l1") == F.col("_r1")) & (F.col("_l2") == F.col("_r2"))
    same = (
        F.col("live_state").eqNullSafe(F.col("registry_state"))
        & F.col("live_city").eqNullSafe(F.col("registry_city"))
        & F.col("live_station").eqNullSafe(F.col("registry_station"))
    )
    return lf.join(sized_broadcast(rf), cond).filter(~same).select(
        "live_state", "live_city", "live_station", "registry_state", "registry_city", "registry_station"
    )


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """Columns of a stored Parquet table and its files, rows and bytes.

    Reads only the hidden file metadata column, so no data column is decoded.
    """
    per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes")
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).alias("column_count"),
        F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}") for f in df.schema.fields]).alias("columns"),
        F.coalesce("file_count", F.lit(0).cast("bigint")).alias("file_count"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        F.coalesce("total_bytes", F.lit(0).cast("bigint")).alias("total_bytes"),
    )


def raw_table_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the three raw input tables stored under ``folder``."""
    raw = read_raw(spark, folder)
    return (
        table_profile(raw.landing, "landing_files")
        .unionByName(table_profile(raw.archive, "archive_lines"))
        .unionByName(table_profile(raw.registry, "station_registry"))
    )
