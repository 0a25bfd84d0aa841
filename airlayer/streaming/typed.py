"""CSV files of any header as one typed table that grows with them.

Every line is kept as text under its file's header names.  From the texts follow
facts on each column of each file: how many cells it has and which types fit them.
The table has one column per header name, of the narrowest type that fits all its
cells so far.  A new name adds a column, null in earlier rows.  A cell that does
not fit widens the column: only then is the table built anew from the texts, so that
no value is lost, and its name is pointed there.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.numbers import parse_measure
from airlayer.functions.times import ARCHIVE_TIME_FORMAT, parse_time
from airlayer.operators.joins import join_dimension
from airlayer.sources.files import numbered_lines, quoted_cells
from airlayer.streaming.catalog import add_columns, create_table, show_new_files
from airlayer.streaming.store import (
    BATCH_COLUMN,
    LayerStore,
    read_table,
    run_until_caught_up,
    write_batch,
)

#: Column types from the narrowest, and how a trimmed cell becomes one.
TYPES = ("bigint", "double", "timestamp", "string")
#: Columns that tell where a row comes from.
LINEAGE = ("file_path", "line_no", "landed_at")


def typed(cell: Column, type_: str) -> Column:
    """The cell as ``type_``, outer white space aside; null if it does not fit."""
    text = F.regexp_replace(cell, r"^\s+|\s+$", "")
    if type_ == "bigint":
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    if type_ == "double":
        return parse_measure(text)
    if type_ == "timestamp":
        return parse_time(text, ARCHIVE_TIME_FORMAT)
    return cell


def narrowest(fits: dict[str, Column]) -> Column:
    """The first type that fits; string if none does."""
    return F.coalesce(*[F.when(fits[t], F.lit(t)) for t in TYPES if t != "string"], F.lit("string"))


def named_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines as (file_path, line_no, landed_at, cells), cells by header name.

    Missing, blank and NA cells are left out, as are unnamed ones.  Of equal names
    in one header the first counts, and lines of a file without a header have none.
    """
    names = headers.select(
        "file_path", F.transform(quoted_cells("line"), lambda name: F.trim(name)).alias("names")
    ).dropDuplicates(["file_path"])
    pairs = F.filter(
        F.arrays_zip("names", "values"),
        lambda x, i: (x["names"] != "") & (F.array_position("names", x["names"]) == i + 1)
        & x["values"].rlike(r"\S") & ~x["values"].rlike(r"^\s*NA\s*$"),
    )
    rows = lines.where((F.col("line_no") >= 1) & F.col("line").rlike(r"\S")).withColumn("values", quoted_cells("line"))
    return join_dimension(rows, names, "file_path", "left").select(*LINEAGE, F.map_from_entries(pairs).alias("cells"))


def column_facts(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """For each file and column: its number of cells, and whether all fit each type."""
    cell = F.col("cell")
    found = cells.select("file_path", "landed_at", F.explode("cells").alias("column_name", "cell"))
    counted = found.groupBy("file_path", "column_name").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("value_count"),
        *[F.every(typed(cell, t).isNotNull()).alias(t) for t in TYPES],
    )
    named = headers.select(
        "file_path", F.explode(F.transform(quoted_cells("line"), lambda name: F.trim(name))).alias("column_name"), "landed_at",
        F.lit(0).cast("long").alias("value_count"), *[F.lit(True).alias(t) for t in TYPES],
    ).where("column_name != ''")
    return counted.unionByName(named.select(*counted.columns))


@dataclass(frozen=True)
class TypedTable:
    """A typed table of CSV files, and what is kept beside it."""

    store: LayerStore
    name: str
    about: tuple[str, str]

    def part(self, what: str) -> str:
        return self.store.table(f"{self.name}_{what}")

    def columns(self, spark: SparkSession) -> DataFrame:
        """One row per column: its type, its cells, and the first file with any.

        The first file is the earliest landed, then the smallest path.
        """
        has_cells = F.col("value_count") > 0
        facts = spark.read.parquet(self.part("facts")).groupBy("file_path", "column_name").agg(
            F.min("landed_at").alias("landed_at"), F.sum("value_count").alias("value_count"), *[F.every(t).alias(t) for t in TYPES]
        )
        first = F.min(F.when(has_cells, F.struct("landed_at", "file_path", narrowest({t: F.col(t) for t in TYPES}).alias("type"))))
        return facts.groupBy("column_name").agg(
            F.sum("value_count").alias("value_count"), first.alias("first"), *[F.every(t).alias(t) for t in TYPES]
        ).select(
            "column_name",
            F.when(has_cells, narrowest({t: F.col(t) for t in TYPES})).otherwise("string").alias("column_type"),
            "value_count", F.col("first.file_path").alias("first_file"), F.col("first.type").alias("first_type"),
        )

    def ingest(self, spark: SparkSession):
        """foreachBatch body: keep the texts, then add the rows to the typed table."""
        texts, headers, facts = (self.part(p) for p in ("texts", "headers", "facts"))

        def run(batch: DataFrame, batch_id: int) -> None:
            batch = numbered_lines(batch)
            write_batch(batch.where("line_no = 0").select("file_path", "line", "landed_at"), headers, batch_id)
            known = spark.read.parquet(headers).drop(BATCH_COLUMN)
            write_batch(named_cells(batch, known), texts, batch_id)
            mine = spark.read.parquet(f"{texts}/{BATCH_COLUMN}={batch_id}")
            write_batch(column_facts(mine, batch.where("line_no = 0")), facts, batch_id)
            self.grow(spark, mine, batch_id)

        return run

    def grow(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, with new columns, or build the table anew if a column widened.

        The folder of the table is known to the catalog.  A repeated batch replaces
        its own part only.
        """
        columns = table_columns({r["column_name"]: r["column_type"] for r in self.columns(spark).collect()})
        full = self.store.named(self.name)
        if spark.catalog.tableExists(full):
            stored = {f.name: f.dataType.simpleString() for f in spark.table(full).drop(*LINEAGE, BATCH_COLUMN).schema}
            if all(c in columns and columns[c][1] == type_ for c, type_ in stored.items()):
                folder = spark.sql(f"DESCRIBE FORMATTED {full}").where("col_name = 'Location'").first()["data_type"]
                new = shaped(rows, columns)
                new.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
                add_columns(spark, full, new.schema)
                show_new_files(spark, full)
                return
            spark.sql(f"DROP TABLE {full}")
        folder = f"{self.store.table(self.name)}/{uuid.uuid4().hex}"
        every = shaped(spark.read.parquet(self.part("texts")), columns, BATCH_COLUMN)
        every.write.partitionBy(BATCH_COLUMN).parquet(folder)
        show_new_files(spark, create_table(spark, self.store, self.name, self.about, every.schema, BATCH_COLUMN, folder))


def table_columns(types: dict[str, str]) -> dict[str, tuple[str, str]]:
    """Table columns as (header name, type).

    Spark ignores case in names, so header names that differ in case only, or
    are taken by the columns of lineage, get a mark of their own.
    """
    same = Counter(name.lower() for name in (*types, *LINEAGE, BATCH_COLUMN))
    return {
        name if same[name.lower()] == 1 else f"{name} #{zlib.crc32(name.encode()):08x}": (name, type_)
        for name, type_ in sorted(types.items())
    }


def shaped(rows: DataFrame, columns: dict[str, tuple[str, str]], *more: str) -> DataFrame:
    """Texts as typed columns, after the columns of lineage."""
    cells = [typed(F.col("cells")[name], type_).alias(column) for column, (name, type_) in columns.items()]
    return rows.select(*LINEAGE, *cells, *more)


def refresh_typed_table(spark: SparkSession, lines: DataFrame, table: TypedTable) -> None:
    """Take in the files that are new in ``lines``: a stream of numbered lines, or of
    a folder's files (``archive_folder_stream``)."""
    run_until_caught_up(lines.writeStream.foreachBatch(table.ingest(spark)), table.store.checkpoint(table.name))
