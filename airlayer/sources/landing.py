"""Live landing files: versions per path, JSON parsing and the bronze envelope.

A landed file is one indented JSON document.  Parsing goes through Spark's
VARIANT type, so bronze keeps every field a document carries, including fields
that appear only in later files (additive schema growth without rewrites), and
silver projects the fixed set of fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from airlayer.operators.joins import sized_broadcast
from airlayer.operators.partitioning import spread

# Text that starts with '{' and ends with '}', JSON white space allowed around it.
_OBJECT_START = r"^[ \t\r\n]*\{"
_OBJECT_END = r"\}[ \t\r\n]*$"


def normalize_listing(df: DataFrame) -> DataFrame:
    """Bring a file listing to (path, modification_time, length, content string).

    Accepts the landing table as stored or the output of the ``binaryFile``
    source (``modificationTime`` and binary ``content``).
    """
    cols = set(df.columns)
    mtime = F.col("modification_time") if "modification_time" in cols else F.col("modificationTime")
    content = F.col("content")
    if isinstance(df.schema["content"].dataType, BinaryType):
        content = content.cast("string")
    return df.select(
        F.col("path"),
        mtime.alias("modification_time"),
        F.col("length"),
        content.alias("content"),
    )


def rewritten_paths(listing: DataFrame, keep: str) -> DataFrame:
    """The version to keep of each path that is listed more than once, and how many
    copies of that version there are.  Only paths and times are read."""
    pick = F.min if keep == "earliest" else F.max
    return (
        listing.select("path", "modification_time").repartition("path")
        .groupBy("path", "modification_time").count()
        .groupBy("path").agg(pick(F.struct("modification_time", "count")).alias("kept"), F.sum("count").alias("rows"))
        .where("rows > 1")
        .select(F.col("path").alias("_path"), F.col("kept.modification_time").alias("_time"), F.col("kept.count").alias("_copies"))
    )


def path_versions(listing: DataFrame, keep: str = "earliest") -> DataFrame:
    """One row per path: its earliest- or latest-modified version.

    The earliest version is what an exactly-once file ingest sees (a rewrite of
    an already ingested path is not read again); the latest is what a fresh
    batch read of the folder sees.  Rewrites are rare, so they are found first,
    from paths and times, and then left out where the files are read: contents
    are not shuffled.  Only a version listed in several copies is sent to one
    place, to keep one of them.  A listing with fewer splits than cores is
    dealt out, because parsing costs far more than moving it.
    """
    rewritten = sized_broadcast(rewritten_paths(listing, keep))
    found = spread(listing, "path").join(rewritten, F.col("path").eqNullSafe(F.col("_path")), "left").where(
        F.col("_copies").isNull() | F.col("modification_time").eqNullSafe(F.col("_time"))
    )
    if rewritten.where("_copies > 1").isEmpty():
        return found.select(*listing.columns)
    single = F.coalesce(F.col("_copies"), F.lit(1)) == 1
    return found.where(single).union(found.where(~single).dropDuplicates(["path"])).select(*listing.columns)


def json_object(content: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON object, else null.

    The parser stops after the first value, so the text is parsed inside an
    array with an end mark: anything else between the two shows.  It is parsed
    once, also in a filter, and searched for its last brace only if it does not
    end with one.
    """
    ends = content.endswith("}") | content.endswith("}\n") | content.rlike(_OBJECT_END)
    looks_like_object = content.rlike(_OBJECT_START) & ends
    parsed = F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), content, F.lit(',"end"]'))))

    def only_value(values: Column) -> Column:
        alone = (F.try_variant_get(values, "$[1]", "string") == "end") & F.try_variant_get(values, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(values, "$[0]", "variant"))

    return F.transform(F.array(parsed), only_value)[0]


def parse_documents(listing: DataFrame) -> DataFrame:
    """Add ``document`` (VARIANT, null unless the content is a JSON object).

    It comes from a generator, which filters on it stay behind: each text is
    parsed once, however often the document is used.
    """
    return listing.select("*", F.explode(F.array(json_object(F.col("content")))).alias("document"))


def records_of(document: Column | str = "document") -> Column:
    """The ``records`` array as array<variant>; null when missing or not an array."""
    doc = F.col(document) if isinstance(document, str) else document
    return F.try_variant_get(doc, "$.records", "array<variant>")


def record_structs(document: Column | str, fields: tuple[str, ...]) -> Column:
    """The ``records`` array as structs of the named string fields.

    The whole array is cast in one step; only when that fails (an element
    that is not an object, a field holding an object) are the elements
    read one field at a time, so one odd element never costs a document its
    other records.
    """
    doc = F.col(document) if isinstance(document, str) else document
    struct_type = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    fast = F.try_variant_get(doc, "$.records", struct_type)
    slow = F.transform(
        records_of(doc), lambda r: F.struct(*[field(r, f).alias(f) for f in fields])
    )
    return F.coalesce(fast, slow)


def field(v: Column, name: str, type_: str = "string") -> Column:
    """A named field of a JSON object held in a VARIANT, cast leniently."""
    return F.try_variant_get(v, f"$.{name}", type_)


def bronze_documents(listing: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze live rows: one per landed path (first version), corrupt ones included.

    Columns: source_file, landed_at, length, document (VARIANT, the whole parsed
    document), corrupt_record (the text when it is not a JSON object) and
    bronze_ingested_at.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    docs = parse_documents(path_versions(normalize_listing(listing), "earliest"))
    return docs.select(
        F.col("path").alias("source_file"),
        F.col("modification_time").alias("landed_at"),
        F.col("length"),
        F.col("document"),
        F.when(F.col("document").isNull(), F.col("content")).alias("corrupt_record"),
        stamp.alias("bronze_ingested_at"),
    )
