"""Flattening live envelopes and reshaping wide archive rows into tall readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlayer.functions.numbers import parse_measure, strict_double
from airlayer.functions.times import LIVE_TIME_FORMATS, parse_time
from airlayer.sources.landing import record_structs

# Fields of one live record, all carried as JSON strings.
RECORD_FIELDS = (
    "country",
    "state",
    "city",
    "station",
    "latitude",
    "longitude",
    "last_update",
    "pollutant_id",
    "min_value",
    "max_value",
    "avg_value",
)

# Typed reading columns and the record field each one comes from.
MEASURE_FIELDS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "pollutant_min": "min_value",
    "pollutant_max": "max_value",
    "pollutant_avg": "avg_value",
}

# Column order of a typed live reading.
READING_COLUMNS = (
    "country",
    "state",
    "city",
    "station",
    "latitude",
    "longitude",
    "observation_time",
    "pollutant_id",
    "pollutant_min",
    "pollutant_max",
    "pollutant_avg",
)


def explode_records(docs: DataFrame, keep: Sequence[str] = (), document: str = "document") -> DataFrame:
    """One row per element of ``records``; null, empty or missing arrays give none.

    Each element becomes a struct of the record fields as text;
    ``record_pos`` keeps its position in the document.
    """
    return docs.select(
        *keep, F.posexplode(record_structs(document, RECORD_FIELDS)).alias("record_pos", "record")
    )


def flatten_record(df: DataFrame, record: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """Lift the record's fields to string columns, text unchanged."""
    return df.select(*keep, *[F.col(record).getField(name).alias(name) for name in RECORD_FIELDS])


def type_reading_columns(strict: bool = False) -> dict[str, Column]:
    """Typed measure and time columns computed from flattened record fields."""
    cast = strict_double if strict else parse_measure
    out = {name: cast(F.col(src)) for name, src in MEASURE_FIELDS.items()}
    out["observation_time"] = parse_time(F.col("last_update"), *LIVE_TIME_FORMATS)
    return out


def typed_readings(flat: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Live readings in ``READING_COLUMNS`` order followed by ``keep`` columns."""
    typed = type_reading_columns(strict)
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in READING_COLUMNS]
    return flat.select(*cols, *keep)


def to_tall(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "pollutant_id",
    value_col: str = "pollutant_avg",
) -> DataFrame:
    """Unpivot named measure columns into (name, value) rows; nulls are kept."""
    return df.unpivot(
        list(ids),
        [F.col(f"`{v}`") for v in values],
        variableColumnName=name_col,
        valueColumnName=value_col,
    )


def drop_missing(df: DataFrame, column: str = "pollutant_avg") -> DataFrame:
    return df.filter(F.col(column).isNotNull())
