"""Keys derived from file paths and landing times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive file names carry the station key followed by this extension.
CSV_SUFFIX_PATTERN = r"\.csv"

# Live landing files are named aq_feed_<yyyyMMdd_HHmmss>_<node>.json.
POLL_STAMP_PATTERN = r"aq_feed_([0-9]{8}_[0-9]{6})"
POLL_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_key(path: Column | str, pattern: str = CSV_SUFFIX_PATTERN) -> Column:
    """Station key of an archive file: base name with every ``.csv`` removed.

    The pattern is unanchored and case-sensitive, as the archive names it.
    """
    return F.regexp_replace(base_name(path), pattern, "")


def partition_value(path: Column | str, name: str) -> Column:
    """Text after ``name=`` in a Hive-style partitioned path, as written."""
    return F.regexp_extract(_col(path), name + r"=([^/]*)", 1)


def poll_time_from_name(path: Column | str) -> Column:
    """Poll stamp written in a landing file name, as a wall-clock timestamp."""
    stamp = F.regexp_extract(base_name(path), POLL_STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(POLL_STAMP_FORMAT)))


def landing_keys(time_col: Column | str) -> dict[str, Column]:
    """Partition folders and a file-name stamp from a UTC write time."""
    t = _col(time_col)
    return {
        "year": F.date_format(t, "yyyy"),
        "month": F.date_format(t, "MM"),
        "day": F.date_format(t, "dd"),
        "file_stamp": F.date_format(t, POLL_STAMP_FORMAT),
    }
