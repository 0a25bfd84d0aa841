"""Strict timestamp parsing with a list of accepted formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format used by the live feed first, then the archive's format as a fallback.
LIVE_TIME_FORMATS = ("dd-MM-yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FIELD_WIDTHS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def format_regex(fmt: str) -> str:
    """Regex that accepts exactly the digit widths of a datetime pattern."""
    out, i = [], 0
    while i < len(fmt):
        for token, width in _FIELD_WIDTHS.items():
            if fmt.startswith(token, i):
                out.append("[0-9]{%d}" % width)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_time(c: Column | str, *formats: str) -> Column:
    """Parse text with the first matching format, else null.

    Each format must match digit for digit (``4-3-2026 5:00:00`` is rejected)
    and name a real calendar time (``31-02-2026`` is rejected).
    """
    x = F.col(c) if isinstance(c, str) else c
    fmts = formats or LIVE_TIME_FORMATS

    def read(fmt: str) -> Column:
        # Spark's own notation needs no formatter, which takes twice as long.
        return x.try_cast("timestamp") if fmt == ARCHIVE_TIME_FORMAT else F.try_to_timestamp(x, F.lit(fmt))

    tries = [F.when(x.rlike(format_regex(f)), read(f)) for f in fmts]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)
