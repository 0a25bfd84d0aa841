"""Number parsing and rounding for measures that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optionally signed: "12", "12.0", ".5", "1e2".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Literal text that stands for "not a number" in the feeds.
NAN_TEXT = "NaN"

# Values at or beyond this magnitude skip the decimal rounding path (it would overflow).
_DECIMAL_SAFE_LIMIT = 1e17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c: Column | str) -> Column:
    """Lenient measure typing: trim spaces, read a decimal or exponent number.

    ``"NaN"`` becomes NaN; anything else that is not a number (``NA``, empty,
    null, ``--``) becomes null instead of failing the job.
    """
    text = F.trim(_col(c))
    return (
        F.when(text == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def strict_double(c: Column | str) -> Column:
    """Strict typing: fail the job on any text that is not a number.

    Null stays null; ``NaN`` and padded numbers are accepted as in
    ``parse_measure``.  Anything else raises an error naming the value,
    whatever the session's ANSI setting.
    """
    x = _col(c)
    text = F.trim(x)
    ok = (text == F.lit(NAN_TEXT)) | text.rlike(NUMBER_PATTERN)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(ok, parse_measure(x))
        .otherwise(F.raise_error(F.concat(F.lit("not a number: '"), x, F.lit("'"))).cast("double"))
    )


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up on the decimal value of a double, keeping NaN and infinities.

    Going through a decimal makes ties (x.xx5) round away from zero the way a
    person reading the printed value expects, independent of binary error.
    """
    x = _col(c)
    plain = F.round(x, scale)
    via_decimal = F.round(x.cast("decimal(38,12)"), scale).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (F.abs(x) >= F.lit(_DECIMAL_SAFE_LIMIT)), plain)
        .otherwise(via_decimal)
    )
