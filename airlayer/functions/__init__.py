"""Column-level building blocks: number and time parsing, rounding, path keys."""

from airlayer.functions.numbers import parse_measure, round_half_up, strict_double
from airlayer.functions.paths import (
    base_name,
    file_key,
    landing_keys,
    partition_value,
    poll_time_from_name,
)
from airlayer.functions.times import parse_time

__all__ = [
    "base_name",
    "file_key",
    "landing_keys",
    "parse_measure",
    "parse_time",
    "partition_value",
    "poll_time_from_name",
    "round_half_up",
    "strict_double",
]
