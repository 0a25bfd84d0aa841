"""Readers for the three raw inputs and for stored layer tables."""

from airlayer.sources.archive import archive_headers, data_lines, header_names
from airlayer.sources.landing import (
    bronze_documents,
    normalize_listing,
    parse_documents,
    path_versions,
)
from airlayer.sources.raw import RawTables, read_raw
from airlayer.sources.tables import read_layer

__all__ = [
    "RawTables",
    "archive_headers",
    "bronze_documents",
    "data_lines",
    "header_names",
    "normalize_listing",
    "parse_documents",
    "path_versions",
    "read_layer",
    "read_raw",
]
