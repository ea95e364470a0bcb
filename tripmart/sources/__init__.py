"""Reading trip files, the zone lookup and stored report requests."""

from tripmart.sources.requests import read_requests
from tripmart.sources.trip_files import (
    conform_to_raw,
    file_column_names,
    normalize_columns,
    read_trip_file,
    trip_files_in,
    union_trip_files,
    validate_trip_files,
)
from tripmart.sources.zone_lookup import load_zone_seed, read_zone_table

__all__ = [
    "conform_to_raw",
    "file_column_names",
    "load_zone_seed",
    "normalize_columns",
    "read_requests",
    "read_trip_file",
    "read_zone_table",
    "trip_files_in",
    "union_trip_files",
    "validate_trip_files",
]
