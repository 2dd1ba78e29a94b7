"""Sources and sinks: trip files, the CSV lookup and named stage tables."""

from tripcarbon.sources.deliveries import (
    align_to_schema,
    monthly_file_paths,
    read_monthly_files,
    read_monthly_range,
    read_trip_file,
    rename_like,
    schema_drift,
    stack_deliveries,
)
from tripcarbon.sources.lookup import LOOKUP_SCHEMA, read_lookup_csv
from tripcarbon.sources.tables import StageTables, new_stage_folder, shared_root

__all__ = [
    "LOOKUP_SCHEMA",
    "StageTables",
    "align_to_schema",
    "monthly_file_paths",
    "new_stage_folder",
    "read_lookup_csv",
    "read_monthly_files",
    "read_monthly_range",
    "read_trip_file",
    "rename_like",
    "schema_drift",
    "shared_root",
    "stack_deliveries",
]
