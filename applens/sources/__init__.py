"""Reading the applicant source tables (Parquet or header CSV) and writing outputs."""

from applens.sources.tables import read_source_table, read_source_tables, source_path
from applens.sources.csv import read_csv_table, write_csv_table
from applens.sources.output import (
    finished_versions,
    latest_version,
    mark_complete,
    new_version_path,
    output_root,
    read_output,
    shared_dir,
    write_output,
)

__all__ = [
    "read_source_table",
    "read_source_tables",
    "source_path",
    "read_csv_table",
    "write_csv_table",
    "finished_versions",
    "latest_version",
    "mark_complete",
    "new_version_path",
    "output_root",
    "read_output",
    "shared_dir",
    "write_output",
]
