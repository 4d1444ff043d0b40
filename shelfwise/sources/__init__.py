"""Sources and sinks: Parquet star schema, delimited text, column contracts."""

from shelfwise.sources.contracts import (
    JOB_REQUIREMENTS,
    MissingColumnsError,
    check_job_inputs,
    conform_columns,
    missing_columns,
    require_columns,
    resolve_column,
)
from shelfwise.sources.delimited import read_delimited, read_delimited_typed, write_delimited
from shelfwise.sources.tables import STAR_TABLES, Tables, load_tables, read_table

__all__ = [
    "JOB_REQUIREMENTS", "MissingColumnsError", "check_job_inputs", "conform_columns", "missing_columns",
    "require_columns", "resolve_column", "read_delimited", "read_delimited_typed",
    "write_delimited", "STAR_TABLES", "Tables", "load_tables", "read_table",
]
