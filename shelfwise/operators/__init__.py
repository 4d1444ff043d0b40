"""Relational building blocks shared by the plans."""

from shelfwise.operators.lookups import (
    attach_calendar,
    attach_dimension,
    coerce_numeric,
    attach_endpoint_roles,
    bounded_broadcast,
    month_calendar,
    store_roles,
)
from shelfwise.operators.report import REPORT_COLUMNS, REPORT_SCHEMA, build_report, smallest_examples
from shelfwise.operators.statistics import describe_values, key_counts, stack_metrics

__all__ = [
    "attach_calendar", "attach_dimension", "coerce_numeric", "attach_endpoint_roles", "bounded_broadcast",
    "month_calendar", "store_roles", "REPORT_COLUMNS", "REPORT_SCHEMA", "build_report", "smallest_examples",
    "describe_values", "key_counts", "stack_metrics",
]
