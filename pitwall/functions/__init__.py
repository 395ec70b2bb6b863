"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from pitwall.functions.columns import (
    clean_double,
    format_gap_seconds,
    format_lap_time,
    is_lapped_status,
    iso_date,
    lap_time_seconds,
    lenient_double,
    lenient_long,
    surrogate_key,
    whole_number,
)

__all__ = [
    "clean_double",
    "format_gap_seconds",
    "format_lap_time",
    "is_lapped_status",
    "iso_date",
    "lap_time_seconds",
    "lenient_double",
    "lenient_long",
    "surrogate_key",
    "whole_number",
]
