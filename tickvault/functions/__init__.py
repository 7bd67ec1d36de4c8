"""Column expressions shared by batch and streaming operators."""

from tickvault.functions.parsing import (
    DECIMAL,
    parse_bool_text,
    parse_decimal,
    parse_int_text,
)
from tickvault.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    run_date,
    run_date_parts,
    timestamp_to_epoch_ms,
)

__all__ = [
    "DECIMAL",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "parse_bool_text",
    "parse_decimal",
    "parse_int_text",
    "run_date",
    "run_date_parts",
    "timestamp_to_epoch_ms",
]
