"""Column helpers: UTC parsing, fractional hours, lengths, logs and labels."""

from mergewise.functions.columns import (
    clamp,
    finite_or_null,
    hours_between,
    safe_log1p,
    text_length,
    to_label,
    to_utc,
)

__all__ = ["clamp", "finite_or_null", "hours_between", "safe_log1p", "text_length", "to_label", "to_utc"]
