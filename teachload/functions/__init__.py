"""Scalar column functions: text cleaning, flag normalisation, display formats."""

from teachload.functions.folding import fold_text
from teachload.functions.formatting import (
    format_metric,
    format_timestamp,
    period_label,
)
from teachload.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_null,
    fold_name,
    is_flagged,
    nan_to_null,
    normalize_flag,
    strip_unicode,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "blank_to_null",
    "fold_name",
    "fold_text",
    "format_metric",
    "format_timestamp",
    "is_flagged",
    "nan_to_null",
    "normalize_flag",
    "period_label",
    "strip_unicode",
]
