"""Column expressions: flags, numbers sent as text, ratios, labels and bands."""

from shelfwise.functions.expressions import (
    BAND_ORDER,
    MONEY,
    band_rank,
    classify_flow,
    coerce_date,
    is_true,
    key_text,
    nan_to_null,
    normalize_flag,
    number_from_text,
    ratio_double,
    reliability_band,
    safe_ratio,
    share_of,
    strip,
    sum0,
    truthy_flag,
    year_month_label,
)

__all__ = [
    "BAND_ORDER", "MONEY", "band_rank", "classify_flow", "coerce_date", "is_true", "key_text",
    "nan_to_null", "normalize_flag", "number_from_text", "ratio_double",
    "reliability_band", "safe_ratio", "share_of", "strip", "sum0",
    "truthy_flag", "year_month_label",
]
