"""Scalar column expressions: rounding, durations, cause mapping and flags."""

from gridlake.functions.causes import (
    CAUSE_VOCABULARY,
    UNKNOWN,
    clean_cause_key,
    is_listed,
    normalise_cause,
)
from gridlake.functions.durations import (
    duration_hundredths,
    duration_minutes,
    in_month_range,
    month_bucket,
    ntz_literal,
)
from gridlake.functions.flags import flag_unplanned, label_vs_average, nan_as_null
from gridlake.functions.rounding import r2, r3, ratio, round_half_even, sum_or_zero

__all__ = [
    "CAUSE_VOCABULARY",
    "UNKNOWN",
    "clean_cause_key",
    "duration_hundredths",
    "duration_minutes",
    "flag_unplanned",
    "in_month_range",
    "is_listed",
    "label_vs_average",
    "month_bucket",
    "nan_as_null",
    "normalise_cause",
    "ntz_literal",
    "r2",
    "r3",
    "ratio",
    "round_half_even",
    "sum_or_zero",
]
