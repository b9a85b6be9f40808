"""Column-level helpers shared by every domain job."""

from starmetrics.functions.nulls import (
    blank_add,
    blank_sub,
    count_or_null,
    growth,
    safe_div,
    single_value,
)
from starmetrics.functions.dates import (
    month_index,
    month_start_of_index,
    whole_days_floor,
    whole_days_trunc,
)
from starmetrics.functions.rules import (
    band_lower_bounds,
    band_upper_bounds,
    first_substring_match,
)
from starmetrics.functions.captions import (
    format_decimal,
    month_year_label,
    round_half_up,
)

__all__ = [
    "blank_add",
    "blank_sub",
    "count_or_null",
    "growth",
    "safe_div",
    "single_value",
    "month_index",
    "month_start_of_index",
    "whole_days_floor",
    "whole_days_trunc",
    "band_lower_bounds",
    "band_upper_bounds",
    "first_substring_match",
    "format_decimal",
    "month_year_label",
    "round_half_up",
]
