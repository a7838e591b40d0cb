"""Column expressions shared by the operators; all run inside the JVM."""

from adspark.functions.metrics import (
    count_true,
    ctr_fraction_half_even,
    ctr_percent_half_up,
    ctr_percent_raw,
    money_sum,
    ratio_half_up,
)
from adspark.functions.targeting import (
    TARGET_COUNTRIES,
    target_age_max,
    target_age_min,
    target_country,
    target_interests,
)
from adspark.functions.text import (
    click_flag,
    parse_click_time,
    split_tokens,
    strip_edges,
)

__all__ = [
    "TARGET_COUNTRIES", "click_flag", "count_true", "ctr_fraction_half_even",
    "ctr_percent_half_up", "ctr_percent_raw", "money_sum", "parse_click_time",
    "ratio_half_up", "split_tokens", "strip_edges", "target_age_max", "target_age_min",
    "target_country", "target_interests",
]
