"""Column-level helpers: day bounds, epoch dates, zone-free timestamp arithmetic, rounding, ratios, dimension joins."""

from .columns import (count_when, day_bounds, epoch_to_date, in_day, instant_as_ntz, mean_of, micros_between,
                      ntz_as_instant, ntz_from_micros, ntz_micros, percentage, ratio, round2, sum_terms_or_zero,
                      time_of_day, time_of_day_text)
from .dimensions import unique_by

__all__ = [
    "count_when", "day_bounds", "epoch_to_date", "in_day", "instant_as_ntz", "mean_of", "micros_between",
    "ntz_as_instant", "ntz_from_micros", "ntz_micros", "percentage", "ratio", "round2", "sum_terms_or_zero",
    "time_of_day", "time_of_day_text", "unique_by",
]
