"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shipwise.functions.text import (
    is_blank,
    not_blank,
    lenient_int,
    lenient_real,
    is_int_text,
    is_real_text,
    parse_order_ts,
    seconds_between,
    year_month,
)
from shipwise.functions.money import exact_sum
from shipwise.functions.rounding import round_half_away, round_half_even

__all__ = [
    "is_blank", "not_blank", "lenient_int", "lenient_real", "is_int_text", "is_real_text",
    "parse_order_ts", "seconds_between", "year_month", "exact_sum", "round_half_away", "round_half_even",
]
