"""Column helpers shared by the analyses: calendar arithmetic, exact rounding, text typing."""

from shopfloor.functions.dates import (
    add_months_to,
    in_year,
    month_diff,
    month_label,
    since,
    weekday_name,
)
from shopfloor.functions.numeric import half_up_ratio, revenue

__all__ = [
    "add_months_to",
    "in_year",
    "month_diff",
    "month_label",
    "since",
    "weekday_name",
    "half_up_ratio",
    "revenue",
]
