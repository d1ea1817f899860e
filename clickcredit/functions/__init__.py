"""Column expressions: predicates, calendar labels, guarded ratios, orderings."""

from clickcredit.functions.predicates import (
    PAID_MEDIA,
    PURCHASE_REASONS,
    PURCHASE_STATUSES,
    is_paid,
    is_purchase,
)
from clickcredit.functions.calendar import (
    calendar_day,
    clock_hour,
    day_label,
    month_label,
    week_label,
    week_start,
    year_label,
)
from clickcredit.functions.ordering import Asc, Desc, epoch_micros, first_by_order

__all__ = [
    "Asc",
    "Desc",
    "PAID_MEDIA",
    "PURCHASE_REASONS",
    "PURCHASE_STATUSES",
    "calendar_day",
    "clock_hour",
    "day_label",
    "epoch_micros",
    "first_by_order",
    "is_paid",
    "is_purchase",
    "month_label",
    "week_label",
    "week_start",
    "year_label",
]
