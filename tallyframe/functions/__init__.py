"""Column-level helpers: safe ratios, rounding, calendar arithmetic, labels and text."""

from .numeric import ratio, round_half_up, percent
from .dates import (add_whole_days, calendar_months, full_month_field, iso_week_monday,
                    month_start, parse_iso_date)
from .labels import label_ranges
from .text import normalise_name

__all__ = ["ratio", "round_half_up", "percent", "add_whole_days", "calendar_months",
           "full_month_field", "iso_week_monday", "month_start", "parse_iso_date",
           "label_ranges", "normalise_name"]
