"""Reusable analytic operators, free of domain names."""

from .asof import as_of_join
from .enrich import attach_child_count, enrich
from .gaps import event_gaps, sessionize
from .lifetimes import open_close_by_month
from .ordering import add_range_bucket, global_prefix, key_scan
from .percentiles import exact_percentiles, percentiles_wide
from .profiles import numeric_profile
from .scalars import row_values, with_row
from .shares import conditional_share, key_marker, participation_rate, per_entity_metrics, share_of_total
from .tiers import quantile_tiers, tier_of_position
from .trimming import Bound, inside_bounds, percentile_bounds, trim_outliers

__all__ = ["as_of_join", "attach_child_count", "enrich", "event_gaps", "sessionize", "add_range_bucket",
           "global_prefix", "key_scan", "exact_percentiles", "percentiles_wide",
           "conditional_share", "key_marker", "participation_rate", "share_of_total",
           "quantile_tiers", "tier_of_position", "Bound", "inside_bounds", "percentile_bounds", "trim_outliers",
           "row_values", "with_row", "numeric_profile", "per_entity_metrics", "open_close_by_month"]
