"""Reports whose ordering work is range-split at scale, re-run with tiny ranges."""

import pytest

from tallyframe.operators.ordering import ROWS_PER_BUCKET_CONF
from tallyframe.plans import education, game, realty
from tallyframe.plans.sql import reference_sql

from .conftest import data_dir
from .oracle import assert_same

JOBS = {
    ("game", "purchase_gaps"): game.purchase_gaps_job,
    ("game", "purchase_sessions"): game.purchase_sessions_job,
    ("game", "player_spend_tiers"): game.player_spend_tiers_job,
    ("game", "amount_percentiles_by_race"): game.amount_percentiles_by_race_job,
    ("game", "amount_profile"): game.amount_profile_job,
    ("realty", "flat_outlier_bounds"): realty.flat_outlier_bounds_job,
    ("realty", "town_yearly_price_index"): realty.town_yearly_price_index_job,
    ("realty", "exposure_profile"): realty.exposure_profile_job,
    ("realty", "town_unit_price_spread"): realty.town_unit_price_spread_job,
    ("realty", "unit_price_profile"): realty.unit_price_profile_job,
    ("education", "time_to_first_homework"): education.time_to_first_homework_job,
}


@pytest.mark.parametrize("rows_per_range", ["700"])
@pytest.mark.parametrize("key", sorted(JOBS))
def test_split_ranges_change_nothing(spark, key, rows_per_range):
    # 700 rows per range splits the larger tables into a few dozen ranges.
    folder = data_dir("odd")
    spark.conf.set(ROWS_PER_BUCKET_CONF, rows_per_range)
    try:
        assert_same(JOBS[key](spark, folder), reference_sql(*key), folder)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
