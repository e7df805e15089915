import pytest

from tallyframe.plans import game
from tallyframe.plans.game import sales
from tallyframe.plans.sql import reference_sql

from .conftest import data_dir
from .oracle import assert_same

JOBS = {
    "payer_share": game.payer_share_job,
    "buyer_share_by_race": game.buyer_share_by_race_job,
    "amount_profile": game.amount_profile_job,
    "zero_purchases": game.zero_purchases_job,
    "payer_activity": game.payer_activity_job,
    "item_popularity": game.item_popularity_job,
    "race_activity": game.race_activity_job,
    "purchase_frequency": game.purchase_frequency_job,
    "player_purchase_summary": game.player_purchase_summary_job,
    "purchase_gaps": game.purchase_gaps_job,
    "purchase_sessions": game.purchase_sessions_job,
    "player_spend_tiers": game.player_spend_tiers_job,
    "top_items_by_race": game.top_items_by_race_job,
    "item_name_collisions": game.item_name_collisions_job,
    "daily_revenue": game.daily_revenue_job,
    "item_daily_sales": game.item_daily_sales_job,
    "monthly_active_buyers": game.monthly_active_buyers_job,
    "registration_cohort_conversion": game.registration_cohort_conversion_job,
    "player_retention_by_cohort": game.player_retention_by_cohort_job,
    "cohort_revenue_curve": game.cohort_revenue_curve_job,
    "item_repeat_buyers": game.item_repeat_buyers_job,
    "refund_rate_by_item": game.refund_rate_by_item_job,
    "late_arrival_profile": game.late_arrival_profile_job,
    "payer_flag_consistency": game.payer_flag_consistency_job,
    "amount_percentiles_by_race": game.amount_percentiles_by_race_job,
    "purchases_mart": sales.purchases_mart_job,
    "revenue_cube": sales.revenue_cube_job,
    "revenue_restatements": sales.revenue_restatements_job,
    "items_bought_together": sales.items_bought_together_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    ordered = "count_players" if name == "item_popularity" else None
    assert_same(JOBS[name](spark, folder), reference_sql("game", name), folder, ordered_by=ordered)
