"""All standing reports in one run, for a nightly schedule."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ..sources import read_written, write_table
from . import education, game, realty

REPORTS = {
    "game_payer_share": game.payer_share_job,
    "game_buyer_share_by_race": game.buyer_share_by_race_job,
    "game_amount_profile": game.amount_profile_job,
    "game_zero_purchases": game.zero_purchases_job,
    "game_payer_activity": game.payer_activity_job,
    "game_item_popularity": game.item_popularity_job,
    "game_race_activity": game.race_activity_job,
    "game_purchase_frequency": game.purchase_frequency_job,
    "edu_enrolment_mart": education.enrolment_mart_job,
    "realty_date_range": realty.date_range_job,
    "realty_settlement_types": realty.settlement_types_job,
    "realty_exposure_profile": realty.exposure_profile_job,
    "realty_closed_share": realty.closed_share_job,
    "realty_metro_share": realty.metro_share_job,
    "realty_unit_price_profile": realty.unit_price_profile_job,
    "realty_area_profile": realty.area_profile_job,
    "realty_exposure_segments": realty.exposure_segments_job,
    "realty_seasonality": realty.seasonality_job,
    "realty_town_ranking": realty.town_ranking_job,
}
AT_ONCE = 4  # reports that run side by side, so that small ones don't leave the cluster idle


def run_all_reports(spark: SparkSession, data_dir: str | None, as_of: str | None = None) -> DataFrame:
    """Write every standing report as a table ``reports/<name>`` and list the tables with their rows and columns.

    ``as_of`` is the day to which months of enrolment are counted, by default today. A rerun replaces the
    tables. If a report fails, the run fails with its error; reports that were written stay.
    """
    jobs = REPORTS | {"edu_enrolment_mart": partial(education.enrolment_mart_job, as_of=as_of)}

    def run(name: str) -> tuple[str, int, int]:
        table = read_written(spark, write_table(jobs[name](spark, data_dir), f"reports/{name}"))
        return name, table.count(), len(table.columns)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = list(pool.map(run, jobs))
    return spark.createDataFrame(written, "report string, row_count long, column_count int")
