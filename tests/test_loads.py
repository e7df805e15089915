import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.plans import game, loads
from tallyframe.sources import Tables
from tallyframe.plans.sql import reference_sql
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.versioned import read_current

from .conftest import data_dir
from .oracle import assert_same


def test_purchases_clean_load(spark):
    folder = data_dir("odd")
    assert_same(loads.purchases_clean_load_job(spark, folder), reference_sql("loads", "purchases_clean_load"), folder)
    again = loads.purchases_clean_load_job(spark, folder)
    assert again.count() == again.select("transaction_id").distinct().count()


def test_listings_clean_load(spark):
    folder = data_dir("odd")
    assert_same(loads.listings_clean_load_job(spark, folder), reference_sql("loads", "listings_clean_load"), folder)


def _purchase(tid, player, amount, day):
    ts = dt.datetime(2024, 1, day, 10, 0, 0)
    return (tid, player, 1, None if amount is None else Decimal(amount), ts, ts + dt.timedelta(seconds=5))


def test_player_totals_merge_is_idempotent_and_order_free(spark):
    rows = [_purchase(1, 10, "5.00", 1), _purchase(2, 10, "-1.00", 2), _purchase(3, 11, None, 2),
            _purchase(4, 12, "7.50", 3), _purchase(4, 12, "7.50", 3)]
    df = spark.createDataFrame(rows, SCHEMAS["purchases"])
    first = df.where(F.col("transaction_id") <= 2)
    second = df.where(F.col("transaction_id") >= 2)
    root_a, root_b = tempfile.mkdtemp(), tempfile.mkdtemp()
    assert loads.merge_purchase_batch(first, root_a)
    assert loads.merge_purchase_batch(second, root_a)
    assert not loads.merge_purchase_batch(second, root_a)  # a repeated batch changes nothing
    assert loads.merge_purchase_batch(second, root_b)
    assert loads.merge_purchase_batch(first, root_b)
    got = {tuple(r) for r in read_current(spark, loads.TOTALS, root_a).collect()}
    other = {tuple(r) for r in read_current(spark, loads.TOTALS, root_b).collect()}
    assert got == other
    assert got == {(10, 2, Decimal("4.00"), dt.datetime(2024, 1, 2, 10)),
                   (11, 1, None, dt.datetime(2024, 1, 2, 10)),
                   (12, 1, Decimal("7.50"), dt.datetime(2024, 1, 3, 10))}


def test_player_totals_merge_reads_each_batch_once(spark):
    read, root = spark.sparkContext.accumulator(0), tempfile.mkdtemp()

    def merge(*rows):
        def counted(row):
            read.add(1)
            return row
        return loads.merge_purchase_batch(
            spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMAS["purchases"]), root)

    undated = (*_purchase(9, 13, "1.00", 1)[:4], None, dt.datetime(2024, 1, 1))
    assert merge(_purchase(1, 10, "5.00", 1), _purchase(2, 10, "1.00", 2))
    assert merge(_purchase(2, 10, "1.00", 2), _purchase(3, 10, "1.00", 2), undated)  # a date seen before
    assert merge(_purchase(4, 10, "1.00", 3), _purchase(4, 10, "1.00", 3), undated)  # a new date
    assert read.value == 8
    # purchases without a date can't be told from those merged before, so each batch's count
    assert {tuple(r) for r in read_current(spark, loads.TOTALS, root).collect()} == {
        (10, 4, Decimal(8), dt.datetime(2024, 1, 3, 10)), (13, 2, Decimal(2), None)}


def test_player_totals_merge_takes_a_mistyped_year(spark):
    root = tempfile.mkdtemp()
    batch = spark.createDataFrame([_purchase(1, 10, "5.00", 1)], SCHEMAS["purchases"]) \
        .withColumn("purchased_at", F.expr("timestamp_ntz'+20223-01-01 10:00:00'"))  # made up for this test
    assert loads.merge_purchase_batch(batch, root)
    assert not loads.merge_purchase_batch(batch, root)
    assert read_current(spark, loads.TOTALS, root).select("player_id", "purchases").collect() == [(10, 1)]


def test_player_totals_upsert_job_equals_batch_query(spark):
    folder = data_dir("sf0.001")
    got = loads.player_totals_upsert_job(spark, folder, root=tempfile.mkdtemp())
    assert_same(got, reference_sql("loads", "player_totals_upsert"), folder)


def test_enrolments_current_merge(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp()
    got = loads.enrolments_current_job(spark, folder, root=root)
    assert_same(got, reference_sql("education", "enrolments_current"), folder)
    enrolments = Tables(spark, folder).enrolments
    assert not loads.merge_enrolments_current(enrolments, root)  # rerun leaves it unchanged


def test_enrolments_merge_in_any_order(spark):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)

    def batch(*rows):
        return spark.createDataFrame([(1, 2, *row) for row in rows], SCHEMAS["enrolments"])

    root = tempfile.mkdtemp()
    assert loads.merge_enrolments_current(batch((1, jan)), root)
    assert loads.merge_enrolments_current(batch((1, feb)), root)  # only a new row
    assert tuple(loads.read_enrolments_current(spark, root).first()) == (1, 2, 1, feb, jan, 2)
    assert loads.merge_enrolments_current(batch((0, feb)), root)  # a tie that arrives late
    assert tuple(loads.read_enrolments_current(spark, root).first()) == (1, 2, 0, feb, jan, 2)
    assert not loads.merge_enrolments_current(batch((1, feb)), root)


def test_folders_keep_their_own_merged_tables(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        assert_same(loads.enrolments_current_job(spark, folder), reference_sql("education", "enrolments_current"), folder)


def test_refused_purchases_say_why(spark):
    rows = [_purchase(1, 10, "5.00", 1), _purchase(2, 99, None, 1), _purchase(3, 10, None, 1)]
    players = spark.createDataFrame([(10,)], "player_id long")
    clean, refused = loads.split_purchases(spark.createDataFrame(rows, SCHEMAS["purchases"]), players,
                                           spark.createDataFrame([(1,)], "item_code long"))
    assert [r.transaction_id for r in clean.collect()] == [1]
    assert {r.transaction_id: r.reason for r in refused.collect()} == {2: "unknown_player,missing_amount", 3: "missing_amount"}


def test_full_daily_revenue_run_replaces_the_table(spark):
    january = tempfile.mkdtemp()
    purchases = Tables(spark, data_dir("sf0.001")).purchases
    purchases.where("purchased_at < timestamp_ntz '2024-02-01'").write.parquet(f"{january}/purchases.parquet")
    year = game.daily_revenue_job(spark, data_dir("sf0.001")).count()
    assert game.daily_revenue_job(spark, data_dir("sf0.001"), days=["2024-01-03"]).count() == year
    assert game.daily_revenue_job(spark, january).count() == 31


def test_daily_reports_group_purchases_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(game, "PART_ROWS", 10)
    rows = [_purchase(k, k % 7, "2.00" if k % 3 else "-1.00", 1 + k % 2) for k in range(60)]
    purchases = spark.createDataFrame(rows + rows[:30], SCHEMAS["purchases"])  # half of them twice
    parts = game._once_by(purchases, "day", "player_id").groupBy("day", "player_id").count()
    assert parts.rdd.getNumPartitions() == 9
    assert sorted(tuple(r)[1:] for r in game.daily_revenue(purchases).collect()) == [
        (30, 7, Decimal(40), Decimal(-10), Decimal(30), 0)] * 2
    items = spark.createDataFrame([], SCHEMAS["game_items"])
    assert {tuple(r)[3:] for r in game.item_daily_sales(purchases, items).collect()} == {(20, 7, Decimal(40))}
