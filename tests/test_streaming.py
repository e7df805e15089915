import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.sources.schemas import SCHEMAS
from tallyframe.streaming import purchases as stream, regulars


def _row(tid, player, amount, made, delay_s):
    made_at = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=made)
    return (tid, player, 7, None if amount is None else Decimal(amount), made_at,
            made_at + dt.timedelta(seconds=delay_s))


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, SCHEMAS["purchases"]).coalesce(1).write.parquet(os.path.join(landing, name))


def test_streams_dedupe_keep_late_rows_and_resume(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    first = [_row(1, 10, "3.00", 0, 5), _row(1, 10, "3.00", 0, 5), _row(2, 11, "-1.00", 10, 90_000),
             _row(3, 11, None, 70, 5)]
    second = [_row(2, 11, "-1.00", 10, 90_000), _row(4, 10, "2.50", 15, 20 * 86_400), _row(5, 12, "4.00", 130, 86_400)]
    paths = {k: os.path.join(work, k) for k in ["table", "alerts", "store", "hourly", "c1", "c2", "c3"]}

    def run_all():
        stream.run_ingest(spark, f"{landing}/*", paths["table"], paths["c1"])
        stream.run_late_alerts(spark, f"{landing}/*", paths["alerts"], paths["c2"])
        stream.run_hourly_revenue(spark, f"{landing}/*", paths["store"], paths["hourly"], paths["c3"])

    _land(spark, landing, "a", first)
    run_all()
    _land(spark, landing, "b", second)
    run_all()  # resumes from the saved progress
    run_all()  # nothing new: nothing changes

    table = stream.read_appended(spark, paths["table"])
    assert sorted(r.transaction_id for r in table.collect()) == [1, 2, 3, 4, 5]
    alerts = {r.transaction_id: r.delay_seconds for r in stream.read_appended(spark, paths["alerts"]).collect()}
    assert alerts == {2: 90_000, 4: 20 * 86_400}  # exactly one day late is not late
    hourly = {r.hour: (r.purchases, r.net_amount, r.buyers)
              for r in stream.read_hourly_revenue(spark, paths["hourly"]).collect()}
    assert hourly == {dt.datetime(2024, 3, 1, 0): (3, Decimal("4.50"), 1),
                      dt.datetime(2024, 3, 1, 1): (1, None, 0),
                      dt.datetime(2024, 3, 1, 2): (1, Decimal("4.00"), 1)}


def test_files_out_of_arrival_order_lose_nothing(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    for k, day in enumerate([1, 10, 5, 12, 5]):  # the last is a copy of the third
        _land(spark, landing, f"f{k}", [_row(day, 10, "1.00", day * 1440, 90_000)])
        stream.run_ingest(spark, f"{landing}/*", f"{work}/table", f"{work}/c1", files_per_batch=1)
        stream.run_late_alerts(spark, f"{landing}/*", f"{work}/alerts", f"{work}/c2", files_per_batch=1)
        stream.run_hourly_revenue(spark, f"{landing}/*", f"{work}/store", f"{work}/hourly", f"{work}/c3", files_per_batch=1)
    for table in ("table", "alerts"):
        assert sorted(r.transaction_id for r in stream.read_appended(spark, f"{work}/{table}").collect()) == [1, 5, 10, 12]
    assert [r.purchases for r in stream.read_hourly_revenue(spark, f"{work}/hourly").collect()] == [1] * 4


def test_regular_buyers_are_noticed_whatever_the_order_of_arrival(spark):
    work = tempfile.mkdtemp(prefix="run-")
    players = spark.createDataFrame([(10, 1), (11, 0)], "player_id long, payer int")

    def after(name, rows):
        _land(spark, f"{work}/landing", name, rows)
        regulars.run_regular_buyers(spark, f"{work}/landing/*", f"{work}/notices", f"{work}/c", min_purchases=3)
        found = regulars.read_regular_buyers(spark, f"{work}/notices", players).collect()
        return {(r.player_id, r.payer, (r.reached_at - dt.datetime(2024, 3, 1)).total_seconds() / 60) for r in found}

    assert after("a", [_row(1, 10, "1.00", 50, 5), _row(1, 10, "1.00", 50, 5), _row(2, 10, "0.00", 51, 5),
                       _row(3, 10, None, 52, 5), _row(4, 10, "-1.00", 60, 5), _row(20, 12, "1.00", 1, 5)]) == set()
    assert after("b", [_row(1, 10, "1.00", 50, 5), _row(5, 10, "1.00", 70, 5), _row(21, 12, "1.00", 1, 5),
                       _row(22, 12, "1.00", 1, 5)]) == {(10, 1, 70)}  # player 12 isn't registered
    assert after("c", [_row(6, 10, "1.00", 90, 5)]) == {(10, 1, 70)}
    assert after("d", [_row(7, 10, "1.00", 40, 90_000)]) == {(10, 1, 60)}  # a late purchase moves it back


def test_a_busy_player_adds_few_rows_to_what_is_kept(spark, capsys):
    work = tempfile.mkdtemp(prefix="run-")
    players = spark.createDataFrame([(10, 1), (11, 0)], "player_id long, payer int")
    for k in range(2):  # the second files hold earlier purchases
        _land(spark, f"{work}/landing", f"f{k}", [_row(1000 * k + i, 10, "1.00", 500 - 200 * k + i, 5) for i in range(100)] + [_row(5000 + k, 11, "1.00", k, 5)])
        query = regulars.run_regular_buyers(spark, f"{work}/landing/*", f"{work}/notices", f"{work}/c", min_purchases=3)
    query.explain()
    assert "InPandas" not in capsys.readouterr().out  # players aren't handed to Python one by one
    kept = spark.read.parquet(f"{work}/notices/earliest").groupBy("player_id").count().collect()
    assert {tuple(r) for r in kept} == {(10, 6), (11, 2)}
    found = regulars.read_regular_buyers(spark, f"{work}/notices", players).collect()
    assert [(r.player_id, r.reached_at) for r in found] == [(10, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=302))]


def test_a_micro_batch_reads_only_the_tables_files_of_its_own_arrival_dates(spark):
    work = tempfile.mkdtemp(prefix="run-")

    def ingest(name, *rows):
        _land(spark, f"{work}/landing", name, rows)
        stream.run_ingest(spark, f"{work}/landing/*", f"{work}/table", f"{work}/c1")

    ingest("a", _row(1, 10, "1.00", 0, 5), _row(2, 10, "1.00", 1440, 5))
    (old,) = Path(f"{work}/table/arrival_date=2024-03-01").glob("*/part-*")
    whole = old.read_bytes()
    old.write_bytes(b"damaged")  # made up for this test: reading the file would fail
    ingest("b", _row(2, 10, "1.00", 1440, 5), _row(3, 10, "1.00", 1440, 5), _row(3, 10, "1.00", 1440, 5))
    old.write_bytes(whole)
    assert sorted(r.transaction_id for r in stream.read_appended(spark, f"{work}/table").collect()) == [1, 2, 3]


def test_rows_without_an_arrival_time_are_kept_once_from_each_micro_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    odd = (*_row(1, 10, "1.00", 0, 5)[:5], None)
    for k in range(2):
        _land(spark, f"{work}/landing", f"f{k}", [odd, odd, _row(2, 10, "1.00", 0, 5)])
        stream.run_ingest(spark, f"{work}/landing/*", f"{work}/table", f"{work}/c1")
    assert sorted(r.transaction_id for r in stream.read_appended(spark, f"{work}/table").collect()) == [1, 1, 2]


def test_hourly_revenue_reads_only_the_kept_files_of_days_with_new_purchases(spark):
    work = tempfile.mkdtemp(prefix="run-")

    def follow(name, *rows):
        _land(spark, f"{work}/landing", name, rows)
        stream.run_hourly_revenue(spark, f"{work}/landing/*", f"{work}/store", f"{work}/hourly", f"{work}/c1")

    follow("a", _row(1, 10, "1.00", 0, 5), _row(2, 10, "1.00", 1440, 5))
    (old,) = Path(f"{work}/store/day=2024-03-01").glob("*/part-*")
    old.write_bytes(b"damaged")  # made up for this test: reading the file would fail
    undated = (*_row(4, 10, "1.00", 0, 5)[:4], None, dt.datetime(2024, 3, 2))
    follow("b", _row(2, 10, "1.00", 1440, 5), _row(3, 11, "2.00", 1441, 5), undated)
    follow("c", undated)
    assert sorted(tuple(r) for r in stream.read_hourly_revenue(spark, f"{work}/hourly").collect()) == [
        (dt.datetime(2024, 3, 1), 1, Decimal(1), 1), (dt.datetime(2024, 3, 2), 2, Decimal(3), 2)]


def test_purchases_with_a_mistyped_year_do_not_stop_the_streams(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([_row(1, 10, "1.00", 0, 5), _row(2, 11, "2.00", 5, 5)], SCHEMAS["purchases"])
    year_20223 = F.expr("if(transaction_id = 1, timestamp_ntz'+20223-03-01 00:00:00', timestamp_ntz'2024-03-01 00:05:00')")  # made up for this test
    for name in ("a", "b"):
        rows.withColumns({"purchased_at": year_20223, "received_at": year_20223}).write.parquet(f"{work}/landing/{name}")
        stream.run_ingest(spark, f"{work}/landing/*", f"{work}/table", f"{work}/c1")
        stream.run_hourly_revenue(spark, f"{work}/landing/*", f"{work}/store", f"{work}/hourly", f"{work}/c2")
    assert sorted(r.transaction_id for r in stream.read_appended(spark, f"{work}/table").select("transaction_id").collect()) == [1, 2]
    hourly = stream.read_hourly_revenue(spark, f"{work}/hourly").select(F.col("hour").cast("string"), "purchases")
    assert {tuple(r) for r in hourly.collect()} == {("+20223-03-01 00:00:00", 1), ("2024-03-01 00:00:00", 1)}
