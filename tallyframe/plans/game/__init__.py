"""Game monetisation: who pays, what they buy, how often.

Purchases are reduced per player (or per item) with partial aggregation before they meet
the players table, so one player holding a large share of the purchases never turns a
join or a window into a single-task bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions import month_start, ratio
from ...operators import (conditional_share, exact_percentiles, event_gaps, key_marker, numeric_profile, participation_rate,
                          per_entity_metrics, quantile_tiers, row_values, sessionize)
from ...sources import Tables, read_written, write_table
from .._common import positive, race_names

FREQUENCY_LABELS = ("высокая частота", "умеренная частота", "низкая частота")  # high, moderate, low
PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
PART_ROWS = 500_000  # purchases that a task groups at once


# --- the monetisation report --------------------------------------------------------

def payer_share(players: DataFrame) -> DataFrame:
    """All players, paying players and the paying share (a fraction).

    ``player_id`` is the key of ``players``, so distinct players are rows: one partial
    aggregate, with no distinct-value shuffle.
    """
    return conditional_share(players, F.col("payer") == 1, names=("payer_players", "all_players", "counts")) \
        .select("all_players", "payer_players", "counts")


def buyer_share_by_race(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """Per race name: players with any purchase row, all players and their ratio.

    ``player_id`` keys ``players`` and ``race_id`` keys ``races``, and purchases are reduced
    to one marker row per player, so no join repeats a player and distinct players are
    rows.
    """
    return participation_rate(race_names(players, races), purchases, "player_id", ["race"],
                              names=("all_players_events", "all_players", "counts"))


def amount_profile(purchases: DataFrame) -> DataFrame:
    """Row count and the sum, extremes, mean, discrete median and sample deviation of
    the non-NULL amounts."""
    profile = numeric_profile(purchases, "amount", percentiles=[0.5], method="disc", names=["mediana"])
    return profile.select(F.col("rows").alias("count_orders"), F.col("sum").alias("sum_orders"),
                          F.col("min").alias("min_amount"), F.col("max").alias("max_amount"),
                          F.col("mean").cast("double").alias("avg_amount"), "mediana",
                          F.col("stddev").alias("stand_dev"))


def zero_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with amount exactly 0 and their share of all rows."""
    return conditional_share(purchases, F.col("amount") == 0, names=("free_orders", "_rows", "share")).select("free_orders", "share")


def player_positive_totals(purchases: DataFrame) -> DataFrame:
    """Per player: positive purchases and their amount total."""
    return purchases.where(positive()).groupBy("player_id").agg(
        F.count("*").alias("_ords"), F.sum("amount").alias("_amount"))


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per payer flag, over positive purchases of known players: buyers, purchases per
    buyer and spend per buyer."""
    return per_entity_metrics(players, purchases.where(positive()), "player_id", "amount", ["payer"], base="active",
                              names=("all_players", "avg_ords_player", "avg_amount_player"))


def item_popularity(items: DataFrame, purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per named item with positive sales: sales, distinct buyers, buyers as a share of
    all players and the item's share of all sales; most buyers first.

    Items equal in name and both counts collapse to one row before the sales total is
    taken, as the monetisation report defines it.
    """
    per_item = purchases.where(positive()).groupBy("item_code").agg(
        F.count("*").alias("count_items"), F.count_distinct("player_id").alias("count_players"))
    named = per_item.join(items.where(F.col("item_name").isNotNull()), "item_code") \
        .select(F.col("item_name").alias("game_items"), "count_items", "count_players").distinct()
    sales = row_values(named.agg(F.sum("count_items").alias("_sales")))["_sales"]
    all_players = row_values(players.agg(F.count("*").alias("_players")))["_players"]
    out = named.select(
        "game_items", "count_items", "count_players",
        ratio(F.col("count_players"), all_players).alias("proc_players"),
        ratio(F.col("count_items"), sales).alias("proc_items"))
    return out.orderBy(F.desc("count_players"))


def race_activity(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """Per race with positive purchases: buyers, paying buyers, purchases and spend, each
    per registered player of the race, and the mean purchase amount.

    Race ids equal in name and head count form one row whose counts pool both ids'
    players while the head count is not added.
    """
    head = players.groupBy("race_id").agg(F.count("*").alias("all_players")).join(races, "race_id")
    buyers = player_positive_totals(purchases).join(players.select("player_id", "payer", "race_id"), "player_id")
    per_race = buyers.groupBy("race_id").agg(
        F.count("*").alias("_buyers"), F.count_if(F.col("payer") == 1).alias("_payers"),
        F.sum("_ords").alias("_ords"), F.sum("_amount").alias("_amount"))
    pooled = per_race.join(head, "race_id").groupBy("race", "all_players").agg(
        F.sum("_buyers").alias("_buyers"), F.sum("_payers").alias("_payers"),
        F.sum("_ords").alias("_ords"), F.sum("_amount").alias("_amount"))
    def per(c):
        return ratio(F.col(c), F.col("all_players"))

    return pooled.select("race", "all_players", per("_buyers").alias("proc_events_players"),
                         per("_payers").alias("proc_payer_players"), per("_ords").alias("avg_ords"),
                         ratio(F.col("_amount"), F.col("_ords")).alias("avg_amount"),
                         per("_amount").alias("avg_sum_ords"))


def purchase_frequency(players: DataFrame, purchases: DataFrame, min_purchases: int = 25,
                       tiers: int = 3, labels: tuple[str, ...] = FREQUENCY_LABELS) -> DataFrame:
    """Players with at least ``min_purchases`` non-zero purchases, cut into equal tiers by
    mean days between consecutive purchases (all of the player's purchases count).

    The mean of consecutive date gaps telescopes to (last date - first date) / (n - 1), so
    it is one partial aggregate per player rather than a window over each player's rows.
    """
    if len(labels) != tiers:
        raise ValueError(f"{tiers} tiers need as many labels, not {len(labels)}")
    day = F.col("purchased_at").cast("date")
    per_player = purchases.groupBy("player_id").agg(
        F.count_if(F.col("amount") != 0).alias("count_ords"), F.count("*").alias("_n"),
        F.min(day).alias("_first"), F.max(day).alias("_last"))
    eligible = per_player.where(F.col("count_ords") >= min_purchases) \
        .join(players.select("player_id", "payer"), "player_id") \
        .withColumn("avg_days_p", ratio(F.datediff("_last", "_first"), F.col("_n") - 1))
    ranked = quantile_tiers(eligible.select("player_id", "payer", "count_ords", "avg_days_p"),
                            ["avg_days_p", "player_id"], tiers, out="_tier")
    out = ranked.groupBy("_tier").agg(
        F.count("*").alias("all_players"), F.count_if(F.col("payer") == 1).alias("paying_users"),
        F.avg("count_ords").alias("avg_ords"), F.avg("avg_days_p").alias("avg_days"))
    label = F.element_at(F.array(*map(F.lit, labels)), F.col("_tier"))
    return out.select(label.alias("rank"), "all_players", "paying_users",
                      ratio(F.col("paying_users"), F.col("all_players")).alias("proc_payer"), "avg_ords", "avg_days")


# --- further purchase analyses -------------------------------------------------------

def player_purchase_summary(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """One row per registered player with race name, payer flag and purchase totals."""
    totals = purchases.groupBy("player_id").agg(
        F.count("*").alias("purchases"), F.count_if(positive()).alias("positive_purchases"),
        F.sum("amount").alias("net_amount"), F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"))
    out = race_names(players, races).join(totals, "player_id", "left")
    return out.select("player_id", "race", "payer",
                      F.coalesce("purchases", F.lit(0)).alias("purchases"),
                      F.coalesce("positive_purchases", F.lit(0)).alias("positive_purchases"),
                      F.coalesce("net_amount", F.lit(0).cast("decimal(28,2)")).alias("net_amount"),
                      "first_purchase_at", "last_purchase_at")


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Per purchase: its position in the player's order and calendar days since the
    previous purchase."""
    gaps = event_gaps(purchases.select("transaction_id", "player_id", "purchased_at"),
                      "player_id", "purchased_at", "transaction_id")
    return gaps.select("transaction_id", "player_id", "purchased_at", F.col("seq").cast("long").alias("seq"),
                       F.col("gap_days").cast("int").alias("gap_days"))


def purchase_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each player's purchases, split by more than ``gap_minutes`` idle."""
    tagged = sessionize(purchases.select("transaction_id", "player_id", "purchased_at", "amount"),
                        "player_id", "purchased_at", "transaction_id", gap_minutes * 60)
    return tagged.groupBy("player_id", "session_start").agg(
        F.max("purchased_at").alias("session_end"), F.count("*").alias("purchases"),
        F.sum("amount").alias("net_amount"))


def player_spend_tiers(players: DataFrame, purchases: DataFrame, tiers: int = 10) -> DataFrame:
    """All registered players cut into equal-count tiers by net spend."""
    spend = purchases.groupBy("player_id").agg(F.sum("amount").alias("spend"))
    base = players.select("player_id").join(spend, "player_id", "left") \
        .withColumn("spend", F.coalesce("spend", F.lit(0).cast("decimal(28,2)")))
    return quantile_tiers(base, ["spend", "player_id"], tiers, out="tier").select("player_id", "spend", "tier")


def top_items_by_race(players: DataFrame, purchases: DataFrame, races: DataFrame, items: DataFrame,
                      top: int = 5) -> DataFrame:
    """Per race name, the ``top`` items with most distinct buyers (then sales, then code)."""
    per_player_item = purchases.where(positive()).groupBy("player_id", "item_code").agg(F.count("*").alias("_sales"))
    known = per_player_item.join(race_names(players.select("player_id", "race_id"), races, inner=True), "player_id") \
        .join(items, "item_code")
    per_item = known.groupBy("race", "item_code", "item_name").agg(
        F.count("*").alias("buyers"), F.sum("_sales").alias("sales"))
    w = Window.partitionBy("race").orderBy(F.desc("buyers"), F.desc("sales"), F.asc("item_code"))
    ranked = per_item.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= top)
    return ranked.select("race", F.col("pos").cast("int").alias("pos"), "item_code", "item_name", "buyers", "sales")


def item_name_collisions(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Item names held by two or more codes, with their pooled positive sales and buyers."""
    shared = items.where(F.col("item_name").isNotNull()).groupBy("item_name") \
        .agg(F.count_distinct("item_code").alias("codes")).where(F.col("codes") >= 2)
    codes = items.join(shared.select("item_name"), "item_name").select("item_code", "item_name").distinct()
    per_player = purchases.where(positive()).groupBy("item_code", "player_id").agg(F.count("*").alias("_sales"))
    sold = per_player.join(codes, "item_code").groupBy("item_name").agg(
        F.sum("_sales").alias("sales"), F.count_distinct("player_id").alias("buyers"))
    return shared.join(sold, "item_name", "left").select(
        "item_name", "codes", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))


def _once_by(purchases: DataFrame, *keys: str) -> DataFrame:
    """Each purchase once with its ``day``, and equal ``keys`` in one partition.

    There are as many partitions as the rows need, so that a task's memory doesn't grow with the
    table. Grouping by the keys moves no row again.
    """
    parts = -(-purchases.count() // PART_ROWS) or 1
    rows = purchases.select("transaction_id", "player_id", "item_code", "amount", F.col("purchased_at").cast("date").alias("day"))
    return rows.repartition(parts, *keys).dropDuplicates([*keys, "transaction_id"])


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Per purchase date: purchases, buyers, gross sales, refunds, net and free grants.

    ``purchases`` may hold copies."""
    zero = F.lit(0).cast("decimal(28,2)")
    per_player = _once_by(purchases, "day", "player_id").groupBy("day", "player_id").agg(
        F.count("*").alias("purchases"),
        F.sum(F.when(positive(), F.col("amount"))).alias("gross"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refunds"),
        F.count_if(F.col("amount") == 0).alias("free_grants"))
    out = per_player.groupBy("day").agg(
        F.sum("purchases").alias("purchases"),
        F.count(F.when(F.col("gross").isNotNull(), F.col("player_id"))).alias("buyers"),
        F.coalesce(F.sum("gross").cast("decimal(28,2)"), zero).alias("gross"),
        F.coalesce(F.sum("refunds").cast("decimal(28,2)"), zero).alias("refunds"),
        F.sum("free_grants").alias("free_grants"))
    return out.select("day", "purchases", "buyers", "gross", "refunds",
                      (F.col("gross") + F.col("refunds")).cast("decimal(28,2)").alias("net"), "free_grants")


def item_daily_sales(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item and purchase date: positive sales, distinct buyers and revenue.

    ``purchases`` may hold copies."""
    per_player = _once_by(purchases.where(positive()), "item_code", "day", "player_id").groupBy("item_code", "day", "player_id").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    out = per_player.groupBy("item_code", "day").agg(
        F.sum("sales").alias("sales"), F.count("player_id").alias("buyers"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    return out.join(items, "item_code", "left").select("item_code", "day", "item_name", "sales", "buyers", "revenue")


def monthly_active_buyers(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per month: distinct buyers, those flagged as payers, and first-time buyers."""
    active = purchases.where(positive()).select("player_id", month_start(F.col("purchased_at")).alias("month")) \
        .distinct()
    first = active.groupBy("player_id").agg(F.min("month").alias("_first"))
    joined = active.join(first, "player_id").join(players.select("player_id", "payer"), "player_id", "left")
    return joined.groupBy("month").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("payer") == 1).alias("payer_buyers"),
        F.count_if(F.col("month") == F.col("_first")).alias("new_buyers"))


def registration_cohort_conversion(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration month: players, players who ever bought, payers and conversion."""
    marked = players.join(key_marker(purchases.where(positive()), "player_id"), "player_id", "left")
    out = marked.groupBy(month_start(F.col("registered_at")).alias("cohort")).agg(
        F.count("*").alias("players"), F.count_if(F.col("_has")).alias("buyers"),
        F.count_if(F.col("payer") == 1).alias("payers"))
    return out.withColumn("conversion", ratio(F.col("buyers"), F.col("players")))


def retention_by_cohort(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration month and months since it: the cohort's players, those of them
    with a positive purchase in that month, and their share.

    Purchases are first reduced to distinct (player, month) pairs with map-side partial
    aggregation, so the hottest player reaches the join as at most one row per month and
    copies of a purchase need no separate removal. Negative offsets are purchases dated
    before the registration month; purchases of unknown players are ignored.
    """
    active = purchases.where(positive()).select(
        "player_id", month_start(F.col("purchased_at")).alias("_month")).distinct()
    cohorts = players.select("player_id", month_start(F.col("registered_at")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_players"))
    since = (F.lit(12) * (F.year("_month") - F.year("cohort_month")) + F.month("_month") - F.month("cohort_month"))
    per_offset = active.join(cohorts, "player_id").groupBy("cohort_month", since.cast("int").alias("months_since")) \
        .agg(F.count("*").alias("active_players"))
    out = per_offset.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_players", "active_players",
                      ratio(F.col("active_players"), F.col("cohort_players")).alias("retention"))


def cohort_revenue_curve(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration month and months since it: the cohort's players, its purchases
    and net revenue in that month, the cohort's cumulative net revenue up to that month,
    and that cumulative revenue per cohort player (the lifetime-value curve).

    ``purchases`` must hold each transaction once. They are reduced to one row per
    (player, month) with map-side partial aggregation before meeting the players, so the
    hottest player reaches the join as at most one row per month. The running total is a
    window over the per-(cohort, offset) summary, a few rows per cohort. Net revenue sums
    the non-NULL amounts, refunds included (0 when none). Negative offsets are purchases
    dated before the registration month; purchases of unknown players are ignored.
    """
    per_player = purchases.groupBy("player_id", month_start(F.col("purchased_at")).alias("_month")).agg(
        F.count("*").alias("_n"), F.sum("amount").alias("_amount"))
    cohorts = players.select("player_id", month_start(F.col("registered_at")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_players"))
    since = F.lit(12) * (F.year("_month") - F.year("cohort_month")) + F.month("_month") - F.month("cohort_month")
    per_offset = per_player.join(cohorts, "player_id").groupBy("cohort_month", since.cast("int").alias("months_since")) \
        .agg(F.sum("_n").alias("purchases"),
             F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("net_revenue"))
    running = Window.partitionBy("cohort_month").orderBy("months_since") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("net_revenue").over(running).cast("decimal(28,2)")
    out = per_offset.join(sizes, "cohort_month").withColumn("cumulative_revenue", cumulative)
    return out.select("cohort_month", "months_since", "cohort_players", "purchases", "net_revenue",
                      "cumulative_revenue",
                      ratio(F.col("cumulative_revenue"), F.col("cohort_players")).alias("revenue_per_player"))


def item_repeat_buyers(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item code with positive sales: its name (NULL for a code missing from the
    catalogue), positive sales, distinct buyers, buyers with two or more positive purchases
    of it, and their share of its buyers.

    ``purchases`` must hold each transaction once. Sales are counted per (item, player)
    with map-side partial aggregation, so the per-item step sees one row per buyer.
    """
    per_buyer = purchases.where(positive() & F.col("item_code").isNotNull()) \
        .groupBy("item_code", "player_id").agg(F.count("*").alias("_n"))
    per_item = per_buyer.groupBy("item_code").agg(
        F.sum("_n").alias("sales"), F.count("*").alias("buyers"), F.count_if(F.col("_n") >= 2).alias("repeat_buyers"))
    out = per_item.join(items.select("item_code", "item_name"), "item_code", "left")
    return out.select("item_code", "item_name", "sales", "buyers", "repeat_buyers",
                      ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_share"))


def refund_rate_by_item(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalogue item: positive sales, refunds and refunds as a share of sales."""
    negative = F.col("amount") < 0
    per_item = purchases.groupBy("item_code").agg(
        F.count_if(positive()).alias("sales"), F.count_if(negative).alias("refunds"),
        (-F.sum(F.when(negative, F.col("amount")))).alias("refunded_amount"))
    out = items.join(per_item, "item_code", "left").select(
        "item_code", "item_name", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("refunds", F.lit(0)).alias("refunds"),
        F.coalesce("refunded_amount", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("refunded_amount"))
    return out.withColumn("refund_rate", ratio(F.col("refunds"), F.col("sales")))


def late_seconds_exceeded(purchased_at: Column, received_at: Column, seconds: int) -> Column:
    """Whether arrival came more than ``seconds`` after the purchase (exact, to the microsecond)."""
    return F.timestamp_diff("MICROSECOND", purchased_at, received_at) > seconds * 1_000_000


def late_arrival_profile(purchases: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per arrival date: rows received, rows received over a day late, longest delay in
    whole seconds."""
    delay = F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("received_at"))
    late = late_seconds_exceeded(F.col("purchased_at"), F.col("received_at"), late_seconds)
    out = purchases.groupBy(F.col("received_at").cast("date").alias("day")).agg(
        F.count("*").alias("received"), F.count_if(late).alias("late"),
        F.max(delay).alias("max_delay_seconds"))
    return out.withColumn("late_share", ratio(F.col("late"), F.col("received")))


def payer_flag_consistency(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players whose payer flag disagrees with whether they made positive purchases."""
    counts = purchases.where(positive()).groupBy("player_id").agg(F.count("*").alias("positive_purchases"))
    joined = players.select("player_id", "payer").join(counts, "player_id", "left") \
        .withColumn("positive_purchases", F.coalesce("positive_purchases", F.lit(0)))
    issue = F.when((F.col("payer") == 1) & (F.col("positive_purchases") == 0), "payer_without_purchase") \
        .when((F.col("payer") == 0) & (F.col("positive_purchases") > 0), "buyer_not_flagged")
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())


def positive_amounts_by_race(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """(race, amount, rows) for positive purchases of known players.

    Purchases are counted per (player, amount) before the join, so a very active player
    reaches the join as its distinct amounts only.
    """
    counted = purchases.where(positive()).groupBy("player_id", "amount").agg(F.count("*").alias("_rows"))
    named = counted.join(race_names(players.select("player_id", "race_id"), races), "player_id")
    return named.groupBy("race", "amount").agg(F.sum("_rows").alias("_rows"))


def amount_percentiles_by_race(players: DataFrame, purchases: DataFrame, races: DataFrame,
                               ps: tuple[float, ...] = PERCENTILES) -> DataFrame:
    """Exact discrete percentiles of positive amounts per race name."""
    counted = positive_amounts_by_race(players, purchases, races)
    out = exact_percentiles(counted, "amount", list(ps), by=["race"], method="disc", weight="_rows")
    return out.select("race", "p", F.col("n").alias("amounts"), F.col("value").cast("decimal(18,2)").alias("value"))


def approx_amount_quantiles(players: DataFrame, purchases: DataFrame, races: DataFrame,
                            ps: tuple[float, ...] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of positive amounts per race name (rank error ~ n / accuracy),
    from mergeable per-partition sketches."""
    rows = purchases.where(positive()).select("player_id", "amount") \
        .join(race_names(players.select("player_id", "race_id"), races), "player_id")
    agg = rows.groupBy("race").agg(F.count("*").alias("amounts"),
                                   F.percentile_approx("amount", list(ps), accuracy).alias("_q"))
    exploded = agg.select("race", "amounts", F.posexplode("_q").alias("_i", "approx_value"))
    p_of = F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1)
    return exploded.select("race", p_of.alias("p"), "amounts", F.col("approx_value").cast("decimal(18,2)"))


def approx_daily_distinct_buyers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase date, an HyperLogLog++ estimate of distinct buyers and exact purchases."""
    return purchases.where(positive()).groupBy(F.col("purchased_at").cast("date").alias("day")).agg(
        F.approx_count_distinct("player_id", rsd).alias("approx_buyers"), F.count("*").alias("purchases"))


def approx_top_items(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of positive sales.

    Counting per item is a single scan whose map-side combine leaves one partial count
    per item and partition, so the counts reported are exact (well inside the allowed
    error) and no candidate is missed.
    """
    per_item = purchases.where(positive()).groupBy("item_code").agg(F.count("*").alias("approx_sales"))
    total = row_values(per_item.agg(F.sum("approx_sales").alias("_t")))["_t"]
    out = per_item.withColumn("share", ratio(F.col("approx_sales"), total))
    return out.where(F.col("approx_sales") >= F.lit(min_share) * total).select("item_code", "approx_sales", "share")


def chi_square_tail(spark: SparkSession, statistic: float, dof: int) -> float:
    """P(X >= statistic) for a chi-square variable, by the mathematics library that Spark ships with."""
    return spark._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ(dof / 2.0, max(statistic, 0.0) / 2.0)


def race_payer_association(players: DataFrame, races: DataFrame) -> DataFrame:
    """Pearson chi-square test of independence between race name and payer flag.

    The statistic is N (sum of O^2 / (R C) over observed cells) - N, which needs only the
    observed cells (empty cells contribute nothing), so no name x flag grid is built.
    """
    cells = race_names(players.select("race_id", "payer"), races, inner=True).groupBy("race", "payer").count()
    rows = cells.groupBy("race").agg(F.sum("count").alias("_r"))
    cols = cells.groupBy("payer").agg(F.sum("count").alias("_c"))
    joined = cells.join(rows, "race").join(cols, "payer")
    summary = joined.agg(
        F.sum("count").alias("players"),
        F.sum(F.col("count").cast("double") ** 2 / (F.col("_r").cast("double") * F.col("_c"))).alias("_s"),
        F.count_distinct("race").alias("_names"), F.count_distinct("payer").alias("_flags"))
    stat = F.col("players").cast("double") * F.col("_s") - F.col("players")
    dof = ((F.col("_names") - 1) * (F.col("_flags") - 1)).cast("int")
    found = summary.select(F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                           stat.alias("statistic"), dof.alias("dof")).first()
    tail = chi_square_tail(players.sparkSession, found.statistic, found.dof) if found.players and found.dof > 0 else None
    return players.sparkSession.createDataFrame([(*found, tail)], "players long, statistic double, dof int, p_value double")


# --- jobs over a data folder ---------------------------------------------------------

def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def payer_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying share of all players, written as a one-row table."""
    path = write_table(payer_share(_t(spark, data_dir).players).coalesce(1), "game_payer_share")
    return read_written(spark, path, ["all_players", "payer_players", "counts"])


def buyer_share_by_race_job(spark, data_dir):
    t = _t(spark, data_dir)
    return buyer_share_by_race(t.players, t.purchases, t.races).select("race", "all_players_events", "all_players", "counts")


def amount_profile_job(spark, data_dir):
    return amount_profile(_t(spark, data_dir).distinct("purchases"))


def zero_purchases_job(spark, data_dir):
    return zero_purchases(_t(spark, data_dir).distinct("purchases"))


def payer_activity_job(spark, data_dir):
    t = _t(spark, data_dir)
    return payer_activity(t.players, t.distinct("purchases", positive()))


def item_popularity_job(spark, data_dir):
    t = _t(spark, data_dir)
    return item_popularity(t.game_items, t.distinct("purchases", positive()), t.players)


def race_activity_job(spark, data_dir):
    t = _t(spark, data_dir)
    return race_activity(t.players, t.distinct("purchases", positive()), t.races)


def purchase_frequency_job(spark, data_dir):
    t = _t(spark, data_dir)
    return purchase_frequency(t.players, t.distinct("purchases"))


def player_purchase_summary_job(spark, data_dir):
    """Per-player summary, written as a table clustered by player_id."""
    t = _t(spark, data_dir)
    summary = player_purchase_summary(t.players, t.distinct("purchases"), t.races)
    path = write_table(summary.repartitionByRange("player_id").sortWithinPartitions("player_id"),
                       "player_purchase_summary")
    return read_written(spark, path, summary.columns)


def purchase_gaps_job(spark, data_dir):
    return purchase_gaps(_t(spark, data_dir).distinct("purchases"))


def purchase_sessions_job(spark, data_dir):
    return purchase_sessions(_t(spark, data_dir).distinct("purchases"))


def player_spend_tiers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return player_spend_tiers(t.players, t.distinct("purchases"))


def top_items_by_race_job(spark, data_dir):
    t = _t(spark, data_dir)
    return top_items_by_race(t.players, t.distinct("purchases", positive()), t.races, t.game_items)


def item_name_collisions_job(spark, data_dir):
    t = _t(spark, data_dir)
    return item_name_collisions(t.game_items, t.distinct("purchases", positive()))


def daily_revenue_job(spark, data_dir, days: list[str] | None = None):
    """Daily revenue written partitioned by day. A full run replaces the table. With
    ``days``, only those days are read and only their partitions are replaced."""
    chosen = None
    for day in days or []:
        start = F.lit(day).cast("date")
        within = (F.col("purchased_at") >= start.cast("timestamp_ntz")) & (
            F.col("purchased_at") < F.date_add(start, 1).cast("timestamp_ntz"))
        chosen = within if chosen is None else chosen | within
    purchases = _t(spark, data_dir).purchases
    out = daily_revenue(purchases if chosen is None else purchases.where(chosen))
    path = write_table(out, "daily_revenue", partition_by=["day"], only_present_partitions=bool(days))
    return read_written(spark, path, out.columns)


def item_daily_sales_job(spark, data_dir):
    t = _t(spark, data_dir)
    return item_daily_sales(t.purchases, t.game_items)


def monthly_active_buyers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return monthly_active_buyers(t.distinct("purchases", positive()), t.players)


def registration_cohort_conversion_job(spark, data_dir):
    t = _t(spark, data_dir)
    return registration_cohort_conversion(t.players, t.distinct("purchases", positive()))


def player_retention_by_cohort_job(spark, data_dir):
    t = _t(spark, data_dir)
    return retention_by_cohort(t.players, t.purchases)


def cohort_revenue_curve_job(spark, data_dir):
    t = _t(spark, data_dir)
    return cohort_revenue_curve(t.players, t.distinct("purchases"))


def item_repeat_buyers_job(spark, data_dir):
    t = _t(spark, data_dir)
    return item_repeat_buyers(t.distinct("purchases", positive()), t.game_items)


def refund_rate_by_item_job(spark, data_dir):
    t = _t(spark, data_dir)
    return refund_rate_by_item(t.distinct("purchases"), t.game_items)


def late_arrival_profile_job(spark, data_dir):
    return late_arrival_profile(_t(spark, data_dir).distinct("purchases"))


def payer_flag_consistency_job(spark, data_dir):
    t = _t(spark, data_dir)
    return payer_flag_consistency(t.players, t.distinct("purchases", positive()))


def amount_percentiles_by_race_job(spark, data_dir):
    t = _t(spark, data_dir)
    return amount_percentiles_by_race(t.players, t.distinct("purchases", positive()), t.races)


def approx_amount_quantiles_job(spark, data_dir):
    t = _t(spark, data_dir)
    return approx_amount_quantiles(t.players, t.distinct("purchases", positive()), t.races)


def approx_daily_distinct_buyers_job(spark, data_dir):
    return approx_daily_distinct_buyers(_t(spark, data_dir).distinct("purchases", positive()))


def approx_top_items_job(spark, data_dir):
    return approx_top_items(_t(spark, data_dir).distinct("purchases", positive()))


def race_payer_association_job(spark, data_dir):
    t = _t(spark, data_dir)
    return race_payer_association(t.players, t.races)
