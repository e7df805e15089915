"""Gaps between consecutive events of a key, and sessions of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import key_running_max, key_scan


def event_gaps(df: DataFrame, key: str, time: str, tiebreak: str, seq: str = "seq",
               gap: str = "gap_days") -> DataFrame:
    """Per ``key`` ordered by (``time``, ``tiebreak``): ``seq`` (1-based) and ``gap``, the
    calendar days since the previous event (0 on the same day, NULL for the first)."""
    scanned = key_scan(df, key, [time, tiebreak], [time], seq=seq)
    return scanned.withColumn(gap, F.datediff(F.col(time).cast("date"), F.col(f"_prev_{time}").cast("date"))) \
        .drop(f"_prev_{time}")


def sessionize(df: DataFrame, key: str, time: str, tiebreak: str, gap_seconds: int,
               out: str = "session_start") -> DataFrame:
    """Add ``out``: the time of the event that opened each event's session.

    A session opens at a key's first event and whenever more than ``gap_seconds`` passed
    since the previous event; exactly ``gap_seconds`` continues it.
    """
    scanned = key_scan(df, key, [time, tiebreak], [time], keep_bucket=True)
    prev = F.col(f"_prev_{time}")
    opens = prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col(time)) > gap_seconds * 1_000_000)
    flagged = scanned.withColumn("_open", F.when(opens, F.col(time)))
    return key_running_max(flagged, key, [time, tiebreak], "_open", out) \
        .drop("_open", f"_prev_{time}", "_seq", "_bucket")
