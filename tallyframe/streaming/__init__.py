"""Structured Streaming jobs over purchase files landing in a folder."""

from .purchases import (hourly_revenue_from_store, purchase_stream, run_hourly_revenue, run_ingest,
                        run_late_alerts)

__all__ = ["hourly_revenue_from_store", "purchase_stream", "run_hourly_revenue", "run_ingest", "run_late_alerts"]
