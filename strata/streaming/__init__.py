"""Structured Streaming versions of the per-row loads: landed lines, sales cleansing, customer upserts."""

from strata.streaming.jobs import stream_customer_upserts, stream_landing_counts, stream_sales_cleanse

__all__ = ["stream_customer_upserts", "stream_landing_counts", "stream_sales_cleanse"]
