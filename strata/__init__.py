"""strata: a PySpark library that turns raw CRM and ERP extracts into a checked sales warehouse.

Layers follow the bronze / silver / gold pattern:

* ``strata.sources``   landing-file parsing, CSV ingest and the snapshot-based table store;
* ``strata.functions`` column expressions for cleansing (trimming, code tables, dates, hashes);
* ``strata.operators`` reusable DataFrame operators (deduplication, effective dating, dense
  surrogate keys, lookups, upserts, contracts and data-quality checks);
* ``strata.plans``     the warehouse jobs built from those operators;
* ``strata.streaming`` the same per-row rules as Structured Streaming jobs.
"""

from strata.settings import RUN_TIME

__all__ = ["RUN_TIME"]
