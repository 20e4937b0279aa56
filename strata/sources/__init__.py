"""Where data comes from and goes to: landed lines, CSV files, the raw extracts and the table store."""

from strata.sources.csv import csv_ingest, read_csv_lines
from strata.sources.landing import bad_lines, classify_lines, data_lines, good_rows, table_of
from strata.sources.loadlog import LoadLog
from strata.sources.store import LAYERS, Warehouse

__all__ = [
    "LAYERS",
    "LoadLog",
    "Warehouse",
    "bad_lines",
    "classify_lines",
    "csv_ingest",
    "data_lines",
    "good_rows",
    "read_csv_lines",
    "table_of",
]
