"""Readers and writers: raw Parquet and CSV inputs, stored tables, views and JDBC."""

from teamlens.sources.raw import SchemaMismatch, read_raw_table, read_raw_tables
from teamlens.sources.csv import read_country_codes_csv, read_csv
from teamlens.sources.store import TableStore
from teamlens.sources.views import publish_stored

__all__ = [
    "SchemaMismatch",
    "TableStore",
    "publish_stored",
    "read_country_codes_csv",
    "read_csv",
    "read_raw_table",
    "read_raw_tables",
]
