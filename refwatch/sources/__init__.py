"""Declared schemas, table loading and CSV input/output."""

from refwatch.sources.csv import read_csv_table, write_csv
from refwatch.sources.schemas import REFERRAL_TABLES, TABLE_SCHEMAS, csv_file_name
from refwatch.sources.tables import ORDER_COLUMN, load_tables, read_table

__all__ = [
    "ORDER_COLUMN",
    "REFERRAL_TABLES",
    "TABLE_SCHEMAS",
    "csv_file_name",
    "load_tables",
    "read_csv_table",
    "read_table",
    "write_csv",
]
