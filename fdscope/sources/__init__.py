"""Sources: Parquet table folders, catalog tables, CSV exports and monthly files."""

from .csv import read_csv_inferred, read_csv_strings, read_csv_typed, write_csv
from .months import clean_month, load_month, load_months, month_rows, read_months, write_months
from .tables import read_parquet_table, read_table, register_table, table_path

__all__ = ["read_csv_inferred", "read_csv_strings", "read_csv_typed", "write_csv", "clean_month",
           "load_month", "load_months", "month_rows", "read_months", "write_months", "read_parquet_table", "read_table", "register_table",
           "table_path"]
