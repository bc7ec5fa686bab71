"""Declared schemas, table readers and writers."""

from fimkit.sources.schemas import SCHEMAS, schema_of
from fimkit.sources.tables import read_table, read_csv_table, table_path
from fimkit.sources.transactions import read_transactions, write_transactions
from fimkit.sources.summaries import read_summary_csv, write_summary_csv, write_key_value_text
from fimkit.sources.storage import shared_dir

__all__ = [
    "SCHEMAS",
    "schema_of",
    "read_table",
    "read_csv_table",
    "table_path",
    "read_transactions",
    "write_transactions",
    "read_summary_csv",
    "write_summary_csv",
    "write_key_value_text",
    "shared_dir",
]
