"""Declared schemas, readers, writers and calendars."""

from .calendars import date_spine, lifecycle_spine, metric_time_spine
from .dictionary import UndescribedColumns
from .readers import MissingColumns, Sources, load_csv, read_source
from .schemas import MARKETPLACE_NAMES, RAW_SCHEMAS, SOURCE_NAMES, schema_of
from .sinks import export_csv, holds_tables, save_table, save_view, table_folder, with_descriptions

__all__ = [
    "MARKETPLACE_NAMES", "MissingColumns", "RAW_SCHEMAS", "SOURCE_NAMES", "Sources", "UndescribedColumns", "date_spine", "export_csv", "holds_tables", "lifecycle_spine", "load_csv",
    "metric_time_spine", "read_source", "save_table", "save_view", "schema_of", "with_descriptions",
]
