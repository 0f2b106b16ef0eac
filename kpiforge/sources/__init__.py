"""Reading raw feeds and writing mart tables, logs and exports."""

from kpiforge.sources.raw import RAW_SCHEMAS, read_raw
from kpiforge.sources.store import TableStore, work_root

__all__ = ["RAW_SCHEMAS", "TableStore", "read_raw", "work_root"]
