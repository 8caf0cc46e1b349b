"""Sources and sinks: typed delimited exports and Parquet tables."""

from sightline.sources.delimited import (ingest_all_exports, ingest_export,
                                         read_delimited, write_table)
from sightline.sources.schemas import EXPORTS, ExportSpec
from sightline.sources.tables import read_table, table_path

__all__ = ["EXPORTS", "ExportSpec", "ingest_all_exports", "ingest_export",
           "read_delimited", "read_table", "table_path", "write_table"]
