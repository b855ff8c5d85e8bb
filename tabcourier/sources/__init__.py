"""Readers of tables, CSV exports, raw lines, stored objects, archives, cell grids and specs."""

from tabcourier.sources.archives import expand_archives, unpack_archives
from tabcourier.sources.readers import (
    CSV_OPTIONS,
    load_csv_typed,
    load_table,
    read_csv_inferred,
    read_lines,
    scan_objects,
)
from tabcourier.sources.sheets import dependency_rows, header_of, promote_header
from tabcourier.sources.specs import read_report_specs

__all__ = [
    "CSV_OPTIONS",
    "dependency_rows",
    "expand_archives",
    "header_of",
    "load_csv_typed",
    "load_table",
    "promote_header",
    "read_csv_inferred",
    "read_lines",
    "read_report_specs",
    "scan_objects",
    "unpack_archives",
]
