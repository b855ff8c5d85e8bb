"""Cell grids: a sheet stored as (row_no, cells) rows whose first row names the columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPENDENCY_COLUMNS = {
    "Name": "name",
    "schedule_interval": "schedule_interval",
    "Type": "type",
    "Project": "project",
    "Schema": "schema",
    "DataSet": "dataset",
    "Table Name": "table_name",
}


def header_of(grid: DataFrame, header_row: int = 0) -> list[str]:
    """The header cells (one row, bounded by the sheet width)."""
    row = grid.where(F.col("row_no") == header_row).select("cells").first()
    if row is None:
        raise ValueError("the grid has no header row")
    return [c for c in row["cells"]]


def promote_header(grid: DataFrame, header_row: int = 0, names: dict[str, str] | None = None) -> DataFrame:
    """A table named by the header row; short rows get NULL; ``row_no`` is kept.

    ``names`` renames header texts to column names.
    """
    header = header_of(grid, header_row)
    cols = [F.col("row_no")]
    for i, h in enumerate(header):
        alias = (names or {}).get(h, h)
        cols.append(F.get(F.col("cells"), i).alias(alias))
    return grid.where(F.col("row_no") != header_row).select(*cols)


def dependency_rows(grid: DataFrame) -> DataFrame:
    """The dependency sheet as rows with a non-empty Name, in snake-case columns."""
    table = promote_header(grid, names=DEPENDENCY_COLUMNS)
    return table.where(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
