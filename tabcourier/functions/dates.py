"""Week folders, date windows and run-time rendering as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def previous_sunday(col: Column | str) -> Column:
    """The Sunday before the Monday that starts the date's Monday-based week.

    A Monday maps to the day before and a Sunday to the Sunday seven days
    earlier.  ``weekday`` counts Monday as 0.
    """
    d = F.to_date(_c(col))
    return F.date_sub(d, F.weekday(d) + 1)


def iso_weekday(col: Column | str) -> Column:
    """ISO day number, 1 for Monday to 7 for Sunday."""
    return F.weekday(_c(col)) + 1


def date_spine(df: DataFrame, anchor: str, before: int = 7, after: int = 6) -> DataFrame:
    """One row per day from ``anchor - before`` to ``anchor + after`` for each distinct anchor."""
    anchors = df.select(F.col(anchor).cast("date").alias("anchor")).where(F.col("anchor").isNotNull()).distinct()
    days = anchors.select(
        "anchor",
        F.posexplode(F.sequence(F.date_sub("anchor", before), F.date_add("anchor", after))).alias("pos", "day"),
    )
    return days.select(
        "anchor",
        "day",
        (F.col("pos") - F.lit(before)).cast("int").alias("offset"),
        iso_weekday("day").cast("int").alias("weekday"),
    )


def shift_hours(col: Column | str, hours: int) -> Column:
    """Add a fixed number of hours (negative to go back); no daylight saving."""
    return _c(col) + F.make_dt_interval(F.lit(0), F.lit(hours))


def format_run_time(col: Column | str, offset_hours: int = -3) -> dict[str, Column]:
    """Render an instant shifted by a fixed offset: local text, time of day, previous-day date.

    Assumes a UTC session so that formatting the shifted instant shows the
    offset clock.
    """
    shifted = shift_hours(col, offset_hours)
    return {
        "finished_local": F.date_format(shifted, "yyyy-MM-dd HH:mm:ss"),
        "time_of_day": F.date_format(shifted, "HH:mm:ss"),
        "report_date": F.date_format(F.date_sub(F.to_date(shifted), 1), "yyyy-MM-dd"),
    }


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
