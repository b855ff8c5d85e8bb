"""Text scrubbing, file-safe names and formatted-number parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Real tab, LF and CR, and their two-character escaped forms backslash-t/n/r.
# Matches are deleted and nothing is inserted, so 'C:\temp' becomes 'C:emp'.
LINE_BREAK_PATTERN = r"\\[tnr]|[\t\n\r]"

# After deleting ',', '$' and '%' and trimming blanks, a number is an optional
# sign and at least one digit with at most one decimal point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_breaks(col: Column | str) -> Column:
    """Delete tabs, line breaks and their backslash escapes from one text column."""
    return F.regexp_replace(_c(col), LINE_BREAK_PATTERN, "")


def strip_line_breaks(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Scrub every string column (or the listed ones); other columns pass through unchanged."""
    wanted = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, StringType) and (wanted is None or name in wanted):
            out.append(strip_breaks(F.col(f"`{name}`")).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    return df.select(*out)


def slug_full(col: Column | str) -> Column:
    """'/' becomes '_and_', apostrophes and parentheses go, spaces become '_'."""
    s = F.replace(_c(col), F.lit("/"), F.lit("_and_"))
    s = F.translate(s, "'()", "")
    return F.replace(s, F.lit(" "), F.lit("_"))


def slug_lower(col: Column | str) -> Column:
    """The full slug in lower case."""
    return F.lower(slug_full(col))


def slug_short(col: Column | str) -> Column:
    """Only spaces replaced with '_'."""
    return F.replace(_c(col), F.lit(" "), F.lit("_"))


def number_text(col: Column | str) -> Column:
    """The text left after deleting ',', '$', '%' and surrounding blanks."""
    s = F.translate(_c(col).cast("string"), ",$%", "")
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def parse_formatted_number(col: Column | str, strict: bool = False) -> Column:
    """Parse texts such as '$1,234.50' or '12%' to double; other texts give NULL.

    With ``strict`` a text that is not a number raises instead.
    """
    s = number_text(col)
    ok = s.rlike(NUMBER_PATTERN)
    parsed = F.when(ok, s.cast("double"))
    if strict:
        bad = _c(col).isNotNull() & ~ok
        return F.when(bad, F.raise_error(F.concat(F.lit("not a number: "), _c(col).cast("string")))).otherwise(parsed)
    return parsed


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, untrimmed; an empty field is ``''``, and quotes around a field go.

    Unlike ``from_csv`` this needs no schema, so records of different widths can share a column.
    """
    quoted = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)'
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({quoted}|[^,]*+)"), F.lit(1))
    inner = lambda f: F.replace(F.regexp_replace(f, r'^"([^"]*+(?:""[^"]*+)*+)"?', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))
