"""Row encodings for APIs and files: JSON records, payload envelopes, CSV lines, reply verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ENVELOPE_PREFIX = '{"attributes":['
ENVELOPE_SUFFIX = '],"events":[{}],"purchases":[{}]}'


def record_value(col: Column, dtype: DataType) -> Column:
    """One column as the profile APIs expect it: NaN as null, times as epoch milliseconds."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(dtype, DateType):
        return (F.unix_date(col).cast("long") * F.lit(86_400_000)).cast("long")
    if isinstance(dtype, TimestampNTZType):
        return F.unix_millis(F.to_utc_timestamp(col.cast("timestamp"), "UTC"))
    if isinstance(dtype, TimestampType):
        return F.unix_millis(col)
    return col


def json_record(schema: StructType, cols: list[str] | None = None, keep_nulls: bool = True) -> Column:
    """JSON object text with every column as a key in column order.

    NULL and NaN become null; dates and timestamps become epoch milliseconds
    (UTC, truncated); booleans stay true/false.  With ``keep_nulls=False`` null
    fields are left out, as a sparse patch body needs.
    """
    names = cols if cols is not None else schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    parts = [record_value(F.col(f"`{n}`"), types[n]).alias(n) for n in names]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false" if keep_nulls else "true"})


def json_record_of(schema: StructType, kept: dict[str, Column]) -> Column:
    """JSON object text of the columns whose condition in ``kept`` holds, encoded as in ``json_record``."""
    types = {f.name: f.dataType for f in schema.fields}
    fields = []
    for name, condition in kept.items():
        one = F.to_json(F.struct(record_value(F.col(f"`{name}`"), types[name]).alias(name)), {"ignoreNullFields": "false"})
        fields.append(F.when(condition, F.substring(one, F.lit(2), F.length(one) - 2)))
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))


def to_json_record(df: DataFrame, alias: str = "record") -> Column:
    """The JSON record of every column of ``df``."""
    return json_record(df.schema).alias(alias)


def wrap_payload(record: Column) -> Column:
    """The tracking envelope: the record in ``attributes``, plus empty ``events`` and ``purchases``."""
    return F.concat(F.lit(ENVELOPE_PREFIX), record, F.lit(ENVELOPE_SUFFIX))


def csv_text(col: Column, dtype: DataType) -> Column:
    """The CSV field text of one value before quoting; NULL stays NULL."""
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, TimestampType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if dtype.typeName() in ("array", "map", "struct"):
        return F.to_json(col)
    return col.cast("string")


def csv_field(text: Column) -> Column:
    """Quote a field when it holds a comma, quote, CR or LF; NULL and '' are both empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def _keep_row(line: Column) -> Column:
    # A one-column row holding NULL would be a blank line, which readers skip;
    # a quoted empty field keeps the row.
    return F.when(line == F.lit(""), F.lit('""')).otherwise(line)


def csv_line(schema: StructType, cols: list[str] | None = None) -> Column:
    """One CSV line (without terminator) of the listed columns."""
    names = cols if cols is not None else schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    return _keep_row(F.concat_ws(",", *[csv_field(csv_text(F.col(f"`{n}`"), types[n])) for n in names]))


def csv_header(names: list[str]) -> Column:
    """The header line naming ``names``."""
    return F.concat_ws(",", *[csv_field(F.lit(n)) for n in names])


def csv_line_of_array(texts: Column) -> Column:
    """One CSV line from an array of field texts (NULL entries are empty fields)."""
    return _keep_row(F.array_join(F.transform(texts, csv_field), ","))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object in valid UTF-8, with nothing but blanks after it; false for NULL.

    JSON functions also read texts in single quotes, which are no JSON, unless told otherwise, and
    stop reading at the end of the first value.  The text is
    therefore also read as a member of an object that ends with a mark made from
    the text's hash: the mark is only reached if the text is a single value.
    """
    mark = F.hex(F.xxhash64(text))
    around = F.concat(F.lit('{"v":'), text, F.lit(',"'), mark, F.lit('":0}'))
    whole = F.json_object_keys(around) == F.array(F.lit("v"), mark)
    strict = F.from_json(text, "map<string, string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & strict.isNotNull() & whole, F.lit(False))


REPLY_SCHEMA = "success boolean, message string, status bigint"


def reply_ok(body: Column, endpoint: Column) -> Column:
    """True when the reply is a JSON object that meets the endpoint's success rule.

    ``track`` needs success true or message 'success'; ``import`` status 202;
    ``patch`` status 200.  NULL, empty, truncated or non-object bodies fail.
    """
    j = F.from_json(body, REPLY_SCHEMA)
    track = F.coalesce(j["success"] == F.lit(True), F.lit(False)) | F.coalesce(
        j["message"] == F.lit("success"), F.lit(False)
    )
    rule = (
        F.when(endpoint == "track", track)
        .when(endpoint == "import", F.coalesce(j["status"] == 202, F.lit(False)))
        .when(endpoint == "patch", F.coalesce(j["status"] == 200, F.lit(False)))
        .otherwise(F.lit(False))
    )
    return is_json_object(body) & rule


def classify_response(body: Column, endpoint: Column) -> Column:
    """'OK' or 'FAIL' by the endpoint's success rule."""
    return F.when(reply_ok(body, endpoint), F.lit("OK")).otherwise(F.lit("FAIL"))

