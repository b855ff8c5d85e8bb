"""Column expressions; all of them run in the JVM inside whole-stage code generation."""

from tabcourier.functions.dates import date_spine, format_run_time, iso_weekday, previous_sunday
from tabcourier.functions.filters import (
    encode_filters,
    filter_condition,
    filter_suffix,
    form_encode,
    override_filters,
    unapplied_keys,
)
from tabcourier.functions.paths import ancestor_folders, base_name, extension, folder, object_key, stem, top_folder
from tabcourier.functions.records import (
    classify_response,
    csv_line,
    json_record,
    reply_ok,
    to_json_record,
    wrap_payload,
)
from tabcourier.functions.text import (
    csv_fields,
    parse_formatted_number,
    slug_full,
    slug_lower,
    slug_short,
    strip_breaks,
    strip_line_breaks,
)

__all__ = [
    "csv_fields",
    "ancestor_folders",
    "base_name",
    "classify_response",
    "csv_line",
    "date_spine",
    "encode_filters",
    "extension",
    "filter_condition",
    "filter_suffix",
    "folder",
    "form_encode",
    "format_run_time",
    "iso_weekday",
    "json_record",
    "object_key",
    "override_filters",
    "parse_formatted_number",
    "previous_sunday",
    "reply_ok",
    "slug_full",
    "slug_lower",
    "slug_short",
    "stem",
    "strip_breaks",
    "strip_line_breaks",
    "to_json_record",
    "top_folder",
    "unapplied_keys",
    "wrap_payload",
]
