"""Report delivery specs: JSON documents stored as objects, read as one row per spec and view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.records import is_json_object

# Fields of a delivery spec.  csvFilter values are parsed as variants so that
# document order is kept and non-text values can be told apart.
SPEC_SCHEMA = (
    "dagId string, lookerName string, workbookName string, csvFilter map<string, variant>, "
    "viewNames array<struct<view_name: string, view_format: string>>, filesFormat string, "
    "bucketFolder string, emails array<string>, emailSubject string"
)


def read_report_specs(objects: DataFrame, prefix: str = "specs/", suffix: str = ".json") -> tuple[DataFrame, DataFrame]:
    """(catalog, quarantine) of the spec objects under ``prefix`` ending with ``suffix``.

    A spec must be a UTF-8 JSON object, else it goes to quarantine.  The
    catalog has one row per view (``view_pos`` 0-based); a spec without views
    gives one row with view_pos 0 and a NULL view.
    """
    specs = objects.where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix)).select(
        F.col("path").alias("spec_path"), F.col("content").cast("string").alias("_text")
    )
    valid = is_json_object(F.col("_text"))
    quarantine = specs.where(~valid).select(
        "spec_path", F.lit("not a JSON object").alias("reason")
    )
    parsed = specs.where(valid).select("spec_path", F.from_json("_text", SPEC_SCHEMA).alias("j"))
    pair_type = "array<struct<key:string,value:string>>"
    filters = F.coalesce(
        F.transform(
            F.map_entries("j.csvFilter"),
            lambda e: F.struct(
                e["key"],
                F.when(F.schema_of_variant(e["value"]) == F.lit("STRING"), F.try_variant_get(e["value"], "$", "string")),
            ),
        ).cast(pair_type),
        F.array().cast(pair_type),
    )
    rows = parsed.select(
        "spec_path",
        F.when(F.col("j.lookerName").isNotNull(), F.lit("looker")).otherwise(F.lit("tableau")).alias("kind"),
        F.col("j.dagId").alias("dag_id"),
        F.coalesce("j.lookerName", "j.workbookName").alias("report_name"),
        F.posexplode_outer("j.viewNames").alias("_pos", "_view"),
        F.col("j.filesFormat").alias("files_format"),
        F.col("j.bucketFolder").alias("bucket_folder"),
        F.col("j.emails").alias("emails"),
        F.col("j.emailSubject").alias("email_subject"),
        filters.alias("filters"),
    )
    catalog = rows.select(
        "spec_path",
        "kind",
        "dag_id",
        "report_name",
        F.coalesce("_pos", F.lit(0)).cast("int").alias("view_pos"),
        F.col("_view.view_name").alias("view_name"),
        F.col("_view.view_format").alias("view_format"),
        "files_format",
        "bucket_folder",
        "emails",
        "email_subject",
        "filters",
    )
    return catalog, quarantine
