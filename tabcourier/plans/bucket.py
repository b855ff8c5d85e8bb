"""Objects in the delivery bucket: paths, attachment selection, ZIP bundles, archives, specs, outbox.

Folder membership is by whole path segments ('a/b' never takes 'a/b2/...').
Matching objects to folders is an equi-join on the object's ancestor folders,
never a prefix scan per folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.paths import ancestor_folders, base_name, extension, folder, stem, top_folder
from tabcourier.operators.lookups import resolve_names
from tabcourier.runtime import run_folder
from tabcourier.sinks.archives import write_archives
from tabcourier.sources.archives import unpack_archives
from tabcourier.sources.readers import load_table
from tabcourier.sources.specs import read_report_specs

ATTACHMENT_EXTENSIONS = [".pdf", ".zip"]
BUNDLE_NAME = "CSV_files.zip"

PATH_PARTS_SQL = """
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       array_to_string(list_slice(string_split(path, '/'), 1, 2), '/') AS top_folder,
       regexp_extract(path, '([^/]*)$', 1) AS base_name,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1) AS extension,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.[^.]*$', '') AS stem,
       octet_length(content) AS size
FROM bucket_objects
"""


ATTACHMENT_SELECTION_SQL = """
SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1) AS extension,
       octet_length(content) AS size
FROM bucket_objects
WHERE regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1) IN ('.pdf', '.zip')
"""


def path_parts(objects: DataFrame) -> DataFrame:
    p = F.col("path")
    return objects.select(
        "path",
        folder(p).alias("folder"),
        top_folder(p).alias("top_folder"),
        base_name(p).alias("base_name"),
        extension(p).alias("extension"),
        stem(p).alias("stem"),
        F.length("content").cast("long").alias("size"),
    )


def filter_by_extension(objects: DataFrame, exts: Sequence[str] = ATTACHMENT_EXTENSIONS) -> DataFrame:
    ext = extension(F.col("path"))
    return objects.where(ext.isin(list(exts))).select("path", ext.alias("extension"), F.length("content").cast("long").alias("size"))


def bundle_csv_folders(objects: DataFrame, root: str, under: str = "deliveries/", depth: int = 2) -> DataFrame:
    """One ZIP of each folder's '.csv' files (case-sensitive) under their base names.

    A folder is the first ``depth`` segments of paths under ``under``.  Two
    members with one base name reject the folder; a folder without members
    gets no row.  Returns folder, status, object_key, members, total_bytes.
    """
    p = F.col("path")
    nested = objects.where(p.startswith(under) & (F.size(F.split(p, "/")) > depth))
    members = nested.where(extension(p) == F.lit(".csv")).select(
        top_folder(p, depth).alias("folder"), base_name(p).alias("member"), "content"
    )
    per = members.groupBy("folder").agg(
        F.array_sort(F.collect_list("member")).alias("members"),
        F.sum(F.length("content")).cast("long").alias("total_bytes"),
    )
    per = per.withColumn(
        "status",
        F.when(F.size(F.array_distinct("members")) < F.size("members"), F.lit("duplicate_member")).otherwise(
            F.lit("written")
        ),
    ).withColumn("object_key", F.when(F.col("status") == "written", F.concat("folder", F.lit("/" + BUNDLE_NAME))))
    accepted = per.where(F.col("status") == "written").select("folder", "object_key")
    write_archives(members.join(accepted, "folder", "inner").select("object_key", "member", "content"), root)
    return per.select("folder", "status", "object_key", "members", "total_bytes")


def spec_catalog(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    return read_report_specs(objects)


def report_ids(objects: DataFrame, tiles: DataFrame) -> DataFrame:
    catalog, _ = read_report_specs(objects)
    requests = catalog.where(F.col("kind") == "looker").select("report_name").distinct()
    return resolve_names(requests, tiles, "report_name", "dashboard_name", "dashboard_id")


def mail_outbox(objects: DataFrame, bundles: DataFrame, exts: Sequence[str] = ATTACHMENT_EXTENSIONS) -> DataFrame:
    """One message per valid spec: recipients, subject and the PDF and ZIP files of its folder."""
    catalog, _ = read_report_specs(objects)
    specs = catalog.groupBy("spec_path").agg(
        F.first("dag_id").alias("dag_id"),
        F.first("emails").alias("emails"),
        F.first("email_subject").alias("subject"),
        F.first("bucket_folder").alias("bucket_folder"),
    ).withColumn("_folder", F.regexp_replace("bucket_folder", "/+$", ""))
    files = objects.where(extension(F.col("path")).isin(list(exts))).select(
        "path", F.explode(ancestor_folders(F.col("path"))).alias("_folder")
    )
    bundled = bundles.where(F.col("status") == "written").select(F.col("folder").alias("_folder"), F.col("object_key").alias("path"))
    found = files.unionByName(bundled).join(specs.select("spec_path", "_folder"), "_folder", "inner")
    per = found.groupBy("spec_path").agg(F.array_sort(F.collect_set("path")).alias("attachments"))
    out = specs.join(per, "spec_path", "left")
    att = F.coalesce(F.col("attachments"), F.array().cast("array<string>"))
    return out.select(
        "spec_path",
        "dag_id",
        F.coalesce(F.array_join("emails", ", "), F.lit("")).alias("recipients"),
        "subject",
        att.alias("attachments"),
        F.size(att).cast("int").alias("n_attachments"),
    )


# Jobs.


def path_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_parts(load_table(spark, tables_dir, "bucket_objects"))


def filter_by_extension_job(spark: SparkSession, tables_dir: str, exts: Sequence[str] = ATTACHMENT_EXTENSIONS) -> DataFrame:
    return filter_by_extension(load_table(spark, tables_dir, "bucket_objects"), exts)


def bundle_zip_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "bundle_zip")
    out = bundle_csv_folders(load_table(spark, tables_dir, "bucket_objects"), root)
    path = root.rstrip("/") + "/_manifest"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unpack_archives_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "unpack_archives")
    members, quarantine = unpack_archives(load_table(spark, tables_dir, "bucket_objects"))
    quarantine.write.mode("overwrite").parquet(root.rstrip("/") + "/_quarantine")
    return members


def report_spec_catalog_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "report_spec_catalog")
    catalog, quarantine = spec_catalog(load_table(spark, tables_dir, "bucket_objects"))
    quarantine.write.mode("overwrite").parquet(root.rstrip("/") + "/_quarantine")
    return catalog


def resolve_report_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ids(load_table(spark, tables_dir, "bucket_objects"), load_table(spark, tables_dir, "report_tiles"))


def report_mail_outbox_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bundle CSVs per folder first, then store the outbox table; nothing is sent."""
    root = root or run_folder(spark, "report_mail_outbox")
    objects = load_table(spark, tables_dir, "bucket_objects")
    bundles = bundle_csv_folders(objects, root)
    outbox = mail_outbox(objects, bundles)
    path = root.rstrip("/") + "/_outbox"
    outbox.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
