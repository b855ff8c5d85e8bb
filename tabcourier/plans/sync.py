"""Profile sync jobs: gate on readiness, number once, split, encode, send, keep receipts.

The tracking job sends one payload per row from many tasks at once; the bulk
job uploads one CSV file per split, serially in split order; the patch job
sends each sparse update as a per-user body, a user's updates in time order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.records import json_record, json_record_of, reply_ok, wrap_payload
from tabcourier.operators.delivery import resend_candidates
from tabcourier.operators.lookups import latest_status, upsert_profiles
from tabcourier.plans.profiles import DEFAULT_SPLITS, PROFILE_ATTRIBUTES, numbered_splits, write_split_files
from tabcourier.runtime import broadcast_if_small, ensure_checkpoint_dir, run_folder, use_utc
from tabcourier.sinks import storage
from tabcourier.sinks.ledger import send_once
from tabcourier.sinks.tables import publish_table
from tabcourier.sinks.transport import push_files_serially, push_records
from tabcourier.sources.readers import load_table

TRACKING_RECEIPTS = "split_id int, row_num long, external_id string, payload string, ok boolean, reply string"
BULK_RECEIPTS = "split_id int, n_rows long, first_row_num long, last_row_num long, ok boolean, reply string"


def source_ready(statuses: DataFrame, source: tuple[str, str, str]) -> bool:
    """Whether the source table's latest status check says ready (one row reaches the driver)."""
    project, dataset, table = source
    row = (
        latest_status(statuses)
        .where((F.col("project") == project) & (F.col("dataset") == dataset) & (F.col("table_name") == table))
        .select("ready")
        .first()
    )
    return bool(row and row["ready"])


def sync_tracking(
    profiles: DataFrame,
    statuses: DataFrame,
    source: tuple[str, str, str],
    transport: Callable[[str], str],
    receipts_dir: str,
    splits: int = DEFAULT_SPLITS,
    parallelism: int | None = None,
) -> DataFrame:
    """Send every row once as a tracking payload; one receipt per row.  Nothing is sent when not ready."""
    spark = profiles.sparkSession
    if not source_ready(statuses, source):
        return spark.createDataFrame([], TRACKING_RECEIPTS)
    numbered = numbered_splits(profiles, splits)
    names = profiles.columns + ["row_num"]
    requests = numbered.select(
        "split_id", "row_num", "external_id", wrap_payload(json_record(numbered.schema, names)).alias("payload")
    )
    receipts = push_records(requests, transport, ["payload"], receipts_dir, parallelism=parallelism)
    return receipts.select(
        "split_id", "row_num", "external_id", "payload", reply_ok(F.col("reply"), F.lit("track")).alias("ok"), "reply"
    )


def sync_bulk(
    profiles: DataFrame,
    root: str,
    transport: Callable[[str], str],
    receipts_dir: str,
    splits: int = DEFAULT_SPLITS,
    statuses: DataFrame | None = None,
    source: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Write one CSV per non-empty split and upload them serially in split order; one receipt per split.

    With a ``source``, nothing is written or sent unless ``statuses`` says that it is ready.
    """
    if source and not source_ready(statuses, source):
        return profiles.sparkSession.createDataFrame([], BULK_RECEIPTS)
    manifest = write_split_files(profiles, root, splits, "csv")
    receipts = push_files_serially(manifest, root, transport, receipts_dir)
    return receipts.select(
        "split_id",
        "n_rows",
        "first_row_num",
        "last_row_num",
        reply_ok(F.col("reply"), F.lit("import")).alias("ok"),
        "reply",
    )


def sync_sources(
    profiles: DataFrame,
    statuses: DataFrame,
    sources: Sequence[tuple[str, str, str]],
    transport: Callable[[str], str],
    root: str,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Upload the profiles for every source table that is ready, split by split, and summarise each run.

    Uploads of a source are serial and in split order; one that fails doesn't stop the
    next.  Each is noted in a ledger under ``root`` before and after it happens.  The
    summary, one row per source, reads only the ledgers, and a job that runs again with the
    same ``root`` uploads what has no receipt yet.
    """
    spark = profiles.sparkSession
    listed = spark.createDataFrame(list(dict.fromkeys(sources)), "project string, dataset string, table_name string")
    keys = listed.columns
    latest = latest_status(statuses).select(*keys, "ready")
    known = listed.join(latest, keys, "left").withColumn("ready", F.coalesce("ready", F.lit(False)))
    ready = [tuple(r)[:3] for r in known.where("ready").collect()]
    runs = known.withColumn("split_id", F.lit(None).cast("int")).withColumn("n_rows", F.lit(None).cast("long")).withColumn("ok", F.lit(None).cast("boolean"))
    if ready:
        base = root.rstrip("/")
        manifest = write_split_files(profiles, f"{base}/files", splits, "csv")

        def upload(name: str) -> str:
            return transport(storage.read_bytes(f"{base}/files/{name}").decode("utf-8"))

        for source in dict.fromkeys(s for s in sources if tuple(s) in ready):
            ledger = f"{base}/ledger/{'/'.join(quote(part, safe='') for part in source)}"
            receipts = send_once(manifest, "split_id", upload, ["object_key"], ledger, chunk_rows=1, serial=True)
            done = receipts.select(*[F.lit(v).alias(k) for k, v in zip(keys, source)], F.lit(True).alias("ready"), "split_id", "n_rows", reply_ok(F.col("reply"), F.lit("import")).alias("ok"))
            runs = runs.unionByName(done)
    tried, accepted = F.col("split_id").isNotNull(), F.coalesce("ok", F.lit(False))
    summary = runs.groupBy(*keys, "ready").agg(
        F.count_if(tried).cast("int").alias("n_splits"),
        F.count_if(tried & accepted).cast("int").alias("n_ok"),
        F.count_if(tried & ~accepted).cast("int").alias("n_fail"),
        F.coalesce(F.sum(F.when(accepted, F.col("n_rows"))), F.lit(0)).alias("n_rows_ok"),
        F.coalesce(F.sum(F.when(~accepted, F.col("n_rows"))), F.lit(0)).alias("n_rows_fail"),
    )
    return summary.withColumn("run_ok", F.col("ready") & (F.col("n_fail") == 0))


def resend_failed(profiles: DataFrame, replies: DataFrame, transport: Callable[[str], str], root: str, splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Send the profiles whose latest tracking reply failed once more, with the payload of the first sync.

    Returns (row_num, split_id, external_id, failed_reply_id, payload, reply, ok).  The
    ledger under ``root`` keeps a job that runs again from sending a row twice; failed
    ids that no profile has are stored in ``root/_without_profile``.
    """
    failed = resend_candidates(replies).where("endpoint = 'track'").select("external_id", F.col("reply_id").alias("failed_reply_id"))
    numbered = numbered_splits(profiles, splits)
    payload = wrap_payload(json_record(numbered.schema, [*profiles.columns, "row_num"]))
    again = numbered.select("row_num", "split_id", "external_id", payload.alias("payload")).join(broadcast_if_small(failed), "external_id")
    unknown = failed.join(profiles.select("external_id").distinct(), "external_id", "left_anti")
    unknown.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_without_profile")
    rows = again.select("row_num", "split_id", "external_id", "failed_reply_id", "payload")
    receipts = send_once(rows, "row_num", transport, ["payload"], f"{root.rstrip('/')}/ledger")
    return receipts.select(*rows.columns, "reply", reply_ok(F.col("reply"), F.lit("track")).alias("ok"))


def sync_changes(profiles: DataFrame, updates: DataFrame, transport: Callable[[str, str], str], root: str) -> DataFrame:
    """Merge updates, send each profile that they really change once, and store the profiles with the accepted changes.

    ``transport`` gets the id and a JSON object of the changed attributes.  Returns
    (external_id, is_new, changed, body, reply, ok).  ``root/profiles`` is the new profile
    table: a rejected change is not in it, so the next run, with a root of its own, sends it again.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    merged = upsert_profiles(profiles, updates, "external_id", "user_id", PROFILE_ATTRIBUTES, before="_before_").checkpoint()
    differs = {a: ~F.col(a).eqNullSafe(F.col(f"_before_{a}")) for a in PROFILE_ATTRIBUTES}
    changed = F.array_compact(F.array(*[F.when(c, F.lit(a)) for a, c in differs.items()]))
    changes = merged.select("external_id", "is_new", changed.alias("changed"), json_record_of(merged.schema, differs).alias("body"))
    base = root.rstrip("/")
    receipts = send_once(changes.where(F.size("changed") > 0), "external_id", transport, ["external_id", "body"], f"{base}/ledger")
    out = receipts.select("external_id", "is_new", "changed", "body", "reply", reply_ok(F.col("reply"), F.lit("patch")).alias("ok"))

    failed = broadcast_if_small(out.where("not ok").select("external_id", F.lit(True).alias("_failed")))
    known = merged.join(failed, "external_id", "left").where("_failed is null or not is_new")
    value = {a: F.when(F.col("_failed"), F.col(f"_before_{a}")).otherwise(F.col(a)).alias(a) for a in PROFILE_ATTRIBUTES}
    publish_table(known.select(*[value.get(c, F.col(f"`{c}`")) for c in profiles.columns]), f"{base}/profiles")
    return out


def summarize_sync(receipts: DataFrame) -> DataFrame:
    """Requests of each split by verdict: (split_id, n_sent, n_ok, n_failed)."""
    accepted = F.count_if(F.coalesce("ok", F.lit(False)))
    return receipts.groupBy("split_id").agg(
        F.count(F.lit(1)).alias("n_sent"), accepted.alias("n_ok"), (F.count(F.lit(1)) - accepted).alias("n_failed")
    )


def _with_summary(receipts: DataFrame, folder: str) -> DataFrame:
    """Store the summary of saved receipts in ``folder/summary``; returns the receipts."""
    summarize_sync(receipts).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/summary")
    return receipts


def sync_patches(
    updates: DataFrame, transport: Callable[[str, str], str], receipts_dir: str, parallelism: int | None = None
) -> DataFrame:
    """Send each distinct update as a patch of its supplied attributes; a user's updates in time order."""
    distinct = updates.dropDuplicates(["update_id"])
    bodies = distinct.select(
        "update_id",
        "user_id",
        "updated_at",
        "received_at",
        json_record(distinct.schema, PROFILE_ATTRIBUTES, keep_nulls=False).alias("body"),
    )
    receipts = push_records(
        bodies,
        transport,
        ["user_id", "body"],
        receipts_dir,
        parallelism=parallelism,
        cluster_by="user_id",
        order=["user_id", "updated_at", "received_at", "update_id"],
    )
    return receipts.select("update_id", "user_id", "body", "reply", reply_ok(F.col("reply"), F.lit("patch")).alias("ok"))


# Jobs: entry points with job parameters; the transport is supplied by the caller.
# Receipts and their summary are kept under ``root``, by default a new folder for each run.


def profile_sync_tracking_job(
    spark: SparkSession,
    tables_dir: str,
    source: tuple[str, str, str],
    transport: Callable[[str], str],
    splits: int = DEFAULT_SPLITS,
    root: str | None = None,
) -> DataFrame:
    use_utc(spark)
    folder = root or run_folder(spark, "profile_sync_tracking")
    receipts = sync_tracking(
        load_table(spark, tables_dir, "tracked_profiles"),
        load_table(spark, tables_dir, "etl_statuses"),
        source,
        transport,
        folder,
        splits,
    )
    return _with_summary(receipts, folder)


def profile_sync_bulk_job(
    spark: SparkSession,
    tables_dir: str,
    transport: Callable[[str], str],
    splits: int = DEFAULT_SPLITS,
    source: tuple[str, str, str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Upload the profiles in splits; with a ``source`` only if its latest status check says ready."""
    use_utc(spark)
    folder = root or run_folder(spark, "profile_sync_bulk")
    profiles = load_table(spark, tables_dir, "tracked_profiles")
    statuses = load_table(spark, tables_dir, "etl_statuses") if source else None
    return _with_summary(sync_bulk(profiles, folder, transport, folder, splits, statuses, source), folder)


def profile_patch_sync_job(spark: SparkSession, tables_dir: str, transport: Callable[[str, str], str]) -> DataFrame:
    use_utc(spark)
    folder = run_folder(spark, "profile_patch_sync")
    return sync_patches(load_table(spark, tables_dir, "profile_updates"), transport, folder)


def profile_sync_bulk_run_job(
    spark: SparkSession,
    tables_dir: str,
    sources: Sequence[tuple[str, str, str]],
    transport: Callable[[str], str],
    splits: int = DEFAULT_SPLITS,
    root: str | None = None,
) -> DataFrame:
    """One bulk sync per source table; see ``sync_sources``."""
    use_utc(spark)
    tables = (load_table(spark, tables_dir, name) for name in ("tracked_profiles", "etl_statuses"))
    return sync_sources(*tables, sources, transport, root or run_folder(spark, "profile_sync_bulk_run"), splits)


def resend_failed_profiles_job(spark: SparkSession, tables_dir: str, transport: Callable[[str], str], root: str | None = None) -> DataFrame:
    """Send the profiles again whose latest tracking reply failed; see ``resend_failed``."""
    use_utc(spark)
    tables = (load_table(spark, tables_dir, name) for name in ("tracked_profiles", "api_replies"))
    return resend_failed(*tables, transport, root or run_folder(spark, "resend_failed_profiles"))


def profile_change_sync_job(spark: SparkSession, tables_dir: str, transport: Callable[[str, str], str], root: str | None = None) -> DataFrame:
    """Send the profiles that the day's updates change; see ``sync_changes``."""
    use_utc(spark)
    tables = (load_table(spark, tables_dir, name) for name in ("tracked_profiles", "profile_updates"))
    return sync_changes(*tables, transport, root or run_folder(spark, "profile_change_sync"))
