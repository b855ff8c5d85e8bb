"""Profile updates applied continuously as they arrive, surviving restarts.

The starting state is the profile table.  Updates are read as a stream of
files; per user and attribute the state keeps the value of the latest update
(by updated_at, received_at, update_id) that supplied it, so a late arrival
never replaces a newer value and repeated rows change nothing.  Once every
update has arrived, the table equals the batch merge of ``profile_upsert``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcourier.plans.profiles import PROFILE_ATTRIBUTES
from tabcourier.streaming.changelog import latest_changes, newest_snapshot, run_to_end

ORDER = ["updated_at", "received_at", "update_id"]


def _update_aggregate(updates: DataFrame) -> DataFrame:
    order = F.struct(*ORDER)
    return (
        updates.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("external_id"))
        .agg(
            *[F.max_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(f"_u_{a}") for a in PROFILE_ATTRIBUTES],
            F.max("updated_at").alias("_updated_at"),
        )
    )


def _change_schema(updates_schema: StructType) -> StructType:
    types = {f.name: f.dataType for f in updates_schema.fields}
    fields = StructType().add("external_id", "string")
    for a in PROFILE_ATTRIBUTES:
        fields = fields.add(f"_u_{a}", types[a])
    return fields.add("_updated_at", types["updated_at"])


def apply_update_stream(
    spark: SparkSession, updates_dir: str, updates_schema: StructType, table_dir: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Consume every update file that has arrived under ``updates_dir`` and store the changed users."""
    stream = spark.readStream.schema(updates_schema).option("maxFilesPerTrigger", files_per_batch).parquet(updates_dir)
    run_to_end(_update_aggregate(stream), table_dir, checkpoint, ["external_id"])


def current_profiles(spark: SparkSession, base: DataFrame, table_dir: str, updates_schema: StructType) -> DataFrame:
    """The profile table now: base profiles merged with each user's latest streamed aggregate."""
    cur_cols = [c for c in base.columns if c != "external_id"]
    cur = (
        base.where(F.col("external_id").isNotNull())
        .groupBy("external_id")
        .agg(*[F.max(F.col(c)).alias(c) for c in cur_cols], F.lit(True).alias("_known"))
    )
    changes = latest_changes(spark, table_dir, ["external_id"], _change_schema(updates_schema), newest_snapshot(table_dir))
    merged = cur.join(changes, "external_id", "full_outer")
    out = [F.col("external_id")]
    for c in cur_cols:
        out.append(F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c) if c in PROFILE_ATTRIBUTES else F.col(c))
    out += [F.col("_updated_at").alias("updated_at"), F.col("_known").isNull().alias("is_new")]
    return merged.select(*out)
