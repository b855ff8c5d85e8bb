"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabcourier.runtime import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it from there.

    This cuts the lineage: later steps neither recompute ``df`` nor depend on
    the executors that did.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
