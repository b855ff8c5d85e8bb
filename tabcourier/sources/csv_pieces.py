"""Headered CSV files whose fields may hold line breaks, prepared for reading by many tasks.

Spark splits a CSV file only where every line is a whole record.  Any other file
is first cut, at ends of records, into files that each start with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.functions.records import csv_header
from tabcourier.runtime import run_folder

# A piece holds about this many lines.
PIECE_LINES = 1 << 17


def _ends_quoted(line: Column) -> Column:
    """True where a line that starts a record ends inside a quoted field; quotes within unquoted fields are text."""
    single = F.replace(line, F.lit('""'), F.lit(""))
    return line.contains('"') & F.regexp_replace(single, '(^|,)"[^"]*"', "$1").rlike('(^|,)"')


def lines_are_records(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether reading line by line gives the same rows and types as reading record by record.

    Besides breaks in quoted fields, a line reader also ends lines at a lone CR, passes over
    lines of blanks and leaves repeated headers out when it infers types.
    """
    lines = spark.read.text(path, lineSep="\n")
    header = lines.first()
    if header is None:
        return True
    line = F.col("value")
    found = lines.select("value", F.col("_metadata.file_path").alias("file")).agg(
        F.count_if(_ends_quoted(line) | line.rlike(r"(?s)\r.|^[\x00-\x20]+$")).alias("other"),
        F.count_if(line == F.lit(header["value"])).alias("headers"),
        F.count_distinct("file").alias("files"),
    )
    return found.select((F.col("other") == 0) & (F.col("headers") <= F.col("files"))).first()[0]


def _after(steps: Column, quoted: Column) -> Column:
    """Whether a text ends inside a quoted field, from how each of its ``steps`` ends for either start."""
    return F.aggregate(steps, quoted, lambda now, step: F.when(now, step["if_quoted"]).otherwise(step["if_plain"]))


def cut_at_records(spark: SparkSession, path: str | list[str], names: list[str], piece_lines: int = PIECE_LINES) -> str:
    """Copy CSV files into a fresh folder of pieces that start with the header and end with a record.

    How a line ends depends on whether it starts inside a quoted field, so both cases are worked out
    for every run of ``piece_lines`` lines; only these few results are then followed in file order.
    Lines before the first record that starts in a run go to the piece before.
    """
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    lines = lines.withColumn("run", F.floor(F.col("at") / piece_lines))
    run = ["file", "block", "run"]
    ends = lines.withColumn("if_plain", _ends_quoted(line)).withColumn("if_quoted", _ends_quoted(F.concat(F.lit('"'), line)))
    step = F.when(F.col("if_plain") | ~F.col("if_quoted"), F.struct("at", "if_plain", "if_quoted"))
    runs = ends.groupBy(*run).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.when(~F.col("if_quoted"), F.col("at"))).alias("closed"),
        F.array_sort(F.collect_list(step)).alias("steps"),
        F.min_by("value", "at").endswith("\r").alias("cr"),
    )
    earlier = Window.partitionBy("file").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.struct(_after(F.col("steps"), F.lit(False)).alias("if_plain"), _after(F.col("steps"), F.lit(True)).alias("if_quoted"))
    starts = (
        runs.withColumn("whole", whole)
        .withColumn("quoted", _after(F.collect_list("whole").over(earlier), F.lit(False)))
        .withColumn("start", F.when(~F.col("quoted"), F.col("first")).when(F.col("closed") < F.col("last"), F.col("closed") + 1))
        .withColumn("before", F.last("start", ignorenulls=True).over(earlier))
        .withColumn("cr", F.first("cr").over(Window.partitionBy("file").orderBy("block", "run")))
        .select(*run, "start", "before", "cr")
    )
    folder = run_folder(spark, "csv_pieces")
    starts.write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")
    piece = F.when(F.col("at") >= F.col("start"), F.col("start")).otherwise(F.col("before"))
    body = lines.join(starts, run).select(piece.alias("piece"), "at", "value")
    header = F.concat(csv_header(names), F.when(F.col("cr"), F.lit("\r")).otherwise(F.lit("")))
    headers = starts.where("start IS NOT NULL AND before IS NOT NULL").select(F.col("start").alias("piece"), F.lit(-1).cast("long").alias("at"), header.alias("value"))
    pieces = body.unionByName(headers).repartition("piece").sortWithinPartitions("piece", "at")
    pieces.select("piece", "value").write.partitionBy("piece").option("lineSep", "\n").text(f"{folder}/pieces")
    return f"{folder}/pieces"


def piece_files(spark: SparkSession, pieces: str) -> DataFrame:
    """(piece, file): the file from which each piece under ``pieces`` was cut."""
    starts = spark.read.parquet(pieces.removesuffix("/pieces") + "/starts")
    return starts.where("start IS NOT NULL").select(F.col("start").alias("piece"), "file")
