"""Prepare a corpus for training: identify, filter, deduplicate, mix and pack documents.

Each stage takes what the one before kept and returns the documents that it keeps,
with their columns; the last returns where every piece of text lies in the packed
sequences.  ``run`` writes every stage's result as Parquet and reads it again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.llm import encoding, jaccard, language, mixing, packing, toxicity
from tabcourier.llm.stored import stored
from tabcourier.runtime import broadcast_if_small


def _columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in like.columns])


def _new_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; documents that lack a language get the predicted one.

    Where no document has a language, none can be predicted: all texts with a letter stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    pred, score = _new_name(docs, "lang_pred"), _new_name(docs, "lang_score")
    found = language.identify(docs, model, lang_pred=pred, score=score).where(F.col(pred) != language.UNDETERMINED)
    return _columns(found.withColumn("lang", F.coalesce("lang", pred)), docs)


def civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.learned_model(spark, docs, tables_dir)
    name = _new_name(docs, "toxicity")
    return _columns(toxicity.score(docs, model, name=name).where(F.col(name) < toxicity.TOXIC_FROM), docs)


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, row, text): every row of ``docs`` with a key that never changes; ids may be missing or repeat."""
    doc, text = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text")
    try:
        placed = docs.select(doc, text, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:  # not read from files, so the rows are stored with their keys
        return stored(docs.select(doc, F.monotonically_increasing_id().alias("row"), text), "near-copies-rows")
    number = F.row_number().over(Window.orderBy("file")).cast("long")  # of the few files
    files = stored(placed.select("file").distinct().select("file", number.alias("number")), "near-copies-files")
    return placed.join(broadcast_if_small(files), "file").select("doc", (F.shiftleft("number", 40) + F.col("at")).alias("row"), "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies: five-word shingles, similarity 0.8 or more."""
    rows = _keyed(docs)
    groups = stored(jaccard.link_groups(rows, "row", words=5, percent=80), "near-copies")
    others = groups.where("row <> component_id").select("row")
    return rows.join(broadcast_if_small(others), "row", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that their sources reach the target weights."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return packing.place_documents(docs, encoding.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near copies", distinct_documents),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
