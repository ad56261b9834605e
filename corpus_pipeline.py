"""A training corpus from raw documents: filter, deduplicate, and pack into token sequences.

Each stage takes the documents that the stage before it left and returns those it leaves, with the
same columns; the last one returns the token ids of each piece of text and where they lie in the
training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import importance_resampling, repeated_passages, sequence_packing, simhash_groups, toxicity
from orderlens.llm.storage import written
from orderlens.session import fresh_subfolder

TOXIC_SCORE = 0.3
SEQUENCE_IDS = 2048


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are unlike those labelled good."""
    return importance_resampling.resample(docs, _labels(spark, tables_dir)).select(docs.columns)


def toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably toxic."""
    scored = toxicity.toxicity_scores(docs, _labels(spark, tables_dir))
    return scored.where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return simhash_groups.keep_one_per_group(docs)


def passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once; every document stays."""
    cut = repeated_passages.remove_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, in pieces that each have a place in a sequence of fixed length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = sequence_packing.cut_documents(docs, tokenizer, SEQUENCE_IDS)
    # repeated documents give equal pieces, so each gets a number of its own
    pieces = written(cut.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # only the places go through the packing; the ids join them at the end
    places = sequence_packing.pack_sequences(pieces.drop("ids"), SEQUENCE_IDS)
    return places.join(pieces.select("row", "ids"), "row").drop("row")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("toxicity", toxic),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_subfolder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
