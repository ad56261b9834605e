"""Corpus jobs: each reads its table below ``tables_dir`` and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    cross_polytope,
    importance_resampling,
    minhash_groups,
    ranked_search,
    repeated_passages,
    sentencepiece_codec,
    sequence_packing,
    simhash_groups,
    token_alignment,
    token_files,
    top_k_search,
    toxicity,
    url_rules,
)
from orderlens.session import fresh_subfolder

# Web addresses to take or leave, by host and beginning of the path; the longest fitting rule counts.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every node needs the folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and of the text they decode to."""
    coded = sentencepiece_codec.encode_and_decode(
        _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model")
    )
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to compressed token files and describe what the files give back."""
    folder = fresh_subfolder(spark, "token-files")
    docs = _table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), folder)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest whole-number inner product for every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_k_search.exact_top_k(vectors, F.col("vec_id") % 20 == 0)


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings that hashing finds for every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = sequence_packing.cut_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048
    )
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack_sequences(digests, 2048)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs)
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble those labelled good, with their log importance weights."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return importance_resampling.resample(docs, labels, keep=["doc_id"])


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt without the quarter of them that is held out."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.toxicity_scores(docs, labels, ~held_out, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens cover every document, and how usual its pairs of tokens are."""
    docs = _table(spark, tables_dir, "documents")
    return token_alignment.align_tokenizers(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by sets of word shingles that are at least 85 % alike."""
    return minhash_groups.alike_groups(_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item's words best."""
    return ranked_search.rank_documents(*(_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
