"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import broadcasts_by_measured_size, written
from orderlens.llm.text_batches import text_slices

SHINGLE_WORDS = 3
SEED = 42
CROWDED = 16  # fingerprints in one bucket up to which they are compared pair by pair


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> bytes:
    """Big-endian XXH64 values of all word shingles, repeats included; A-Z count as a-z.

    Words are separated by space and the characters 9 to 13. Fewer words than a shingle has make
    one shingle of all of them; no words make none.
    """
    w = text.lower().split()
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    return b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))) if w else b""


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit value per run of ``counts`` hashes: the bits set in over half of the run.

    Eight bits at a time are spread over the bytes of a word, so one addition counts eight of
    them; runs are added up in stretches of at most 255, which cannot overflow a byte.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    stretches = -(-counts[full] // 255)
    first = np.cumsum(stretches) - stretches
    within = np.arange(stretches.sum()) - np.repeat(first, stretches)
    starts = np.repeat((np.cumsum(counts) - counts)[full], stretches) + 255 * within
    for low in range(8):
        spread = hashes >> np.uint64(low) & np.uint64(0x0101010101010101)
        by_byte = np.add.reduceat(spread, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(by_byte.astype(np.int64), first, axis=0)
        for byte, majority in enumerate((2 * ones > counts[full, None]).T):
            out[full] |= majority.astype(np.uint64) << np.uint64(8 * byte + low)
    return out


def fingerprints(
    docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            hashes = [shingle_hashes(t or b"", words) for t in texts]
            counts = np.array([len(h) // 8 for h in hashes], np.int64)
            bits = majority_bits(np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64), counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "print"]
            )

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``print`` values within two bits of each other.

    Of the two halves of such a pair, one differs in at most one bit. Each half is therefore
    indexed 32 times, each time with another bit deleted, and prints that agree in any variant are
    compared in full. Where a variant holds a crowd, comparing all pairs would cost its square:
    those prints are indexed by themselves and their 64 one-bit neighbours instead. Two prints have
    such a value in common exactly if they differ in at most two bits, and no value has more than
    65 of them, which are linked to their smallest.
    """
    variant = F.explode(F.sequence(F.lit(0), F.lit(63)))
    indexed = prints.select("print", variant.alias("v")).select(
        "print",
        F.expr(
            "shiftleft(cast(v as bigint), 32) | (shiftrightunsigned(print, v & 32) & 4294967295"
            " & ~shiftleft(1L, v & 31))"
        ).alias("bucket"),
    )
    sizes = indexed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    with broadcasts_by_measured_size(prints.sparkSession):
        shared = written(indexed.join(sizes, "bucket"), "shared-variants")

    few = shared.where(F.col("size") <= CROWDED).select("bucket", "print")
    pairs = few.toDF("bucket", "a").join(few.toDF("bucket", "b"), "bucket").where("a < b")
    compared = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")

    crowd = shared.where(F.col("size") > CROWDED).select("print").distinct()
    flips = F.explode(F.sequence(F.lit(0), F.lit(64))).alias("v")
    near = crowd.select("print", flips).withColumn(
        "value", F.expr("if(v = 64, print, print ^ shiftleft(1L, v))")
    )
    around = near.groupBy("value").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    linked = around.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a <> b")
    return compared.union(linked)


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id`` (the smallest ``doc_id`` of the group). Null texts and texts without words
    have fingerprint zero and link like any other. Rows with a null id take part and get a group,
    which has no ``component_id`` if all its ids are null. Other columns are left out.

    Equal fingerprints count as one before anything is indexed, so exact copies cost nothing more.
    """
    prints = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = connected_components(close_pairs(distinct.select("print"))).toDF("print", "root")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    with broadcasts_by_measured_size(docs.sparkSession):
        groups = written(rooted.join(first, "root").select("print", "component_id"), "print-groups")
        found = written(prints.join(groups, "print"), "grouped-documents")
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near-duplicates: of each group only that with the smallest ``doc_id``.

    Returns whole rows of ``docs``, which has ``doc_id``, ``text`` and any other columns. Rows
    without an id are not compared and stay. Rows that share an id count as one document, which
    goes only if all its texts are copies; its fully equal rows become one.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), words)
    by_id = groups.groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("rows")
    )
    by_id = written(by_id, "copies")
    # ids are hashed by the tasks: broadcast, they would pass through the driver; merged, the texts would be sorted
    copies = by_id.where("copy").select("doc_id").hint("shuffle_hash")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = by_id.where("not copy and rows > 1").select("doc_id").hint("shuffle_hash")
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").union(
        kept.join(again, "doc_id", "left_semi").dropDuplicates()
    ).select(docs.columns)
