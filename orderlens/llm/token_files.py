"""Compressed token-id files: documents' ids in id order, Huffman coded in independent blocks.

A file set is a folder of Parquet files, so any store that Spark reads can hold it:

* ``code`` has one row, ``lengths``: the code length of every id, one byte each. Codes are
  canonical, so the lengths define them.
* ``blocks/part=N`` has rows of ``start`` (ids before the block), ``n_ids``, ``doc_ids``,
  ``doc_lengths``, ``checkpoints`` (bit offset of every 256th id, unsigned 32-bit) and ``data``
  (the packed codes). Documents ascend by id with part, ``start`` and place in ``doc_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.chunk_table import tokenizer_chunks
from orderlens.llm.huffman import HuffmanCode, code_lengths
from orderlens.llm.storage import scratch
from orderlens.llm.text_batches import binary_array, text_slices, texts_of

BLOCK_IDS = 1 << 18
MAX_CODE_BITS = 20

_BLOCK = "start long, n_ids long, doc_ids array<long>, doc_lengths array<long>"
_BLOCK_COLUMNS = ["start", "n_ids", "doc_ids", "doc_lengths"]


def _token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of documents in id order, in rows of about ``BLOCK_IDS`` ids; ``start`` counts by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer_chunks(tokenizer_path)
        doc_ids: list[int | None] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        start = size = 0

        def block() -> pa.RecordBatch:
            data = np.concatenate(ids).astype("<u4")
            values = [[start], [len(data)], [doc_ids], [np.concatenate(lengths)], [data.tobytes()]]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(v, t) for v, t in zip(values, kinds)]
            return pa.RecordBatch.from_arrays(columns, [*_BLOCK_COLUMNS, "ids"])

        for part in text_slices(batches, "text"):
            found, n = table.encode(texts_of(part, "text"))
            doc_ids += part.column("doc_id").to_pylist()
            ids.append(np.insert(found, np.cumsum(n), end_id))
            lengths.append(n + 1)
            size += len(ids[-1])
            if size >= BLOCK_IDS:
                yield block()
                start, size, doc_ids, lengths, ids = start + size, 0, [], [], []
        if size:
            yield block()

    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = in_order.mapInArrow(run, f"{_BLOCK}, ids binary")
    return blocks.withColumn("part", F.spark_partition_id())


def _id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; one number per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column("ids").to_pylist():
                n = np.bincount(np.frombuffer(data, "<u4"), minlength=len(total))
                n[: len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n"))
    pairs = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 2)
    counts = np.zeros(int(pairs[:, 0].max(initial=0)) + 1, np.int64)
    counts[pairs[:, 0]] = pairs[:, 1]
    return counts


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, end it with ``end_id``, and write all ids to a new file set.

    Texts are range-partitioned by document id and encoded once into plain blocks in the shared
    folder. The counts of all their ids give one Huffman code, with which a second pass codes each
    block on its own, without a shuffle. The driver sees one count per id of the vocabulary and
    one total per part.

    A null text counts as empty and still gets its end id. Rows with the same or a null id each
    keep their place (nulls first). No rows give a file set without blocks. Other columns are not
    read, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    with scratch(spark) as write:
        _write_coded(write(_token_blocks(rows, tokenizer_path, end_id), "token-blocks"), folder)


def _write_coded(blocks: DataFrame, folder: str) -> None:
    """Code plain token blocks with the code that their own counts give."""
    spark = blocks.sparkSession
    lengths = code_lengths(_id_counts(blocks), MAX_CODE_BITS)
    code = spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary")
    code.coalesce(1).write.parquet(f"{folder}/code")

    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    part_start = dict(zip([r.part for r in totals], np.cumsum([0, *(r.n for r in totals)]).tolist()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                start = part_start[row.column("part")[0].as_py()] + row.column("start")[0].as_py()
                data, marks = huffman.encode(np.frombuffer(row.column("ids")[0].as_py(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        row.column("part"),
                        pa.array([start]),
                        *(row.column(c) for c in _BLOCK_COLUMNS[1:]),
                        pa.array([marks.astype("<u4").tobytes()]),
                        pa.array([data]),
                    ],
                    ["part", *_BLOCK_COLUMNS, "checkpoints", "data"],
                )

    packed = blocks.mapInArrow(pack, f"part int, {_BLOCK}, checkpoints binary, data binary")
    packed.write.partitionBy("part").option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a file set: one row per document, in the files' own order within each task.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids`` (binary: little-endian unsigned 32-bit values).
    """
    (code,) = spark.read.schema("lengths binary").parquet(f"{folder}/code").collect()
    lengths = np.frombuffer(bytes(code.lengths), np.uint8)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, marks, data = (
                    batch.column(c)[row].as_py() for c in ("start", "n_ids", "checkpoints", "data")
                )
                ids = huffman.decode(data, np.frombuffer(marks, "<u4"), n_ids)
                n = batch.column("doc_lengths")[row].values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[row].values,
                        pa.array(start + np.cumsum(n) - n),
                        pa.array(n),
                        binary_array(ids.astype("<u4"), n),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(f"{_BLOCK}, checkpoints binary, data binary").parquet(f"{folder}/blocks")
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
