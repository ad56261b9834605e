"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.chunk_table import tokenizer_chunks
from orderlens.llm.grouping_genetics import evolve
from orderlens.llm.storage import written
from orderlens.llm.text_batches import binary_array, text_slices, texts_of

GROUP_PIECES = 8192  # pieces that one population packs
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
FULL = 0.995  # sequences filled to this share are final


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every whole text's ids and ``end_id``, cut into pieces of ``capacity`` ids where longer.

    Returns ``doc_id, piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (binary, little-endian unsigned 32-bit). A null text counts as empty: one piece with
    the end id alone. Repeated rows give repeated pieces; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer_chunks(tokenizer_path)
        for part in text_slices(batches, "text"):
            ids, n = table.encode(texts_of(part, "text"))
            ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
            n = n + 1
            pieces = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, n[row] - piece * capacity)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array(length),
                    binary_array(ids, length),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _evolved(groups: DataFrame, elites: DataFrame | None, capacity: int, epoch: int) -> DataFrame:
    """One packing per group and island: ``group, island, bins`` (a bin number per piece)."""
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    none = F.array().cast("array<array<int>>")
    start = groups.withColumn("elites", none) if elites is None else groups.join(elites, "group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = []
            for group, island, lengths, known in zip(*(c.to_pylist() for c in batch.columns)):
                seed = [group, island, epoch]
                found = evolve(np.array(lengths), capacity, known, GENERATIONS, seed)
                bins.append(pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("island"), pa.array(bins, pa.list_(pa.int32()))],
                ["group", "island", "bins"],
            )

    tasks = start.select("group", islands, F.col("items.length").alias("lengths"), "elites")
    return tasks.repartition("group", "island").mapInArrow(run, "group long, island int, bins array<int>")


def _packed_once(pieces: DataFrame, n_groups: int, capacity: int, tag: int) -> DataFrame:
    """Pack each of ``n_groups`` even shares of the pieces on its own islands."""
    columns = pieces.columns
    group = (F.monotonically_increasing_id() % n_groups).alias("group")
    items = F.collect_list(F.struct(*columns)).alias("items")
    groups = written(pieces.select(group, *columns).groupBy("group").agg(items), "packing-groups")
    elites = None
    for epoch in range(EPOCHS):
        # each island's best packing migrates to all islands of its group
        evolved = written(_evolved(groups, elites, capacity, epoch), "packings")
        elites = evolved.groupBy("group").agg(F.collect_list("bins").alias("elites"))
    best = evolved.groupBy("group").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins"))
    placed = groups.join(best, "group").select("group", F.explode(F.arrays_zip("items", "bins")).alias("at"))
    sequence = (F.lit(tag << 56) + F.col("group") * (1 << 24) + F.col("at.bins")).alias("sequence_id")
    return placed.select("at.items.*", sequence)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a place in a sequence of at most ``capacity`` ids, with few sequences.

    ``pieces`` has ``length`` (1 to ``capacity``) and any columns but ``sequence_id`` and
    ``offset``, which the result adds: numbers that differ between sequences, and the gapless
    position in the sequence, from 0.

    Even shares of the pieces evolve on their own, as populations on several islands: children take
    over whole well-filled sequences, best fit places the rest, and the best packings migrate
    between the islands. Sequences that are not full afterwards dissolve, and their pieces are
    packed again together with those of other groups, as long as that fills some.

    Repeated rows are packed as often as they occur; no rows give no rows. Each round reads a
    written table, so a lost executor repeats no tokenizing.
    """
    left = written(pieces, "pieces")
    count = left.count()
    done: list[DataFrame] = []
    while True:
        n_groups = max(1, math.ceil(count / GROUP_PIECES))
        sequence = Window.partitionBy("sequence_id")
        packed = written(
            _packed_once(left, n_groups, capacity, len(done)).withColumn("filled", F.sum("length").over(sequence)),
            "packed",
        )
        full = F.col("filled") >= FULL * capacity
        rest = packed.where(~full)
        before, count = count, rest.count()
        if n_groups == 1 or count > before / 2:
            done.append(packed)
            break
        done.append(packed.where(full))
        left = rest.select(pieces.columns)
    order = sequence.orderBy(*(c for c in pieces.columns if c != "ids")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(order), F.lit(0))
    return reduce(DataFrame.union, done).select(*pieces.columns, "sequence_id", offset.alias("offset"))
