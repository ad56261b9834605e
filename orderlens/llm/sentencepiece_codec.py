"""SentencePiece encoding and decoding of whole documents through a table of distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.chunk_table import ChunkTable
from orderlens.llm.text_batches import list_array, text_slices, texts_of

MARK = "▁"  # SentencePiece's white space marker


@lru_cache(maxsize=2)
def load_codec(model_path: str):
    """The model's processor and its chunk table, kept by a Python worker from task to task."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or model.normalize("a") != f"{MARK}a":
        raise ValueError(f"{model_path} has pieces that cross white space, or marks no first word")

    lone_mark = model.encode("a ")[len(model.encode("a")) :]

    def segment(chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # the library puts the first marker back, but only before some text
        ids = model.encode([c[1:] for c in chunks], num_threads=1)
        ids = [x if len(c) > 1 else lone_mark for c, x in zip(chunks, ids)]
        length = np.array([len(x) for x in ids], np.int64)
        return np.array([i for x in ids for i in x], np.int32), length

    marked_word = re.compile(f"{MARK}+[^{MARK}]*")
    return model, ChunkTable(lambda text: marked_word.findall(model.normalize(text)), segment)


def encode_texts(model_path: str, texts: Sequence[str]) -> list[list[int]]:
    """Ids of each text, as the library's ``encode`` gives them."""
    ids, length = load_codec(model_path)[1].encode(texts)
    return [x.tolist() for x in np.split(ids, np.cumsum(length)[:-1])] if len(texts) else []


def encode_and_decode(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, without begin or end ids, and decode the ids again.

    Pieces of the model never cross a white space marker, so a text is a row of marked words that
    are segmented on their own; each task segments a distinct word once and joins the ids back by
    position. No row is shuffled.

    Returns one row per input row: ``doc_id``, ``token_ids`` (array of int), ``decoded``. A null
    text counts as empty: no ids, empty ``decoded``. Repeated rows and null ids are kept as they
    are; other columns are left out, whatever their names. ``model_path`` must exist on every node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = load_codec(model_path)
        for part in text_slices(batches, "text"):
            ids, length = table.encode(texts_of(part, "text"))
            decoded = [model.decode(x.tolist()) for x in np.split(ids, np.cumsum(length)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), list_array(ids, length), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")
