"""Removal of byte passages that occur more than once in a corpus, by sorted suffixes.

Sorting the suffixes at all places of a corpus brings equal passages next to each other, but would
move each byte hundreds of times. Two things keep it small without losing a match:

* Suffixes are taken at synchronising places only: of each window of the minimum length, the place
  with the smallest hash of the next few bytes. Equal windows pick the same place, so neighbouring
  windows share one suffix, and a repeated window always meets its copy there.
* After its first bytes a suffix is represented by digests: one of the bytes that all its windows
  share (the core) and one of all bytes of its windows. Neighbours with equal digests of all bytes
  repeat as a whole. Neighbours with only the core in common are cut into smaller stretches of
  windows, which are sorted again, down to single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rolling_hash import RollingHash
from orderlens.llm.storage import scratch, written
from orderlens.llm.text_batches import bytes_of, text_slices

MIN_BYTES = 200
SYNC_BYTES = 48  # bytes hashed to choose synchronising places; windows share at least these
BLOCK_WINDOWS = 8  # windows in the first cut of a stretch that repeats in part
SCAN_BYTES = 1 << 20

# One suffix: its first 8 bytes, the digests, and the stretch of windows that it stands for. The
# windows start at ``first`` to ``last`` in document ``row``; ``sync`` is the shared place.
_SUFFIX = "lead long, core long, full long, row long, first int, last int, sync int"
_NAMES = ["lead", "core", "full", "row", "first", "last", "sync"]
_ORDER = ["lead", "core", "full", "row", "first"]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value (the first of equals) in every window of ``width`` values.

    Compares the upper 32 bits. Works on blocks of ``width``: a window is the end of one block and
    the beginning of the next, whose running minima are known.
    """
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _suffixes(rows: DataFrame, min_bytes: int) -> DataFrame:
    """The suffixes at all synchronising places of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SCAN_BYTES):
            data, bounds = bytes_of(part, "text")
            if len(data) < min_bytes:
                continue
            rolling = RollingHash(data)
            sync = sliding_argmin(rolling.of_length(SYNC_BYTES), min_bytes - SYNC_BYTES + 1)
            # windows that do not cross into the next document
            windows = np.maximum(0, np.diff(bounds) - min_bytes + 1)
            doc = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(doc)) + np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows)
            if not len(start):
                continue
            sync = sync[start]
            change = np.flatnonzero((np.diff(sync) != 0) | (np.diff(doc) != 0))
            first, last = np.append(0, change + 1), np.append(change, len(start) - 1)
            doc, sync, first, last = doc[first], sync[first], start[first], start[last]
            text = data.tobytes()
            full = np.fromiter(
                (
                    xxhash.xxh3_64_intdigest(text[a : b + min_bytes], s - a)
                    for a, b, s in zip(first.tolist(), last.tolist(), sync.tolist())
                ),
                np.uint64,
                len(first),
            )
            eight = np.lib.stride_tricks.sliding_window_view(data, 8)[sync]
            base = bounds[doc]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.ascontiguousarray(eight).view(">i8").reshape(-1).astype(np.int64)),
                    pa.array(rolling.of(sync, sync + SYNC_BYTES).view(np.int64)),
                    pa.array(full.view(np.int64)),
                    part.column("row").take(pa.array(doc)),
                    *(pa.array((x - base).astype(np.int32)) for x in (first, last, sync)),
                ],
                _NAMES,
            )

    return rows.select("row", "text").mapInArrow(run, _SUFFIX)


def _neighbours(suffixes: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Sort all suffixes and compare each with the one before and the one after it.

    Adds ``repeats`` (a neighbour has the same bytes) and ``partly`` (a neighbour has the same core
    but other bytes). Sampled splitters cut the order into ranges by the leading bytes first, and
    each range is sorted by itself. The splitters go down to the single suffix, so a passage with
    any number of copies spreads over several ranges. The first and last suffix of each range,
    the only ones whose neighbour is elsewhere, are compared on the driver.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        before = None  # digests of the last suffix of the batch before the held one

        def judged(batch: pa.RecordBatch, after: tuple | None) -> pa.RecordBatch:
            core, full = (batch.column(c).to_numpy() for c in ("core", "full"))
            same = core[1:] == core[:-1]
            equal = same & (full[1:] == full[:-1])
            ends = [_alike(before, (core[0], full[0])), _alike((core[-1], full[-1]), after)]
            same, equal = (np.r_[e0, x, e1] for x, e0, e1 in zip((same, equal), *ends))
            partly = same & ~equal
            edge = np.zeros(len(core), np.int8)
            edge[0] += before is None
            edge[-1] += 2 * (after is None)
            flags = (equal[:-1] | equal[1:], partly[:-1] | partly[1:], edge)
            return pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, flags)], [*_NAMES, "repeats", "partly", "edge"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield judged(held, (batch.column("core")[0].as_py(), batch.column("full")[0].as_py()))
                before = (held.column("core")[-1].as_py(), held.column("full")[-1].as_py())
            held = batch
        if held is not None:
            yield judged(held, None)

    schema = f"{_SUFFIX}, repeats boolean, partly boolean, edge byte"
    ranges = suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    compared = ranges.mapInArrow(compare, schema).where("repeats or partly or edge > 0")
    compared = write(compared, "sorted-suffixes")

    ends = compared.where("edge > 0").orderBy(*_ORDER).collect()
    settled = []
    for i, end in enumerate(ends):
        key = (end.core, end.full)
        beside = [ends[i - 1]] if end.edge & 1 and i else []
        beside += [ends[i + 1]] if end.edge & 2 and i + 1 < len(ends) else []
        alike = [_alike(key, (b.core, b.full)) for b in beside]
        repeats = end.repeats or any(equal for _, equal in alike)
        partly = end.partly or any(same and not equal for same, equal in alike)
        settled.append((*end[: len(_NAMES)], repeats, partly, end.edge))
    edges = suffixes.sparkSession.createDataFrame(settled, compared.schema)
    return compared.where("edge = 0").union(edges)


def _alike(one: tuple | None, other: tuple | None) -> tuple[bool, bool]:
    """Whether two suffixes have the same core, and the same bytes altogether."""
    same = one is not None and other is not None and one[0] == other[0]
    return bool(same), bool(same and one[1] == other[1])


def _excerpts(stretches: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """The bytes of each stretch's windows: ``row, sync``, the place ``at`` and ``bytes``."""
    wanted = stretches.groupBy("row").agg(F.collect_set(F.struct("sync", "first", "last")).alias("all"))
    each = texts.join(wanted, "row").select("row", "text", F.explode("all").alias("s"))
    part = F.substring("text", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + min_bytes)
    return each.select("row", "s.sync", F.col("s.first").alias("at"), part.alias("bytes"))


def _cut(stretches: DataFrame, excerpts: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Cut stretches of windows to ``width`` windows, at the same distances from every sync place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, sync, first, last, at, text in zip(*(c.to_pylist() for c in batch.columns)):
                for block in range((sync - last) // width, (sync - first) // width + 1):
                    high = sync - block * width
                    low = high - width + 1
                    core = text[high - at : low - at + min_bytes]
                    a, b = max(low, first), min(high, last)
                    full = xxhash.xxh3_64_intdigest(text[a - at : b - at + min_bytes], sync - a)
                    lead = int.from_bytes(core[:8], "big", signed=True)
                    out.append((lead, xxhash.xxh64_intdigest(core), full, row, a, b, sync))
            lead, core, full, *rest = zip(*out) if out else [()] * len(_NAMES)
            digests = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in (core, full))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead, pa.int64()), *digests, *(pa.array(x, t) for x, t in zip(rest, kinds))],
                _NAMES,
            )

    keys = stretches.select("row", "sync", "first", "last").distinct()
    return keys.join(excerpts, ["row", "sync"]).mapInArrow(run, _SUFFIX)


def cut_out(text: pa.Array, spans: pa.Array, whole_characters: bool = False) -> pa.Array:
    """Each text's bytes without its spans (from, to), which may overlap, and what went."""
    out = []
    for data, cuts in zip(text.to_pylist(), spans.to_pylist()):
        data = (data or "").encode()
        kept, end, runs = [], 0, 0
        for cut in sorted((c["from"], c["to"]) for c in cuts or ()):
            if cut[0] > end or not runs:
                kept.append(data[end : cut[0]])
                runs += 1
            end = max(end, cut[1])
        kept = b"".join([*kept, data[end:]])
        if whole_characters and runs:
            kept = kept.decode(errors="ignore").encode()
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
    kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    return pa.array(out, pa.struct(kinds))


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text_col: str = "text",
    whole_characters: bool = False,
) -> DataFrame:
    """Cut every passage of ``min_bytes`` or more bytes out of a text that also begins elsewhere.

    Texts count as UTF-8 bytes. A byte goes if a string of ``min_bytes`` bytes covers it that also
    starts at any other place of any text, the same one included; overlaps count. All copies go,
    the first one too, and all are judged on the input. No match crosses from one text to another.

    Returns all columns of ``docs`` (``text`` unchanged) with ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes, which may hold a part of a
    character, unless ``whole_characters`` drops such parts too); columns of these names in ``docs``
    are replaced. A null text counts as empty.
    Repeated rows are copies of each other. Texts are written to the shared folder once.
    """
    if min_bytes <= SYNC_BYTES:
        raise ValueError(f"min_bytes must be over {SYNC_BYTES}")
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    columns = [c for c in docs.columns if c not in added]
    numbered = written(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc")),
        "numbered-documents",
    )
    text = F.col("doc").getField(text_col)
    texts = numbered.where(text.isNotNull()).select("row", text.cast("binary").alias("text"))

    span = F.struct(F.col("first").alias("from"), (F.col("last") + min_bytes).alias("to"))
    with scratch(docs.sparkSession) as write:
        compared = _neighbours(write(_suffixes(texts, min_bytes), "suffixes"), write)
        excerpts = write(_excerpts(compared.where("partly"), texts, min_bytes), "excerpts")
        levels = [compared]
        for width in (BLOCK_WINDOWS, 1):
            smaller = write(_cut(levels[-1].where("partly"), excerpts, width, min_bytes), "suffixes")
            levels.append(_neighbours(smaller, write))
        repeated = (x.where("repeats").select("row", span.alias("span")) for x in levels)
        spans = reduce(DataFrame.union, repeated).groupBy("row").agg(F.collect_set("span").alias("spans"))
        spans = written(spans, "repeated-spans")

    def cut_texts(text: pa.Array, spans: pa.Array) -> pa.Array:
        return cut_out(text, spans, whole_characters)

    cut = F.arrow_udf(cut_texts, "n_bytes long, n_removed long, n_spans long, kept binary")
    done = numbered.join(spans, "row", "left").select("doc.*", cut(text, "spans").alias("cut"))
    return done.select(*columns, "cut.*")
