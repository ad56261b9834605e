"""Which tokens of two tokenizers cover the same text, and how often each pair does so corpus-wide.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group ends; two
tokens are linked if their byte ranges overlap.

A text may be aligned in parts. A ``Fragment`` is what a stretch of text yields alone: the tokens
before its first common end and those after its last one stay open, the groups between are closed.
``joined`` puts neighbouring fragments together and is associative, so the parts of a very long
text can be aligned by different tasks and joined as a tree.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.chunk_table import BYTE_SYMBOLS, ChunkTable, tokenizer_chunks
from orderlens.llm.sentencepiece_codec import MARK, load_codec
from orderlens.llm.storage import LONG_ROWS, scratch, written
from orderlens.llm.text_batches import text_slices, texts_of

PART_CHARS = 1 << 16  # longer texts are aligned in parts of about this length
FAN_IN = 8  # fragments that are joined at once
BLOCK_LINKS = 1 << 21

# ---------------------------------------------------------------- bytes of tokens


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: Sequence[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self._start = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        n = self.length[ids]
        return self._data[np.arange(n.sum()) + np.repeat(self._start[ids] - np.cumsum(n) + n, n)]


@lru_cache(maxsize=2)
def _byte_level_tokens(path: str) -> TokenBytes:
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    byte = {symbol: b for b, symbol in BYTE_SYMBOLS.items()}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return TokenBytes(tokens)


@lru_cache(maxsize=2)
def _piece_tokens(path: str) -> TokenBytes:
    model = load_codec(path)[0]
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    one_byte = re.compile("<0x([0-9A-F]{2})>")
    return TokenBytes([bytes.fromhex(m[1]) if (m := one_byte.fullmatch(p)) else p.replace(MARK, " ").encode() for p in pieces])


# ---------------------------------------------------------------- aligning token streams


@dataclass(frozen=True)
class Tokens:
    """Tokens of both tokenizers over a stretch of text, with the byte place where each ends."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(x) for x in zip(self.columns(), other.columns())))

    def columns(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_end, self.b, self.b_end

    def split(self, place: int) -> tuple[Tokens, Tokens]:
        """Tokens that end up to ``place``, and those after it."""
        i, j = np.searchsorted(self.a_end, place, "right"), np.searchsorted(self.b_end, place, "right")
        return Tokens(self.a[:i], self.a_end[:i], self.b[:j], self.b_end[:j]), Tokens(
            self.a[i:], self.a_end[i:], self.b[j:], self.b_end[j:]
        )


NO_TOKENS = Tokens(*(np.empty(0, np.int64) for _ in range(4)))


@dataclass(frozen=True)
class Groups:
    """Closed groups: where they end, their links, and their ids as text, ``a1,a2|b1;`` for each."""

    end: np.ndarray
    link_end: np.ndarray
    link: np.ndarray  # id of A * 2^32 + id of B
    text: np.ndarray
    text_end: np.ndarray  # per group


@lru_cache(maxsize=8)
def _digits(bits: int, mark: bytes) -> np.ndarray:
    """Eight bytes for every number of up to ``bits`` bits: its digits and ``mark``."""
    return np.char.add(np.arange(1 << bits).astype("S7"), mark).astype("S8").view(np.uint64)


def _decimals(ids: np.ndarray, last: np.ndarray, mark: bytes) -> np.ndarray:
    """Eight bytes per id: its digits, then a comma or, where it is ``last`` of its kind, ``mark``."""
    bits = int(ids.max(initial=0)).bit_length()
    return np.where(last, _digits(bits, mark)[ids], _digits(bits, b",")[ids])


def closed_groups(tokens: Tokens) -> Groups:
    """The groups of tokens that begin and end at the same places for both tokenizers."""
    a, a_end, b, b_end = tokens.columns()
    if not len(a):
        return Groups(a_end, a_end, a, np.empty(0, np.uint8), a_end)
    # Marking the places takes one pass over them, where merging sorted ends would sort or search.
    first = min(a_end[0], b_end[0])
    ends = np.zeros(max(a_end[-1], b_end[-1]) - first + 1, np.uint8)
    ends[a_end - first] = 1
    ends[b_end - first] |= 2
    link_end = np.flatnonzero(ends)
    kind = ends[link_end]
    of_a, of_b, closes = (kind & 1).astype(bool), kind >= 2, kind == 3
    link_end += first
    a_until, b_until, groups_until = np.cumsum(of_a), np.cumsum(of_b), np.cumsum(closes)
    link = a[a_until - of_a] << 32 | b[b_until - of_b]
    # ids in the order of their text: in each group first those of A, then those of B
    n_a, n_b, group = a_until[closes], b_until[closes], groups_until - closes
    order = np.empty(len(a) + len(b), np.uint64)
    order[np.arange(len(a)) + np.concatenate([[0], n_b])[group[of_a]]] = _decimals(a, closes[of_a], b"|")
    order[np.arange(len(b)) + n_a[group[of_b]]] = _decimals(b, closes[of_b], b";")
    text = order.view(np.uint8)
    used = text != 0
    size = np.cumsum(np.concatenate([[0], used.reshape(-1, 8).sum(axis=1)]))
    return Groups(link_end[closes], link_end, link, text[used], size[n_a + n_b])


@dataclass(frozen=True)
class Fragment:
    """What a stretch of text yields alone. Without a common end, all tokens are in ``head``."""

    head: Tokens = NO_TOKENS
    closed: bool = False
    n_groups: int = 0
    text: bytes = b""
    link: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    tail: Tokens = NO_TOKENS


def fragment_of(tokens: Tokens, from_boundary: bool) -> Fragment:
    """The fragment of some tokens, which may be known to begin where a group does."""
    common = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    if not len(common):
        return Fragment(closed=True, tail=tokens) if from_boundary else Fragment(head=tokens)
    head, rest = (NO_TOKENS, tokens) if from_boundary else tokens.split(common[0])
    inner, tail = rest.split(common[-1])
    groups = closed_groups(inner)
    return Fragment(head, True, len(groups.end), groups.text.tobytes(), groups.link, tail)


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches of text."""
    between = fragment_of((left.tail if left.closed else left.head) + right.head, left.closed)
    if not between.closed:
        return Fragment(between.head, right.closed, right.n_groups, right.text, right.link, right.tail)
    return Fragment(
        left.head if left.closed else between.head,
        True,
        left.n_groups + between.n_groups + right.n_groups,
        left.text + between.text + right.text,
        np.concatenate([left.link, between.link, right.link]),
        right.tail if right.closed else between.tail,
    )


# ---------------------------------------------------------------- documents


class Aligned(NamedTuple):
    """Figures of some documents, and all their links one document after the other."""

    doc_id: list[int | None]
    n_a: Sequence[int]
    n_b: Sequence[int]
    n_groups: Sequence[int]
    n_links: Sequence[int]
    digest: list[str]
    link: np.ndarray


def _encoded(table: ChunkTable, token_bytes: TokenBytes, texts: list[str], lead: str = "") -> tuple[np.ndarray, ...]:
    """Ids, their number per text, the length of each in bytes, and which texts they give back.

    ``lead`` is what the tokenizer puts before each text.
    """
    ids, n = table.encode(texts)
    length = token_bytes.length[ids]
    at = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *n])].tolist()
    data = token_bytes.joined(ids).tobytes()
    right = [data[i:j] == f"{lead}{t}".encode() for i, j, t in zip(at, at[1:], texts)]
    return ids.astype(np.int64), n, length, np.array(right, bool)


def _encoders(byte_level_path: str, piece_path: str) -> tuple[Callable, Callable]:
    """How texts with their leading space are encoded by both tokenizers; the second adds it itself."""
    chunks, codec = tokenizer_chunks(byte_level_path, special_tokens=False), load_codec(piece_path)[1]
    return (
        lambda texts: _encoded(chunks, _byte_level_tokens(byte_level_path), texts),
        lambda texts: _encoded(codec, _piece_tokens(piece_path), [t[1:] for t in texts], " "),
    )


def _align_whole(doc_id: list[int | None], texts: list[str], paths: tuple[str, str]) -> Aligned:
    """Align texts in one go: each begins and ends with a group."""
    whole = [f" {t}" for t in texts]
    (a, n_a, a_len, right_a), (b, n_b, b_len, right_b) = (encode(whole) for encode in _encoders(*paths))
    right = right_a & right_b & np.array([bool(t) for t in texts], bool)
    a_in, b_in = np.repeat(right, n_a), np.repeat(right, n_b)
    groups = closed_groups(Tokens(a[a_in], np.cumsum(a_len[a_in]), b[b_in], np.cumsum(b_len[b_in])))
    end = np.cumsum([len(t.encode()) if r else 0 for t, r in zip(whole, right)])
    group_at, link_at = (np.concatenate([[0], np.searchsorted(x, end, "right")]) for x in (groups.end, groups.link_end))
    text, text_at = groups.text.tobytes(), np.concatenate([[0], groups.text_end])[group_at].tolist()
    digest = [_digest(text[i:j]) for i, j in zip(text_at, text_at[1:])]
    return Aligned(doc_id, n_a * right, n_b * right, np.diff(group_at), np.diff(link_at), digest, groups.link)


def _digest(groups: bytes) -> str:
    return sha256(groups[:-1]).hexdigest() if groups else ""


def _blocks(parts: Iterator[Aligned]) -> Iterator[pa.RecordBatch]:
    """Rows of some documents each, with the distinct id ``pairs`` of their links.

    ``docs`` counts the documents of the block that hold a pair. ``held`` and ``times`` say for one
    document after the other which pairs it holds (``n_held`` of them), and how often.
    """

    def block() -> pa.RecordBatch:
        n_links = np.concatenate([p.n_links for p in parts_held]).astype(np.int64)
        pairs, pair = np.unique(np.concatenate([p.link for p in parts_held]), return_inverse=True)
        width = max(len(pairs), 1)
        held, times = np.unique(np.repeat(np.arange(len(n_links)), n_links) * width + pair, return_counts=True)
        doc, held = np.divmod(held, width)
        lists = [[x for p in parts_held for x in p[i]] for i in range(6)]
        arrays = [pairs, np.bincount(held, minlength=len(pairs)), np.bincount(doc, minlength=len(n_links)), held, times]
        kinds = [*[pa.int64()] * 5, pa.string(), pa.int64(), *[pa.int32()] * 4]
        columns = [pa.array([pa.array(x, t)], pa.list_(t)) for x, t in zip([*lists, *arrays], kinds)]
        return pa.RecordBatch.from_arrays(columns, list(_BLOCK))

    parts_held: list[Aligned] = []
    for part in parts:
        parts_held.append(part)
        if sum(len(p.link) for p in parts_held) >= BLOCK_LINKS:
            yield block()
            parts_held = []
    if parts_held:
        yield block()


_FIGURES = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
_BLOCK = {**_FIGURES, "pairs": "long", "docs": "int", "n_held": "int", "held": "int", "times": "int"}
_BLOCK_SCHEMA = ", ".join(f"{name} array<{kind}>" for name, kind in _BLOCK.items())


def _cut_text(text: str) -> Iterator[tuple[str, int, str, int]]:
    """Parts of a long text for both tokenizers, each with the byte place where it begins.

    Each tokenizer's parts begin where that tokenizer surely begins a token, so the two may differ.
    A part is empty where the one before it found no such place any earlier.
    """
    whole = f" {text}"
    cuts = []
    for place in (re.compile(r"(?<=[0-9A-Za-z])[ \n]"), re.compile(r"(?<=[^ ]) (?=[^ ])")):
        found = (place.search(whole, at) for at in range(PART_CHARS, len(whole), PART_CHARS))
        cuts.append([0, *(m.start() if m else len(whole) for m in found), len(whole)])
    a_from = b_from = 0
    for a, a_next, b, b_next in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
        part_a, part_b = whole[a:a_next], whole[b:b_next]
        yield part_a, a_from, part_b, b_from
        a_from, b_from = a_from + len(part_a.encode()), b_from + len(part_b.encode())


def _long_texts(docs: DataFrame, paths: tuple[str, str], write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Blocks of texts that are cut, aligned in parts by all tasks, and joined again as trees."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                parts = [(doc_id, row, at, *part) for at, part in enumerate(_cut_text(text))]
                yield pa.RecordBatch.from_pylist([dict(zip(part_schema.names, p)) for p in parts], part_schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, at, text_a, a_from, text_b, b_from in zip(*(c.to_pylist() for c in batch.columns)):
                encode_a, encode_b = _encoders(*paths)
                a, _, a_len, right_a = encode_a([text_a] if text_a else [])
                b, _, b_len, right_b = encode_b([text_b] if text_b else [])
                tokens = Tokens(a, a_from + np.cumsum(a_len), b, b_from + np.cumsum(b_len))
                found = fragment_of(tokens, from_boundary=at == 0), len(a), len(b), bool(right_a.all() and right_b.all())
                yield fragment_row(doc_id, row, at, found)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        fragments, n_a, n_b, right = zip(*map(pickle.loads, table.column("found").to_pylist()))
        doc_id, row, at = (table.column(c)[0].as_py() for c in ("doc_id", "row", "at"))
        found = reduce(joined, fragments), sum(n_a), sum(n_b), all(right)
        return pa.Table.from_batches([fragment_row(doc_id, row, at // FAN_IN, found)])

    def fragment_row(doc_id: int | None, row: int, at: int, found: tuple) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        columns = [pa.array([v], t) for v, t in zip((doc_id, row, at, pickle.dumps(found)), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "at", "found"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[Aligned]:
            for batch in batches:
                for doc_id, found in zip(batch.column("doc_id").to_pylist(), batch.column("found").to_pylist()):
                    fragment, n_a, n_b, right = pickle.loads(found)
                    if not right:
                        fragment, n_a, n_b = Fragment(), 0, 0
                    n = fragment.n_groups, len(fragment.link)
                    yield Aligned([doc_id], [n_a], [n_b], [n[0]], [n[1]], [_digest(fragment.text)], fragment.link)

        yield from _blocks(documents())

    names = {"doc_id": pa.int64(), "row": pa.int64(), "at": pa.int64(), "a": pa.string(), "a_from": pa.int64()}
    part_schema = pa.schema({**names, "b": pa.string(), "b_from": pa.int64()})
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    parts = write(numbered.mapInArrow(cut, "doc_id long, row long, at long, a string, a_from long, b string, b_from long"), "text-parts")
    schema = "doc_id long, row long, at long, found binary"
    fragments = write(parts.repartition("row", "at").mapInArrow(align, schema), "fragments")
    last = fragments.agg(F.max("at")).first()[0] or 0
    while last:
        group = F.floor(F.col("at") / FAN_IN).alias("group")
        fragments = write(fragments.groupBy("row", group).applyInArrow(join, schema), "fragments")
        last //= FAN_IN
    return fragments.mapInArrow(collect, _BLOCK_SCHEMA)


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and of a SentencePiece model (B) on every text.

    Both encode the text with a space before it. Returns one row per input row: ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links, ``groups_sha256`` (of the groups'
    ids, ``a1,a2|b1;a3|b2,b3``), ``n_best`` and ``count_sum``. The count of an id pair is the number of
    documents that hold it linked, over all of ``docs``; ``count_sum`` adds it up over the document's
    links, and ``n_best`` counts the links with the highest count that their A id has anywhere.

    Null and empty texts, and texts that either tokenizer does not give back byte for byte, have no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own; null ids are
    kept; other columns are not read, whatever their names. A very long text is aligned in parts by
    several tasks; its links then lie in one row.

    Documents are kept in blocks. A block shuffles each distinct pair once, however often its
    documents hold it, and gets the pair's corpus-wide count back.
    """
    paths = byte_level_path, piece_path

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "text")
        yield from _blocks(_align_whole(p.column("doc_id").to_pylist(), texts_of(p, "text"), paths) for p in slices)

    def count(block: pa.Table, rated: pa.Table) -> pa.Table:
        found = {c: block.column(c)[0].values for c in (*_FIGURES, "n_held", "held", "times")}
        held, times, n_held = (found[c].to_numpy() for c in ("held", "times", "n_held"))
        order = np.argsort(rated.column("at").to_numpy())
        bound = np.cumsum(np.concatenate([[0], n_held]))
        known = (rated.column(c).to_numpy()[order] for c in ("best", "n"))
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[held])])[bound]) for x in known]
        return pa.table([*(found[c] for c in _FIGURES), *(pa.array(x, pa.int64()) for x in sums)], [*_FIGURES, "n_best", "count_sum"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    is_long = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    with scratch(docs.sparkSession, LONG_ROWS) as write:
        long = _long_texts(rows.where(is_long), paths, write)
        blocks = rows.where(~is_long).mapInArrow(align, _BLOCK_SCHEMA).union(long)
        blocks = write(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")

        pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p"))
        pairs = pairs.select("block", "at", "p.pairs", "p.docs")
        counts = write(pairs.groupBy("pairs").agg(F.sum("docs").alias("n")), "pair-counts")
        first = F.shiftright("pairs", 32).alias("a")
        highest = counts.groupBy(first).agg(F.max("n").alias("highest"))  # one row per id of A at most
        rated = counts.join(F.broadcast(highest), first == highest["a"])
        rated = rated.select("pairs", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
        # each task holds one block and its pairs at a time
        back = pairs.select("block", "at", "pairs").join(rated, "pairs")
        back = back.select(F.col("block").alias("held_by"), "at", "n", "best")
        figures = ", ".join(f"{c} {kind}" for c, kind in _FIGURES.items())
        answered = blocks.drop("pairs", "docs").groupBy("block").cogroup(back.groupBy("held_by")).applyInArrow(
            count, f"{figures}, n_best long, count_sum long"
        )
        return written(answered, "alignments")
