import os
import random
import re
from collections import Counter
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import token_alignment
from orderlens.llm.storage import LONG_ROWS, scratch
from orderlens.llm.token_alignment import Fragment, Tokens, align_tokenizers, closed_groups, fragment_of, joined
from tests.llm.rows import documents, odd_texts, prose

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def byte_of():
    """Byte of each character in a byte-level vocabulary: printable ones stand for themselves."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def ranges(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def expected_rows(texts):
    """Each text's tokens compared with each other, as the definition says."""
    a_model, b_model, byte = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_of()
    a_model.encode_special_tokens = True
    rows, links = [], []
    for text in texts:
        whole = f" {text}".encode()
        ids = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in ids]
        b = []
        for i in b_model.encode(text) if text else []:
            piece = b_model.id_to_piece(i)
            code = re.fullmatch("<0x(..)>", piece)
            b.append((i, bytes.fromhex(code[1]) if code else piece.replace("▁", " ").encode()))
        if any(b"".join(x for _, x in side) != whole for side in (a, b)):
            a, b = [], []
        a, b = list(ranges(a)), list(ranges(b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
            for low, high in zip([0, *ends], ends)
        ]
        links.append([(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1])
        rows.append([len(a), len(b), len(groups), len(links[-1]), sha256(";".join(groups).encode()).hexdigest() if a else ""])
    count = Counter(pair for held in links for pair in set(held))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*row, sum(count[x] == best[x[0]] for x in held), sum(count[x] for x in held)) for row, held in zip(rows, links)]


@pytest.mark.parametrize("part_chars", [50, token_alignment.PART_CHARS])
def test_alignment_equals_its_definition(spark, monkeypatch, part_chars):
    monkeypatch.setattr(token_alignment, "PART_CHARS", part_chars)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)
    rng = random.Random(12)
    texts = [t for t in odd_texts() if len(t or "") < 5000]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(40)] + ["x" * 300 + " y", "a\n" * 200, "  ".join("abcdefgh" * 12)]
    texts += texts[-4:]
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(documents(spark, texts), BYTE_LEVEL, PIECES).collect()}
    assert [found[i] for i in range(len(texts))] == expected_rows(texts)
    assert align_tokenizers(documents(spark, []), BYTE_LEVEL, PIECES).count() == 0


def test_long_rows_are_written_a_few_at_a_time(spark):
    with scratch(spark, LONG_ROWS) as write:
        rows = spark.range(40, numPartitions=1).select(F.expr("transform(sequence(1, 400000), x -> xxhash64(id, x))").alias("ids"))
        (file,) = write(rows, "long-rows").inputFiles()
        parts = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert parts.num_rows == 40
        assert max(parts.row_group(i).total_byte_size for i in range(parts.num_row_groups)) < 48 << 20


def test_groups_are_closed_without_searching_or_sorting(monkeypatch):
    for name in ("searchsorted", "unique", "intersect1d", "union1d", "isin"):
        monkeypatch.delattr(np, name)
    # A ends at bytes 12, 15, 17 and B at 13, 15, 17, counted from the start of a longer text
    groups = closed_groups(Tokens(*map(np.array, ([7, 80, 9], [12, 15, 17], [1, 20, 3], [13, 15, 17]))))
    assert groups.end.tolist() == [15, 17]
    assert groups.link_end.tolist() == [12, 13, 15, 17]
    assert [divmod(x, 1 << 32) for x in groups.link.tolist()] == [(7, 1), (80, 1), (80, 20), (9, 3)]
    assert groups.text.tobytes() == b"7,80|1,20;9|3;"
    assert groups.text_end.tolist() == [10, 14]


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(4)
    for _ in range(150):
        n = int(rng.integers(2, 40))
        ends = [np.unique(np.append(rng.integers(1, n + 1, rng.integers(0, n)), n)) for _ in range(2)]
        ids = [rng.integers(0, 9, len(e)) for e in ends]
        # each tokenizer's stream is cut at places of its own
        cuts = [[0, *np.sort(rng.integers(0, len(e) + 1, 4)), len(e)] for e in ends]
        parts = [
            Tokens(ids[0][a:b], ends[0][a:b], ids[1][c:d], ends[1][c:d])
            for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])
        ]
        fragments = [Fragment(), *(fragment_of(p, i == 0) for i, p in enumerate(parts)), Fragment()]
        groups = closed_groups(Tokens(ids[0], ends[0], ids[1], ends[1]))
        while len(fragments) > 1:
            i = int(rng.integers(len(fragments) - 1))
            fragments[i : i + 2] = [reduce(joined, fragments[i : i + 2])]
        (whole,) = fragments
        assert (whole.text, whole.n_groups, whole.link.tolist()) == (groups.text.tobytes(), len(groups.end), groups.link.tolist())
        assert not len(whole.head.a) and not len(whole.tail.a)
