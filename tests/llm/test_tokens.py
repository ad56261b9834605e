import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm.chunk_table import ChunkTable
from orderlens.llm.grouping_genetics import best_fit, evolve
from orderlens.llm.huffman import HuffmanCode, code_lengths
from orderlens.llm.sentencepiece_codec import encode_and_decode
from orderlens.llm.sequence_packing import cut_documents, pack_sequences
from orderlens.llm.token_files import read_token_files, write_token_files
from orderlens.session import fresh_subfolder
from tests.llm.rows import documents, odd_texts


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name, texts):
    coded = Tokenizer.from_file(vocabulary(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*c.ids, 0], "<u4") for c in coded]


def test_sentencepiece_equals_the_library(spark):
    texts = odd_texts()
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in encode_and_decode(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert got[i].token_ids == ids
        assert got[i].decoded == model.decode(ids)
    assert encode_and_decode(documents(spark, []), path).count() == 0


def test_full_chunk_table_keeps_used_chunks_and_gives_right_ids():
    asked = []

    def segment(chunks):
        asked.extend(chunks)
        codes = [[ord(c) for c in chunk] for chunk in chunks]
        return np.array(sum(codes, []), np.int32), np.array([len(c) for c in codes])

    table = ChunkTable(str.split, segment, max_chunks=4)
    for texts in (["often often a", "", "b c"], ["d often"], ["a b c d e f"], ["often often", "g"], [""]):
        ids, lengths = table.encode(texts)
        assert "".join(map(chr, ids)) == "".join(texts).replace(" ", "")
        assert lengths.tolist() == [len(t.replace(" ", "")) for t in texts]
    assert asked.count("often") == 1 and asked.count("c") == 2


def test_token_files_round_trip(spark):
    texts = odd_texts()
    for some in (texts, []):
        folder = fresh_subfolder(spark, "files")
        write_token_files(documents(spark, some), vocabulary("byte_bpe_50k.json"), folder)
        rows = read_token_files(spark, folder).orderBy("doc_id").collect()
        expected = expected_ids("byte_bpe_50k.json", some) if some else []
        assert [bytes(r.ids) for r in rows] == [e.tobytes() for e in expected]
        assert [r.start for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


@pytest.mark.parametrize("n_symbols", [0, 1, 2, 3, 700])
def test_huffman_codes_are_short_and_reversible(n_symbols):
    rng = np.random.default_rng(n_symbols)
    ids = np.minimum(rng.zipf(1.3, 5000 if n_symbols else 0), max(n_symbols, 1)).astype(np.int64)
    counts = np.bincount(ids, minlength=n_symbols + 1)
    lengths = code_lengths(counts, 11)
    assert lengths.max(initial=0) <= 11
    if (counts > 0).sum() > 1:
        assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1
        share = counts[counts > 0] / len(ids)
        assert (counts * lengths).sum() / len(ids) < -(share * np.log2(share)).sum() + 1
    if len(ids):
        code = HuffmanCode(lengths)
        data, marks = code.encode(ids)
        assert (code.decode(data, marks, len(ids)) == ids).all()


def test_length_limit_keeps_all_symbols():
    assert code_lengths(np.array([2**i for i in range(20)]), 6).max() == 6


def test_packing_places_every_piece_once(spark):
    texts = odd_texts()
    pieces = cut_documents(documents(spark, texts), vocabulary("word_bpe_49k.json"), 512)
    packed = pack_sequences(pieces, 512).collect()
    expected = {}
    for i, ids in enumerate(expected_ids("word_bpe_49k.json", texts)):
        for k in range(0, len(ids), 512):
            expected[i, k // 512] = zlib.crc32(ids[k : k + 512].tobytes())
    assert {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in packed} == expected
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(r.length for r in packed) // 512) + 1
    assert pack_sequences(pieces.limit(0), 512).count() == 0


def test_pipeline_sequences_hold_the_token_ids(spark):
    texts = odd_texts()
    # repeated rows, and other texts under the same ids
    parts = [texts, texts[:5], texts[10:15]]
    docs = documents(spark, parts[0]).union(documents(spark, parts[1])).union(documents(spark, parts[2]))
    placed = corpus_pipeline.sequences(spark, docs, "").collect()
    expected = Counter(
        (i, at, ids[at : at + 2048].tobytes())
        for part in parts
        for i, ids in enumerate(expected_ids("word_bpe_49k.json", part))
        for at in range(0, len(ids), 2048)
    )
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in placed) == expected
    filled = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_islands_improve_on_best_fit():
    # best fit decreasing needs a bin more than the best packing of these lengths
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 10, 10] * 3)
    start = best_fit(lengths, np.full(len(lengths), -1), 100)
    found = evolve(lengths, 100, [], 200, [1])
    assert np.bincount(found, lengths).max() <= 100
    assert found.max() <= start.max()
