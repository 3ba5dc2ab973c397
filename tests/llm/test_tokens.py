"""Token ids, token files, packing and byte-level BPE against the public tokenizer libraries."""

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from keelson.llm import byte_bpe, packing, queries, token_files

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected_ids(odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in odd_texts.items()}


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_back_every_document(odd_docs, expected_ids):
    files = token_files.write_token_files(odd_docs, WORDS)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(files).collect()}
    start = 0
    for i in sorted(expected_ids):
        assert found[i] == (start, len(expected_ids[i]), checksum(expected_ids[i]))
        start += len(expected_ids[i])
    one = token_files.TokenFile(files.orderBy("first_id").first().path)
    assert np.concatenate(list(one.spans(1))).tolist() == expected_ids[one.doc_ids[1]]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_bits(packed, bits, 1001) == ids).all()


def test_packing_cuts_only_long_documents_and_leaves_no_gaps(odd_docs, expected_ids):
    rows = packing.pack_documents(odd_docs, WORDS, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: r.piece):
        part = expected_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == checksum(part) and row.start == 512 * row.piece
        by_doc[row.doc_id] += part
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert by_doc == expected_ids
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert len(by_sequence) <= -(-sum(map(len, expected_ids.values())) // 512) + 1


def test_a_full_set_of_bins_closes_the_fullest():
    bins = packing.OpenBins(capacity=10, limit=2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_byte_tokens_match_the_public_library(odd_docs, odd_texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(odd_docs, path, queries.SPLIT_PATTERN).collect():
        text = odd_texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_too_long_for_the_query_have_the_same_ids(odd_texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [t for t in odd_texts.values() if t and len(t) < 200] + ["na" * 50 + " " * 33, "é" * 77]
    expected = byte_bpe.ByteCoder(path, queries.SPLIT_PATTERN).encode(texts)
    monkeypatch.setattr(byte_bpe, "PIECE_BYTES", 3)
    monkeypatch.setattr(byte_bpe, "IDS_PER_QUERY", 10)
    coder = byte_bpe.ByteCoder(path, queries.SPLIT_PATTERN)
    assert coder.encode(texts) == expected
    for text, ids in zip(texts, expected):
        assert coder.decode(np.frombuffer(ids, "<i4"), np.array([0, len(ids) // 4])) == [text.encode()]


def test_empty_tables(no_docs):
    assert token_files.read_token_files(token_files.write_token_files(no_docs, WORDS)).collect() == []
    assert packing.pack_documents(no_docs, WORDS).collect() == []
