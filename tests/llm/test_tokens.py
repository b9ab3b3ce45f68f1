"""Token encoding, packing, token files and cached counts against the tokenizers' own output."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.texts import ODD_TEXTS, documents, prose
from txnguard.llm import packing, token_counts, token_files
from txnguard.llm.range_coder import decode_blocks, encode_blocks
from txnguard.llm.tokens import ByteBpe, vocabulary

BPE = vocabulary("byte_bpe_50k.json")
TEXTS = ODD_TEXTS + [prose(n, n) for n in (5, 300, 2000)]


def plain_ids(texts, end=()):
    tokenizer = Tokenizer.from_file(BPE)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + list(end), np.uint32) for t in texts]


def test_word_wise_encoding_equals_whole_texts():
    rng = random.Random(1)
    parts = list("ab'<>|. \n\t1é —　!") + ["<|endoftext|>", "  ", "'ll", "\x1c", "\x85"]
    texts = TEXTS + ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    ids, offsets = ByteBpe(BPE).encode(pa.array(texts))
    for got, expected in zip(np.split(ids, offsets[1:-1]), plain_ids(texts)):
        assert got.tolist() == expected.tolist()


@pytest.mark.parametrize("ids", [
    np.zeros(0), np.array([50256]), np.zeros(9000), np.arange(50257), np.tile([5, 5, 7, 50256, 1], 3000),
    np.random.default_rng(0).zipf(1.3, 20000) % 50257], ids=["none", "one", "equal", "all", "cycle", "skewed"])
def test_range_coder_round_trip(ids):
    ids = ids.astype(np.uint32)
    payloads, counts = encode_blocks(ids, 50257)
    assert (decode_blocks(payloads, counts, 50257) == ids).all()
    assert sum(map(len, payloads)) <= 2.2 * len(ids) + 8 * len(payloads)


def test_a_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.uint32)
    frame = bytearray(token_files.write_frame(np.array([7]), ids, np.array([0, 5000]), 50257))
    frame[-2000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_frames([bytes(frame)]))


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    docs = documents(spark, TEXTS).repartition(4)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, BPE, path)
    rows = sorted(token_files.read_tokens(spark, path).collect())
    expected, start = plain_ids(TEXTS, [0]), 0
    assert len(rows) == len(TEXTS)
    for row, ids in zip(rows, expected):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_packing_covers_every_token_once(spark):
    docs = documents(spark, TEXTS).repartition(3)
    sequences = packing.pack(docs, BPE, window=64).cache()
    expected = plain_ids(TEXTS, [0])
    seen = [np.zeros(len(ids), int) for ids in expected]
    rows = sequences.orderBy("sequence_id").collect()
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    assert all(r.n_tokens == 64 for r in rows[:-1])
    for row in rows:
        ids, at = np.frombuffer(row.ids, np.uint32), 0
        assert len(ids) == 64 and not ids[row.n_tokens:].any()
        for p in row.pieces:
            assert p.offset == at and p.doc_tokens == len(expected[p.doc_id])
            assert (ids[at:at + p.length] == expected[p.doc_id][p.start:p.start + p.length]).all()
            seen[p.doc_id][p.start:p.start + p.length] += 1
            at += p.length
        assert at == row.n_tokens
    assert all((s == 1).all() for s in seen)
    for piece in packing.piece_table(sequences).collect():
        ids = expected[piece.doc_id][piece.start:piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(ids.tobytes())


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, ["x"]).where("false")
    assert packing.pack(docs, BPE).count() == 0
    token_files.write_tokens(docs, BPE, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
    assert token_counts.count_tokens(docs, BPE, str(tmp_path / "cache")).count() == 0


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_come_from_the_cache_the_second_time(spark, tmp_path, name):
    cache = str(tmp_path / "cache")
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary(name))
        expected = [len(model.encode(t or "")) for t in TEXTS]
    else:
        expected = [len(ids) for ids in plain_ids(TEXTS)]
    first = sorted(token_counts.count_tokens(documents(spark, TEXTS[:-1]), vocabulary(name), cache).collect())
    assert [r.n_tokens for r in first] == expected[:-1] and not any(r.cached for r in first)
    again = sorted(token_counts.count_tokens(documents(spark, TEXTS), vocabulary(name), cache).collect())
    assert [r.n_tokens for r in again] == expected
    assert [r.cached for r in again] == [True] * (len(TEXTS) - 1) + [False]
    assert [r.n_bytes for r in again] == [len((t or "").encode()) for t in TEXTS]
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS})
