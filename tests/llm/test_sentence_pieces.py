"""Piece encoding and decoding against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from tests.llm.texts import ODD_TEXTS, documents, prose
from txnguard.llm import sentence_pieces
from txnguard.llm.sentence_pieces import PieceBpe
from txnguard.llm.tokens import vocabulary

MODEL = vocabulary("piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
TEXTS = ODD_TEXTS + [" " * 1000, " " * 77 + "x", "ab" * 999, "▁", "a▁b", "</s>", "𝒳é\x00　"] + [
    prose(n, n) for n in (5, 300, 2000)]


def test_ids_and_texts_equal_the_library():
    rng = random.Random(1)
    letters = list("aeinrst. ,'1é —　!\n\t▁𝒳") + ["  ", "    ", "the", " t", "▁▁", "</s>", "你好"]
    pieces = [LIBRARY.id_to_piece(i).replace("▁", " ") for i in range(259, LIBRARY.vocab_size())]
    texts = TEXTS + ["".join(rng.choices(source, k=rng.randint(1, 20))) for source in (letters, pieces) * 10000]
    bpe = PieceBpe(MODEL)
    ids, offsets = bpe.encode(pa.array(texts))
    expected = LIBRARY.encode([t or "" for t in texts])
    for text, got, want in zip(texts, np.split(ids, offsets[1:-1]), expected):
        assert got.tolist() == want, text
    assert bpe.decode(ids, offsets).to_pylist() == LIBRARY.decode(expected)


def test_decoding_any_ids():
    rng = random.Random(2)
    lists = [[rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 0]) for _ in range(rng.randint(0, 9))]
             for _ in range(20000)] + [[1, 28705, 5, 2], [2], [1, 2]]
    offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in lists])))
    got = PieceBpe(MODEL).decode(np.array([i for ids in lists for i in ids]), offsets).to_pylist()
    assert got == LIBRARY.decode(lists)


def test_documents_round_trip(spark):
    docs = documents(spark, TEXTS).repartition(3)
    rows = sorted(sentence_pieces.decode(sentence_pieces.encode(docs, MODEL), MODEL).collect())
    expected = [LIBRARY.encode(t or "") + [2] for t in TEXTS]
    assert [(r.doc_id, r.ids, r.text) for r in rows] == [
        (k, ids, LIBRARY.decode(ids)) for k, ids in enumerate(expected)]


def test_digests_nulls_and_no_documents(spark, tmp_path):
    docs = documents(spark, TEXTS)
    docs.unionByName(docs.where("doc_id = 3").selectExpr(
        "cast(null AS long) AS doc_id", "text", "lang", "source", "n_chars", "component")) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in sentence_pieces.encoded_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == len(TEXTS) + 1 and rows[None][1:] == rows[3][1:]
    for k, text in enumerate(TEXTS):
        ids = LIBRARY.encode(text or "") + [2]
        assert rows[k][1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest())
    assert sentence_pieces.encode(docs.where("false"), MODEL).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in sentence_pieces.decode(nothing, MODEL).collect()] == ["", ""]
