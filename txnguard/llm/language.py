"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. A word may be cut into pieces in many ways; its probability in a
language is the sum over all of them, which a forward pass over the word gives.
A text's score is the product over its words. The probabilities are learned by
expectation-maximisation from labelled texts: each segmentation counts by its
share of the word's probability.

A word is a run without ASCII white space, with a blank before it as in the
vocabulary; runs longer than 31 bytes are read as several words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.llm.arrays import hash_spans, ragged, text_bytes, text_slices, word_spans
from txnguard.llm.tokens import vocabulary
from txnguard.session import ship_package, work_path
from txnguard.sources.tables import load_table

WIDTH, LONGEST = 32, 16
#: Labelled documents a language is learned from, on average; chosen by a hash of doc_id.
SAMPLE = 400
ROUNDS = 3
_STEP = np.uint64(0x100000001B3)


@dataclass
class PieceModel:
    languages: list[str]
    hashes: np.ndarray  # of the pieces, ascending
    log_p: np.ndarray  # piece x language


def piece_hashes(path: str) -> np.ndarray:
    """Hashes of the pieces of a sentencepiece vocabulary, and of all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            pieces.add(model.id_to_piece(i).replace("▁", " ").encode())
    hashes = []
    for piece in pieces:
        h = 0
        for byte in piece if len(piece) <= LONGEST else b"":
            h = (h * int(_STEP) + byte + 1) % 2**64
        hashes.append(h)
    return np.unique(np.array([h for h in hashes if h], np.uint64))


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as rows of bytes and their sizes; each occurrence's word and document."""
    starts, ends, docs = word_spans(data, offsets)
    parts = (ends - starts + WIDTH - 2) // (WIDTH - 1)
    if (parts > 1).any():
        index = ragged(np.zeros(len(parts), np.int64), parts)
        starts, ends, docs = (np.repeat(x, parts) for x in (starts, ends, docs))
        starts = starts + index * (WIDTH - 1)
        ends = np.minimum(ends, starts + WIDTH - 1)
    _, first, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends[first] - starts[first]
    rows = np.zeros((len(first), WIDTH), np.uint8)
    rows[:, 0] = 32
    at = np.repeat(np.arange(len(first)) * WIDTH + 1, sizes) + ragged(np.zeros(len(sizes), np.int64), sizes)
    rows.ravel()[at] = data[ragged(starts[first], sizes)]
    return rows, sizes + 1, word, docs


def _steps(rows: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, seen: np.ndarray) -> Iterator[tuple]:
    """All pieces inside the words: (start, end, words, piece numbers), starts ascending.
    The words come longest first."""
    live = np.searchsorted(-sizes, -np.arange(WIDTH + 1), "right")  # words of at least so many bytes
    for i in range(int(sizes[0]) if len(sizes) else 0):
        h = np.zeros(live[i + 1], np.uint64)
        for j in range(i + 1, min(i + LONGEST, int(sizes[0])) + 1):
            h = h[:live[j]] * _STEP + rows[:live[j], j - 1] + np.uint64(1)
            word = np.flatnonzero(seen[h >> np.uint64(44) ^ h & np.uint64(0xFFFFF)])
            piece = np.searchsorted(hashes, h[word])
            piece[piece == len(hashes)] = 0
            right = hashes[piece] == h[word]
            yield i, j, word[right], piece[right]


def _filter(hashes: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << 20, bool)
    seen[hashes >> np.uint64(44) ^ hashes & np.uint64(0xFFFFF)] = True
    return seen


def word_scores(rows: np.ndarray, sizes: np.ndarray, model: PieceModel) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations."""
    out, p, seen = np.zeros((len(rows), len(model.languages))), np.exp(model.log_p), _filter(model.hashes)
    order = np.argsort(-sizes, kind="stable")
    for k in range(0, len(order), 20_000):
        some = order[k:k + 20_000]
        forward = np.zeros((WIDTH + 1, len(some), p.shape[1]))
        forward[0] = 1
        for i, j, word, piece in _steps(rows[some], sizes[some], model.hashes, seen):
            forward[j, word] += forward[i, word] * p[piece]
        out[some] = np.log(forward[sizes[some], np.arange(len(some))])
    return out


def expected_pieces(rows: np.ndarray, sizes: np.ndarray, counts: np.ndarray, log_p: np.ndarray,
                    hashes: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words of one language that occur ``counts`` times."""
    total, p, seen = np.zeros(len(hashes)), np.exp(log_p), _filter(hashes)
    order = np.argsort(-sizes, kind="stable")
    for k in range(0, len(order), 20_000):
        some = order[k:k + 20_000]
        steps = list(_steps(rows[some], sizes[some], hashes, seen))
        every = np.arange(len(some))
        forward, backward = np.zeros((2, WIDTH + 1, len(some)))
        forward[0], backward[sizes[some], every] = 1, 1
        for i, j, word, piece in steps:
            forward[j, word] += forward[i, word] * p[piece]
        share = counts[some] / forward[sizes[some], every]
        for i, j, word, piece in reversed(steps):
            ways = p[piece] * backward[j, word]
            backward[i, word] += ways
            total += np.bincount(piece, forward[i, word] * ways * share[word], len(hashes))
    return total


def train(labelled: DataFrame, pieces: str, sample: int = SAMPLE) -> PieceModel:
    """Learn a model from documents with text and lang.

    About ``sample`` documents of each language are used, or all if there are
    fewer. Rows without text or lang are left out; without any others the model
    knows no language. What reaches the driver is one number per language and
    vocabulary piece.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    hashes = piece_hashes(pieces)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel([], hashes, np.zeros((len(hashes), 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1e6, 1e6 * sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, size, word, doc = distinct_words(*text_bytes(batch.column("text")))
            number = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            pair, n = np.unique(word * len(languages) + number[doc], return_counts=True)
            words = [rows[w, :size[w]].tobytes() for w in pair // len(languages)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair % len(languages)), pa.array(words, pa.binary()), pa.array(n)], ["lang", "word", "n"])

    path = work_path(spark, "language-words")
    chosen.mapInArrow(count, "lang long, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")) \
        .write.parquet(path)
    log_p = np.full((len(hashes), len(languages)), -np.log(len(hashes)))
    for _ in range(ROUNDS):
        now = log_p

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lang, n = np.asarray(batch.column("lang")), np.asarray(batch.column("n"))
                words = batch.column("word").to_pylist()
                size = np.array([len(w) for w in words], np.int64)
                rows = np.array(words, f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH) if words else np.zeros((0, WIDTH))
                for k in np.unique(lang):
                    own = lang == k
                    total = expected_pieces(rows[own], size[own], n[own], now[:, k], hashes)
                    piece = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(piece), k)), pa.array(piece), pa.array(total[piece])],
                        ["lang", "piece", "n"])

        sums = spark.read.parquet(path).mapInArrow(expect, "lang long, piece long, n double") \
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(log_p.shape, 0.05)
        counts[np.asarray(sums["piece"]), np.asarray(sums["lang"])] += np.asarray(sums["n"])
        log_p = np.log(np.maximum(counts / counts.sum(0), 1e-8))
    return PieceModel(languages, hashes, log_p)


def add_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1), replacing columns of these names.

    lang_pred is the most probable language of the whole text and lang_score
    its share of the probability; ``und`` and 0 if the text is null or has no
    letter, or if the model knows no language. Ties go to the first language by
    name; equal texts get equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("lang_pred", "lang_score", "_letters")
    known = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        names = np.array(model.languages + ["und"])
        for batch in text_slices(batches, limit=2 << 20):  # each slice scores a word once
            rows, size, word, doc = distinct_words(*text_bytes(batch.column("text")))
            score = word_scores(rows, size, model)
            logs = np.stack([np.bincount(doc, column[word], batch.num_rows) for column in score.T] or
                            [np.zeros(batch.num_rows)], 1)
            best, share = logs.argmax(1), 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            ok = np.asarray(batch.column("_letters")) & bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[np.where(ok, best, -1)]), pa.array(np.where(ok, share, 0.0))],
                [*batch.schema.names[:-1], "lang_pred", "lang_score"])

    schema = T.StructType(docs.schema.fields + [
        T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))) \
        .mapInArrow(predict, schema)


def held_out() -> Column:
    """A quarter of the documents, by doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all documents' languages with a model of the labelled ones that aren't held out."""
    docs = load_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()), vocabulary("piece_bpe_32k.model"))
    return add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
