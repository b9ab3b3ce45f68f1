"""Token counts of whole texts with a digest cache.

Counts are stored by the SHA-256 of the text and of the tokenizer file. A run
joins its texts' digests to the stored counts, encodes each distinct text that
is missing once, and appends the new counts, so that repeated crawls and exact
copies cost a hash instead of an encoding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.arrays import text_slices
from txnguard.llm.tokens import vocabulary
from txnguard.session import path_exists, ship_package, work_path
from txnguard.sources.tables import load_table

_LOADED: dict = {}


def _counter(path: str):
    """A function from texts to token counts for a .json or .model tokenizer file."""
    if path not in _LOADED:
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            _LOADED[path] = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _LOADED[path] = lambda texts: [
                len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return _LOADED[path]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 4096) -> DataFrame:
    """Count each text's tokens, using and extending the counts stored at ``cache``.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``
    tokens) and cached (the count was stored before this run). A null text
    counts as empty; equal texts share one encoding; no documents give no rows.
    Runs that append to one cache at the same time may store a count twice,
    which changes no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.sha2(text, 256).alias("digest"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
    digests = texts.select("doc_id", "digest", "n_bytes")

    def stored() -> DataFrame:
        return spark.read.parquet(cache).where(F.col("tokenizer") == version) \
            .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"), F.min("run").alias("run"))

    # One document stands for each text, so only digests meet to find it.
    chosen = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if path_exists(spark, cache):
        chosen = chosen.join(stored(), "digest", "left_anti")
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("digest").alias("chosen"))
    missing = texts.join(chosen, (F.col("digest") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("chosen_id")))
    run = hashlib.sha256(work_path(spark, "run").encode()).hexdigest()[:16]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = _counter(tokenizer)(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             ["digest", "n_tokens"])

    missing.select("digest", "text").mapInArrow(encode, "digest string, n_tokens long") \
        .withColumns({"tokenizer": F.lit(version), "run": F.lit(run)}).write.mode("append").parquet(cache)
    return digests.join(stored(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
        (F.col("run") != run).alias("cached"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents' tokens, starting a new cache in the shared folder."""
    return count_tokens(load_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"),
                        work_path(spark, "token-counts"))
