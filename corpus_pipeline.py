"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and, but for the last,
returns those it keeps in the same columns. What a stage returns is written to
the shared folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import decontamination, language, near_duplicates, packing, text_quality
from txnguard.llm.components import stored
from txnguard.llm.tokens import vocabulary
from txnguard.sources.tables import load_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The whole rows as ``document``, beside what stages judge them by. A row
    without doc_id gets one from 2 ** 62 up that only equal texts share."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1) + (1 << 62))
    return docs.select(F.struct("*").alias("document"), number.alias("doc_id"), "text", "lang")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select("doc_id"), "doc_id", "left_anti").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; drop those that have
    none, such as null and empty texts. Equal texts are treated alike."""
    model = language.train(docs, vocabulary("piece_bpe_32k.model"))
    return language.add_language(_numbered(docs).select("document", "text"), model).where("lang_pred != 'und'") \
        .select(*(F.col("lang_pred" if c == "lang" else f"document.`{c}`").alias(c) for c in docs.columns))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and those that read unlike the trusted ones of their
    language, texts without words included."""
    rows = _numbered(docs)
    verdicts = text_quality.judge_quality(rows, text_quality.trusted_documents(spark, sf_dir),
                                          text_quality.toxic_documents(spark, sf_dir))
    return _without(rows, verdicts.where("NOT keep"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (80 % of their
    five-word shingles), and one row of those that repeat a doc_id."""
    rows = _numbered(docs)
    repeated = stored(rows.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "doc_id", "left_anti").unionByName(
            rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return _without(rows, near_duplicates.near_duplicates(rows).where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows = _numbered(docs)
    return _without(rows, decontamination.find_leaks(rows, load_table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences: sequence_id, n_tokens, ids, pieces."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
