"""Entry points that run each corpus operator on a data directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.llm.bpe import round_trip
from yardmark.llm.capture_index import capture_histories
from yardmark.llm.chats import format_chats
from yardmark.llm.decontamination import flag_contamination
from yardmark.llm.line_dedup import dedup_lines
from yardmark.llm.main_text import extract_main_text
from yardmark.llm.near_duplicates import cluster_near_duplicates
from yardmark.llm.quality import assess_quality
from yardmark.llm.token_counts import count_tokens
from yardmark.llm.toxicity import train_toxicity
from yardmark.llm.warc import read_warc, write_warc
from yardmark.session import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those exceeding a 4,096-token context window."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, verbatim or with altered values."""
    return flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 hashes of its token ids and decoded text."""
    return round_trip(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that is a prefix of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 20% ``held_out`` split are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_captures(
    spark: SparkSession, data_dir: str, crawled_at: str = "2023-11-14 04:00:00"
) -> DataFrame:
    """Write all pages to WARC with timestamp ``crawled_at``, read them back, and index the captures by URL."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "warc"),
        F.lit(crawled_at),
    )
    return capture_histories(read_warc(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(doc_id AS STRING)) % 5 <=> 0")


QUERIES = (
    token_counts,
    near_duplicates,
    benchmark_leaks,
    bpe_round_trip,
    line_dedup,
    quality_rules,
    chat_transcripts,
    toxicity_scores,
    warc_captures,
    page_articles,
)
