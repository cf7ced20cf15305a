"""Convert raw documents to token IDs: quality filtering, line dedup, near-dedup, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the
last preserve the columns of ``docs``. See the operators in ``yardmark.llm`` for how edge-case rows are
handled. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yardmark.llm.bpe import round_trip
from yardmark.llm.decontamination import drop_contaminated
from yardmark.llm.line_dedup import LineDedupRule, apply_line_dedup
from yardmark.llm.near_duplicates import drop_near_duplicates
from yardmark.llm.quality import apply_quality_rules
from yardmark.llm.queries import read_corpus_table
from yardmark.session import materialize_job


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and drop documents that are null, short, repetitive or have too little text left."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents with no words left."""
    return apply_line_dedup(docs, rule=LineDedupRule(spare_first=True))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, packed ``token_ids``, decoded ``text`` and ``n_tokens`` for each document."""
    return round_trip(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(partial(stage, spark, docs, sf_dir), superseding=docs)
    return docs
