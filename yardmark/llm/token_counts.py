"""Exact SentencePiece token counts, skipping BPE merges for single-token words.

Before the job starts, the vocabulary is validated to have no piece that spans a word boundary, so words
can be counted independently. Each piece is also encoded on its own to find the single-token words.
Tasks count those by lookup, and encode and cache each remaining word. No shuffle is required.

Each input row produces one output row, regardless of its id. Null text is treated as empty and has no
tokens, long text is not truncated, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from yardmark.llm.tasks import (
    map_texts,
    split_batches,
    build_output_schema,
    resolve_tokenizer_path,
    sanitize_text,
)

SPACE_MARKER = "▁"
_WORD_CACHE_SIZE = 500_000


def count_tokens(
    docs: DataFrame, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` (excluding special tokens) and an ``over_limit`` flag per row.

    The last column, ``n_whole_tokens``, is the number of words counted by lookup, without BPE merges.
    """
    model_proto = resolve_tokenizer_path(model_path, "piece_bpe_32k.model").read_bytes()
    single_token_words = get_single_token_words(
        SentencePieceProcessor(model_proto=model_proto)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TokenCounter(
            SentencePieceProcessor(model_proto=model_proto), single_token_words
        )
        for chunk in split_batches(batches, "text"):
            n_bytes = pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
            n_tokens, n_whole_tokens = (
                np.where(n_bytes > 0, counts, 0)
                for counts in counter.count(chunk["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "n_whole_tokens": n_whole_tokens,
                }
            )

    schema = build_output_schema(
        docs, "doc_id", "n_bytes long, n_tokens long, n_whole_tokens long"
    )
    token_counts = map_texts(
        docs.select("doc_id", sanitize_text()), count_partition, schema
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def get_single_token_words(processor: SentencePieceProcessor) -> list[str]:
    """Return the pre-tokens that encode to a single token, without their first space marker.

    Raises ``ValueError`` if the model's token counts are not additive over pre-tokens.
    """
    vocabulary = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary):
        raise ValueError("The model has pieces that span words.")
    if processor.normalize(" A  ﬁ\t") != f"{SPACE_MARKER * 2}A{SPACE_MARKER * 2}ﬁ\t":
        raise ValueError(
            "The model must put a space before a text and leave it otherwise unchanged."
        )
    words = [piece[1:] for piece in vocabulary if piece.startswith(SPACE_MARKER)]
    return [
        word
        for word, ids in zip(words, processor.encode(words))
        if len(ids) == 1 or not word
    ]


def pre_tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into words. A word's first leading space is implicit; any others become space markers."""
    prefixed = pc.replace_substring(
        pc.utf8_replace_slice(texts, 0, 0, " "), SPACE_MARKER, " "
    )
    escaped = pc.replace_substring(
        pc.replace_substring(prefixed, "  ", " " + SPACE_MARKER),
        SPACE_MARKER + " ",
        SPACE_MARKER * 2,
    )
    return pc.split_pattern(pc.utf8_replace_slice(escaped, 0, 1, ""), " ")


class _TokenCounter:
    """Per-task token counter with a bounded cache of token counts by word."""

    def __init__(
        self, processor: SentencePieceProcessor, single_token_words: list[str]
    ):
        self._processor = processor
        self._whole_words = pa.array(single_token_words)
        self._merged: dict[str, int] = {}

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and the number of single-token words for each text."""
        word_lists = pre_tokenize(texts)
        words = word_lists.flatten().dictionary_encode()
        is_single_token = pc.is_in(words.dictionary, self._whole_words).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_single_token), np.int64)
        counts[~is_single_token] = self._merge(
            words.dictionary.filter(~is_single_token).to_pylist()
        )
        indices = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()[:-1]
        return np.add.reduceat(counts[indices], offsets), np.add.reduceat(
            is_single_token[indices], offsets, dtype=np.int64
        )

    def _merge(self, words: list[str]) -> list[int]:
        if len(self._merged) > _WORD_CACHE_SIZE:
            self._merged.clear()
        uncached = [word for word in words if word not in self._merged]
        self._merged.update(
            zip(uncached, map(len, self._processor.encode(uncached, num_threads=1)))
        )
        return [self._merged[word] for word in words]
