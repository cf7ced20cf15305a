"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Removing the last token from an encoding leaves the encoding of a shorter prefix. A word can therefore be
described by one state per byte (the last token of the prefix ending there), and words share the states of
their common prefix. Each task inserts its distinct words into a trie and propagates these states in a
depth-first traversal. No shuffle is required.

Token ids are packed as little-endian unsigned 32-bit integers, matching the training shard format. Every
input row produces one output row, regardless of its id. Nulls are treated as empty, and an empty table
produces an empty result. Long texts are encoded without truncation, in chunks split at word boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.llm.byte_vocabulary import ByteVocabulary
from yardmark.llm.tasks import (
    map_texts,
    split_batches,
    build_output_schema,
    resolve_tokenizer_path,
    sanitize_text,
)

ID_BYTES = 4
_MAX_CACHE_ENTRIES = 400_000
# Pre-tokenizing a chunk and building its trie use about 40x the chunk's size in memory.
_CHUNK_BYTES = 1 << 19


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each row to ``doc_id``, ``token_ids`` and ``n_tokens``. Special token strings map to their token ids."""

    def encode_batch(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": codec.encode(texts)}

    return _with_token_count(
        _apply_codec(
            docs.select("doc_id", sanitize_text()),
            tokenizer_path,
            encode_batch,
            "token_ids binary",
        )
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_batch(codec: _Codec, token_ids: pa.Array) -> dict[str, pa.Array]:
        return {"text": codec.decode(token_ids)}

    packed = encoded.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return _apply_codec(packed, tokenizer_path, decode_batch, "text string")


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass, returning the ``encode`` columns and the decoded ``text``."""

    def round_trip_batch(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = codec.encode(texts)
        return {"token_ids": token_ids, "text": codec.decode(token_ids)}

    texts = docs.select("doc_id", sanitize_text())
    return _with_token_count(
        _apply_codec(
            texts, tokenizer_path, round_trip_batch, "token_ids binary, text string"
        )
    )


def _apply_codec(
    df: DataFrame, tokenizer_path: str | None, convert: Callable, schema: str
) -> DataFrame:
    """Replace the second column of ``df`` with the output of ``convert``, using one codec per task."""
    vocabulary = ByteVocabulary.load(
        resolve_tokenizer_path(tokenizer_path, "byte_bpe_50k.json")
    )
    tokens = vocabulary.reachable_tokens()
    column = df.columns[1]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _Codec(vocabulary, tokens)
        for chunk in split_batches(batches, column, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **convert(codec, chunk[column])}
            )

    return map_texts(df, process_partition, build_output_schema(df, "doc_id", schema))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.expr(f"length(token_ids) div {ID_BYTES}"))


class WordTrie:
    """A path-compressed trie. Each node stores its full ``prefix`` and its children keyed by their next byte."""

    __slots__ = ("prefix", "children", "is_word")

    def __init__(self, prefix: bytes = b""):
        self.prefix = prefix
        self.children: dict[int, WordTrie] = {}
        self.is_word = False

    def insert(self, word: bytes) -> None:
        node = self
        while len(node.prefix) < len(word):
            next_byte = word[len(node.prefix)]
            child = node.children.get(next_byte)
            if child is None:
                child = node.children[next_byte] = WordTrie(word)
            elif not word.startswith(child.prefix):
                split_node = node.children[next_byte] = WordTrie(
                    commonprefix([word, child.prefix])
                )
                split_node.children[child.prefix[len(split_node.prefix)]] = child
                child = split_node
            node = child
        node.is_word = True


class _Codec:
    """Per-task encoder and decoder with bounded caches of encoded words and token pair checks."""

    def __init__(self, vocabulary: ByteVocabulary, tokens: dict[bytes, int]):
        self._vocabulary = vocabulary
        self._tokens = tokens
        self._longest = max(map(len, tokens))
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.binary())
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        segments_per_text = [
            list(self._vocabulary.stretches(text, _CHUNK_BYTES))
            for text in texts.to_pylist()
        ]
        segments = pa.array(segments_per_text, pa.list_(pa.string()))
        batch = pa.record_batch({"text": segments.values})
        encoded = [
            self._encode_piece(chunk["text"])
            for chunk in split_batches([batch], "text", _CHUNK_BYTES)
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, pa.concat_arrays(encoded)), b""
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed = [
            row[: len(row) - len(row) % ID_BYTES] for row in token_ids.to_pylist()
        ]
        ids = np.minimum(
            np.frombuffer(b"".join(packed), "<u4"), len(self._spellings) - 1
        )
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        text_bytes = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )
        return pa.array(
            [data.decode("utf-8", "replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )

    def _forget(self) -> None:
        special_tokens = self._vocabulary.specials.items()
        self._encoded = {
            text.encode(): token.to_bytes(ID_BYTES, "little")
            for text, token in special_tokens
        }
        self._apart: dict[tuple[int, int], bool] = {}

    def _encode_piece(self, texts: pa.Array) -> pa.Array:
        if max(len(self._encoded), len(self._apart)) > _MAX_CACHE_ENTRIES:
            self._forget()
        pretokenized = self._vocabulary.split(texts.to_pylist())
        words = pretokenized.values.dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        self._encoded.update(
            self._encode_words(
                [word for word in distinct_words if word not in self._encoded]
            )
        )
        packed = pa.array([self._encoded[word] for word in distinct_words], pa.binary())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                pretokenized.offsets, packed.take(words.indices)
            ),
            b"",
        )

    def _encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode ``words`` by trie traversal. ``last_tokens[i]`` is the last token of the path's first ``i + 1`` bytes."""
        trie = WordTrie()
        for word in words:
            trie.insert(word)
        last_tokens: list[int] = []
        stack = [(trie, 0)]
        while stack:
            node, parent_prefix_len = stack.pop()
            del last_tokens[parent_prefix_len:]
            for _ in range(parent_prefix_len, len(node.prefix)):
                last_tokens.append(self._next_state(node.prefix, last_tokens))
            if node.is_word:
                yield node.prefix, self._read_back(last_tokens)
            for child in node.children.values():
                stack.append((child, len(last_tokens)))

    def _next_state(self, word: bytes, last_tokens: list[int]) -> int:
        """Find the unique token that ends at the next byte and does not merge with the preceding token."""
        end = len(last_tokens) + 1
        for start in range(end - 1, max(end - self._longest, 1) - 1, -1):
            token = self._tokens.get(word[start:end])
            if token is not None:
                pair = last_tokens[start - 1], token
                is_valid_pair = self._apart.get(pair)
                if is_valid_pair is None:
                    is_valid_pair = self._apart[pair] = self._vocabulary.stay_apart(
                        *pair
                    )
                if is_valid_pair:
                    return token
        return self._tokens[word[:end]]

    def _read_back(self, last_tokens: list[int]) -> bytes:
        token_bytes = self._vocabulary.spellings
        end = len(last_tokens)
        ids = []
        while end:
            ids.append(last_tokens[end - 1].to_bytes(ID_BYTES, "little"))
            end -= len(token_bytes[last_tokens[end - 1]])
        return b"".join(reversed(ids))
