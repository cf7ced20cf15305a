"""Test token counts and BPE token IDs against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.llm import bpe, queries
from yardmark.llm.byte_vocabulary import ByteVocabulary
from yardmark.llm.tasks import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    map_texts,
    resolve_tokenizer_path,
)
from yardmark.llm.token_counts import count_tokens, get_single_token_words
from yardmark.session import settings


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, "piece_bpe_32k.model"))
    )


@pytest.fixture(scope="module")
def byte_bpe() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(None, "byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def texts(byte_bpe) -> list[str | None]:
    """Return edge-case texts, random mixes of tricky fragments and of vocabulary tokens, and a multi-chunk text."""
    rng = random.Random(5)
    fragments = [
        *" \n\t\r'▁.-=0é日",
        " ",
        "  ",
        "s",
        "ll",
        "the",
        "aa",
        "<|endoftext|>",
        "\xa0",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    concatenated_tokens = [
        byte_bpe.decode(rng.choices(range(50_000), k=30)).replace(" ", "")
        for _ in range(500)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *concatenated_tokens,
        "".join(map(chr, code_points)),
        "word and words " * 160_000,
    ]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_counts_match_reference_on_edge_cases(spark, pieces, texts):
    counts = [len(ids) for ids in pieces.encode([text or "" for text in texts])]
    expected = [
        (n, len((texts[n] or "").encode()), count, count > 4096)
        for n, count in enumerate(counts)
    ]
    assert_same_rows(
        count_tokens(create_numbered_documents_df(spark, texts)).drop("n_whole_tokens"),
        expected,
    )


def test_token_counts_match_reference_on_sample_data(spark, data_root, pieces):
    expected = [
        (row["doc_id"], len(pieces.encode(row["text"])))
        for row in read_sample_rows(data_root, "documents")
    ]
    assert_same_rows(
        queries.token_counts(spark, f"{data_root}/sf0.01").select("doc_id", "n_tokens"),
        expected,
    )


def test_single_token_words_skip_merging_and_limit_is_exclusive(spark, pieces):
    assert all(len(ids) <= 1 for ids in pieces.encode(get_single_token_words(pieces)))
    counts_df = count_tokens(
        create_numbered_documents_df(spark, ["the cat sat", "the zyzzyva sat"]), limit=3
    )
    assert collect_tuples(counts_df, "n_whole_tokens", "over_limit") == [
        (3, False),
        (2, True),
    ]


def test_token_ids_match_reference_on_edge_cases(spark, byte_bpe, texts):
    encodings = byte_bpe.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (n, packed(encoding.ids), len(encoding.ids))
        for n, encoding in enumerate(encodings)
    ]
    assert_same_rows(bpe.encode(create_numbered_documents_df(spark, texts)), expected)


def test_digests_match_reference_on_sample_data(spark, data_root, byte_bpe):
    expected = []
    for row in read_sample_rows(data_root, "documents"):
        ids = byte_bpe.encode(row["text"], add_special_tokens=False).ids
        decoded = byte_bpe.decode(ids, skip_special_tokens=False).encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (packed(ids), decoded))
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, f"{data_root}/sf0.01"), expected)


def test_encode_decode_round_trip(spark):
    decoded_df = bpe.decode(
        bpe.encode(create_numbered_documents_df(spark, EDGE_CASE_TEXTS))
    )
    assert_same_rows(
        decoded_df, [(n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_bpe):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=12) for _ in range(300)]
    encoded_df = create_df(
        spark,
        "doc_id long, token_ids binary",
        [*enumerate(map(packed, id_lists)), (-1, None)],
    )
    expected = [
        *enumerate(byte_bpe.decode_batch(id_lists, skip_special_tokens=False)),
        (-1, ""),
    ]
    assert_same_rows(bpe.decode(encoded_df), expected)


def test_chunking_does_not_change_pretokenization(texts):
    base_vocabulary = ByteVocabulary.load(
        resolve_tokenizer_path(None, "byte_bpe_50k.json")
    )
    vocabulary = replace(
        base_vocabulary, specials={**base_vocabulary.specials, "<end of turn>": 50_257}
    )
    text = "<end of turn>".join(filter(None, texts[:3000]))
    for chunk_size in (1, 7, 100):
        chunks = list(vocabulary.stretches(text, chunk_size))
        assert len(chunks) > 500
        assert vocabulary.split(chunks).values == vocabulary.split([text]).values


def test_trie_stores_shared_prefix_once():
    trie = bpe.WordTrie()
    for word in (b"tackles", b"tackled", b"tack"):
        trie.insert(word)
    (prefix_node,) = trie.children.values()
    (branch_node,) = prefix_node.children.values()
    assert (
        prefix_node.prefix,
        prefix_node.is_word,
        branch_node.prefix,
        branch_node.is_word,
    ) == (b"tack", True, b"tackle", False)
    assert {leaf.prefix for leaf in branch_node.children.values()} == {
        b"tackles",
        b"tackled",
    }


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.encode(
            create_numbered_documents_df(spark, ["a"]),
            str(resolve_tokenizer_path(None, "word_bpe_49k.json")),
        )


@pytest.mark.parametrize("operator", [count_tokens, bpe.round_trip])
def test_tokenizes_rows_with_duplicate_or_null_ids_and_conflicting_columns(
    spark, operator
):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a b")]),
        "n_tokens",
        "token_ids",
    )
    assert_same_rows(
        operator(docs).select("doc_id", "n_tokens"), [(1, 1), (1, 1), (None, 2)]
    )
    assert operator(docs.limit(0)).count() == 0


def test_arrow_batches_are_small_unless_overridden_by_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts_df = spark.range(200, numPartitions=1).selectExpr(
            "repeat('a', 100000) AS text"
        )
        return max(
            row["size"]
            for row in map_texts(texts_df, get_batch_sizes, "size long").collect()
        )

    assert get_max_batch_bytes() < 2 * CHUNK_BYTES
    with settings(spark, {BATCH_BYTES_SETTING: "16m"}):
        assert get_max_batch_bytes() > 4 * CHUNK_BYTES
