"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples
from yardmark.llm import queries
from yardmark.llm.minhash import MinHasher, MinHashSettings, min_required_matches
from yardmark.llm.near_duplicates import cluster_near_duplicates, drop_near_duplicates
from yardmark.session import settings

ASCII_LOWER = {code_point: code_point + 32 for code_point in range(65, 91)}


def brute_force_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = words((text or "").translate(ASCII_LOWER))
        shingles_by_doc[doc_id] = (
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            }
            if tokens
            else set()
        )
        for shingle in shingles_by_doc[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, right_id), n_shared in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * n_shared
            >= 75
            * (
                len(shingles_by_doc[left_id])
                + len(shingles_by_doc[right_id])
                - n_shared
            )
            and right_id not in clusters[left_id]
        ):
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = rng.choice(["the", "of", f"typo{rng.random()}"])
    return " ".join(tokens)


def generate_edge_case_corpus() -> list[str]:
    """Generate variants on both sides of the similarity threshold, a long transitive chain and a widely quoted passage."""
    rng = random.Random(3)
    variants = [
        apply_random_edits(generate_text(1, 150), rng.randrange(8), rng)
        for _ in range(150)
    ]
    variants_without_original = [
        apply_random_edits(generate_text(2, 150), rng.choice([2, 3]), rng)
        for _ in range(80)
    ]
    transitive_chain = [
        " ".join(generate_text(3, 900).split()[start : start + 100])
        for start in range(0, 800, 10)
    ]
    shared_passage_texts = [
        f"{generate_text(4, 60)} {generate_text(100 + n, rng.randrange(8, 60))}"
        for n in range(150)
    ]
    texts = (
        variants + variants_without_original + transitive_chain + shared_passage_texts
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows, broadcasts", [(128, "10m"), (6, "-1")])
def test_edge_case_clusters_match_brute_force_regardless_of_block_size(
    spark, block_rows, broadcasts
):
    texts = generate_edge_case_corpus()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        clusters_df = cluster_near_duplicates(
            create_numbered_documents_df(spark, texts),
            MinHashSettings(block_rows=block_rows),
        )
        assert_same_rows(
            clusters_df, brute_force_near_duplicates(dict(enumerate(texts)))
        )


def test_clusters_match_brute_force_on_sample_data(spark, data_root):
    expected = brute_force_near_duplicates(
        {row["doc_id"]: row["text"] for row in read_sample_rows(data_root, "documents")}
    )
    assert sum(not is_canonical for *_, is_canonical in expected) > 50
    assert_same_rows(queries.near_duplicates(spark, f"{data_root}/sf0.01"), expected)


def test_handles_short_empty_and_near_threshold_texts(spark):
    base_tokens = generate_text(7, 104).split()
    long_text = generate_text(8, 30_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(base_tokens),
        " ".join(base_tokens[:79]),
        " ".join(base_tokens[26:]),
        long_text,
        long_text + " end",
    ]
    expected = brute_force_near_duplicates(dict(enumerate(texts)))
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
    ]
    assert_same_rows(
        cluster_near_duplicates(create_numbered_documents_df(spark, texts)), expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_b),
        (6, text_b + " x"),
        (None, text_a),
        (None, text_a),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "place", "label", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "place"),
        [(doc_id, "mine") for doc_id in (3, 4, None, None, 7, 8)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_min_required_matches_is_where_posterior_reaches_miss_probability():
    minhash_settings = MinHashSettings(miss_probability=1e-3)
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    min_matches = min_required_matches(64, minhash_settings)
    assert compute_posterior(min_matches - 1) < 1e-3 <= compute_posterior(min_matches)


def test_signatures_prune_dissimilar_pairs_and_keep_pairs_at_threshold():
    hasher = MinHasher(MinHashSettings())
    for seed in range(200):
        tokens = generate_text(seed, 404).split()
        texts = [" ".join(tokens[:length]) for length in (404, 304, 104)]
        signatures = np.array(
            [hasher.signature(hasher.shingle_hashes(text)) for text in texts]
        )
        assert hasher.survivors(signatures, 0, np.array([1, 2])).tolist() == [1]
