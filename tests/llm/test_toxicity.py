"""Tests for toxicity scoring on held-out documents. All toxic phrases are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from yardmark.llm import queries
from yardmark.llm.toxicity import ToxicityModel, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

TOXIC_TEXTS = ["you are an idiot", "what a m0r0n", "zorblat zorblat"]
NON_TOXIC_TEXTS = ["the idiot is a novel", "you are welcome", "r2d2 and h4x"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    toxic_flags = [n % 4 == 0 for n in range(480)]
    phrases = [
        rng.choice(TOXIC_TEXTS if is_toxic else NON_TOXIC_TEXTS)
        for is_toxic in toxic_flags
    ]
    texts = [
        f"{generate_text(n, 12)} {phrase} {generate_text(n + 1000, 9)}"
        for n, phrase in enumerate(phrases)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(map(int, toxic_flags)), (0, 0), (1, None), (None, 1), (9999, 1)],
    )
    return train_toxicity(
        with_conflicting_columns(
            create_numbered_documents_df(spark, texts), "label", "fold"
        ),
        labels_df,
        n_trees=8,
    )


def test_predictions_use_proximity_obfuscation_and_learned_lexicon(spark, model):
    assert model.lexicon.words["zorblat"] > 0.8
    scored_df = model.score(
        create_numbered_documents_df(
            spark,
            [
                f"{generate_text(7000, 11)} {text} {generate_text(7001, 10)}"
                for text in TOXIC_TEXTS + NON_TOXIC_TEXTS
            ],
        )
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_scores_every_row(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (1, "a1" * 50_000 + generate_text(1, 20_000)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "features", "score", "words", "probability"
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for score in scores)
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 1), (1, 1)], 1.0)])
def test_score_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = create_numbered_documents_df(spark, ["a", None])
    scored_df = train_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels)).score(
        docs_df
    )
    assert collect_tuples(scored_df, "score", "predicted") == [(score, int(score))] * 2


def test_held_out_scores_meet_auc_f1_and_calibration_thresholds(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_root, "labels", "sf0.1")
    }
    scored_rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert len(scored_rows) == 10_000
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    y_score, y_true = np.array(
        [(row.score, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert (y_score[y_true == 1, None] > y_score[y_true == 0]).mean() > 0.97
    assert (
        2 * y_true[y_score >= 0.5].sum() / (y_true.sum() + (y_score >= 0.5).sum()) > 0.9
    )
    assert abs(y_score.mean() - y_true.mean()) < 0.02
