"""Unsupervised probabilistic record linkage of players across providers.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). Each field comparison is an
exact match, a fuzzy match or a mismatch, weighted by the ratio of that outcome's probability among
matching pairs (m) to its probability among non-matching pairs (u). The m probabilities are estimated by
expectation maximisation and the u probabilities from random pairs. Spark compares the pairs; training
needs only the count of each comparison pattern, of which there are at most a few thousand.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.analytics.identity import with_club
from yardmark.functions.labels import normalize_name
from yardmark.functions.values import all_not_null, round_for_comparison
from yardmark.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    hint_shuffle_join,
)

# Accented Latin letters and the ASCII equivalents used to compare them.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Provider additions to strip from names: notes in parentheses, dots, combining accents and generational suffixes.
_NAME_NOISE = r" ?\(.*?\)|\.|\p{M}|,? (jr|sr|ii|iii|iv)\.?(?= \(|$)"

# Two records are compared if they match on every column of at least one of these keys.
BLOCKING_KEYS = (
    ("given", "surname"),
    ("given", "surname", "position"),
    ("initial", "surname", "position"),
    ("surname", "club"),
    ("given", "club"),
    ("birth_date", "college"),
    ("birth_date", "surname"),
    ("birth_date", "given"),
)

# Comparison outcome per field for records a and b: 0 mismatch, 1 fuzzy match, 2 exact match, null unknown.
COMPARISONS = {
    "given": """CASE WHEN a.given = b.given AND length(a.given) > 1 THEN 2
                     WHEN a.given = b.initial OR b.given = a.initial THEN 1
                     ELSE int(least(length(a.given), length(b.given)) > 2
                              AND levenshtein(a.given, b.given, 1) = 1) END""",
    "surname": "IF(a.surname = b.surname, 2, int(levenshtein(a.surname, b.surname, 1) = 1))",
    **{
        name: f"2 * int(a.{name} = b.{name})"
        for name in ("position", "club", "birth_date", "college", "build")
    },
}
_NUM_OUTCOMES = 3

# Each record is shuffled once per salt bucket in its block. Past this limit, buckets grow larger instead.
_MAX_SALT_BUCKETS = 16

# Approximate size of the groups within which records are randomly paired.
_SHUFFLE_GROUP_ROWS = 4096


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds of a match and the match weight (log likelihood ratio) of each comparison outcome."""

    prior: float
    evidence: Mapping[str, Sequence[float]]


def normalize_records(players: DataFrame) -> DataFrame:
    """Normalize provider records for comparison, mapping numeric team ids to club codes."""
    unaccented_name = F.translate(
        normalize_name("name"), ACCENTED + ACCENTED.upper(), UNACCENTED * 2
    )
    normalized = with_club(players).withColumn(
        "name", F.trim(F.regexp_replace(unaccented_name, _NAME_NOISE, ""))
    )
    return normalized.filter("source IS NOT NULL").selectExpr(
        "player_id",
        "source",
        "substring_index(name, ' ', 1) AS given",
        "left(name, 1) AS initial",
        "substring_index(name, ' ', -1) AS surname",
        "nullif(trim(position), '') AS position",
        "club",
        "birth_date",
        "college",
        "concat(height, '/', weight) AS build",
    )


def candidate_pairs(records: DataFrame, lane_profiles: int = 256) -> DataFrame:
    """Return all cross-provider record pairs that share a blocking key, with their comparison outcomes.

    To limit skew, large blocks are salted into buckets of about ``lane_profiles`` records or more, and each pair
    of buckets gets its own join key. Records are compared right after the join, in the first block they share.
    Only records are shuffled, never pairs, so computing the result twice is cheaper than persisting it.
    """
    block_hashes = (
        F.when(all_not_null(*key), F.xxhash64(F.lit(index), *key))
        for index, key in enumerate(BLOCKING_KEYS)
    )
    exploded = records.select(
        F.struct("*").alias("record"),
        F.posexplode(F.array(*block_hashes)).alias("key", "block"),
    )
    blocked = exploded.filter("block IS NOT NULL")
    large_blocks = (
        blocked.groupBy("block")
        .agg(
            F.count("*").alias("size"),
            F.expr("min(record.source) < max(record.source) AS mixed"),
        )
        .filter(F.col("size") > lane_profiles)
        .selectExpr(
            "block",
            f"IF(mixed, least(ceil(size / {lane_profiles}), {_MAX_SALT_BUCKETS}), 0) AS lanes",
        )
    )
    salted = (
        lookup(
            blocked, checkpoint_and_broadcast_if_small(large_blocks), "block", "left"
        )
        .fillna({"lanes": 1})
        .filter("lanes > 0")
        .withColumn("own", F.expr("pmod(xxhash64(record.player_id), lanes)"))
        .selectExpr(
            "key", "block", "record", "own", "explode(sequence(0, lanes - 1)) AS other"
        )
    )
    left = salted.toDF("key", "block", "a", "lane_a", "lane_b")
    right = salted.toDF("key", "block", "b", "lane_b", "lane_a")
    pairs = left.join(hint_shuffle_join(right), ["key", "block", "lane_a", "lane_b"])
    ordered_pair_exprs = (
        f"IF(a.player_id <= b.player_id, {side}.{name}, {other_side}.{name}) AS {name}_{side}"
        for name in ("player_id", "source")
        for side, other_side in ("ab", "ba")
    )
    return pairs.filter(
        f"a.source < b.source AND key = {_first_shared_key_sql()}"
    ).selectExpr(*ordered_pair_exprs, *_outcome_expressions())


def fit(records: DataFrame, candidates: DataFrame, iterations: int = 50) -> MatchModel:
    """Estimate the prior and match weights from the candidate pairs and about one random pair per record."""
    source_counts = records.groupBy("source").count()
    num_records, same_source_pairs = source_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(pow(count, 2)), 0)"
    ).first()
    cross_source_pairs = (num_records**2 - same_source_pairs) / 2
    group = F.pmod(
        F.xxhash64("player_id"), F.lit(num_records // _SHUFFLE_GROUP_ROWS + 1)
    )
    pairing_window = Window.partitionBy(group).orderBy(F.hash("player_id"), "player_id")
    random_pairs = records.select(
        F.struct("*").alias("a"), F.lag(F.struct("*")).over(pairing_window).alias("b")
    )
    u_probabilities = _estimate_outcome_distributions(
        *_count_patterns(
            random_pairs.filter("b IS NOT NULL").selectExpr(*_outcome_expressions())
        )
    )

    patterns, counts = _count_patterns(candidates)
    expected_matches = counts / 2
    for _ in range(iterations):
        match_weights = np.log(
            _estimate_outcome_distributions(patterns, expected_matches)
            / u_probabilities
        )
        prior = math.log(
            (expected_matches.sum() + 1)
            / (cross_source_pairs - expected_matches.sum() + 1)
        )
        expected_matches = counts / (
            1 + np.exp(-prior - np.tensordot(patterns, match_weights))
        )
    return MatchModel(prior, dict(zip(COMPARISONS, match_weights.tolist())))


def predict(candidates: DataFrame, model: MatchModel) -> DataFrame:
    """Score each candidate pair with the probability that both records refer to the same person."""
    terms = (
        F.coalesce(F.get(F.lit(list(weights)), F.col(name)), F.lit(0.0))
        for name, weights in model.evidence.items()
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.prior))))
    return candidates.withColumn(
        "match_probability", round_for_comparison(probability)
    ).drop(*COMPARISONS)


def _first_shared_key_sql() -> str:
    """Return SQL for the index of the first blocking key on which records a and b match."""
    conditions = (
        " AND ".join(f"a.{name} = b.{name}" for name in key) for key in BLOCKING_KEYS
    )
    return f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(conditions))} END"


def _outcome_expressions() -> list[str]:
    return [f"{expr} AS {name}" for name, expr in COMPARISONS.items()]


def _count_patterns(comparisons: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed patterns, one-hot encoded with shape (pattern, field, outcome), and their counts."""
    rows = comparisons.groupBy(*COMPARISONS).count().collect()
    table = np.array(rows, dtype=float).reshape(len(rows), len(COMPARISONS) + 1)
    return (table[:, :-1, None] == np.arange(_NUM_OUTCOMES)).astype(float), table[:, -1]


def _estimate_outcome_distributions(
    patterns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each field's distribution of non-null outcomes, with additive smoothing to avoid zero probabilities."""
    totals = np.tensordot(weights, patterns, axes=1) + 0.5
    return totals / totals.sum(axis=1, keepdims=True)
