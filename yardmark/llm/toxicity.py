"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are match densities for one fixed and two learned lexicons, the proximity of matches to a
second-person pronoun, and rates of capitals, punctuation and obfuscated spelling. Text is the only
input. Scoring is a single pass of built-in functions and Spark ML models, without a shuffle.

Every input row is scored, regardless of its id. Null text is treated as empty, and long text is not
truncated. Null labels are ignored, and conflicting labels resolve to toxic. Without examples of both
classes, every score is the toxic base rate (0 with no examples). Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardmark.llm.documents import text_or_empty
from yardmark.session import materialize
from yardmark.sources.files import create_literal_df

# Common English terms of abuse. Other terms and languages are learned from the labels.
INSULTS = """
    asshole bastard bitch clown coward creep disgusting dumb fool freak fuck garbage hate idiot idiots ignorant
    imbecile jerk liar loser moron morons pathetic scum shit stupid trash ugly useless worthless
""".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi ton vous votre du dich dir dein tú usted vosotros".split()

# Leetspeak characters used in obfuscated words, and the letters they map to.
DISGUISES, UNDISGUISED = "013457@$!", "oieastasi"

STEM_LETTERS = 5
PROXIMITY_WINDOW_WORDS = 3
FOLDS = 5

_LETTERS = r"[\p{L}\p{M}]+"
_OBFUSCATED_WORD = r"(?<![a-z])[a-z]++(?:[013457@$!*]++[a-z]++)++"
_SURFACE_PATTERNS = {
    "capitals": r"\p{Lu}",
    "exclamations": r"[!?]",
    "punctuation": r"\p{Punct}",
    "stretched_or_spaced": r"([a-z])(?:\1\1|[._*-][a-z][._*-][a-z])",
}
_CALIBRATION_FOLD = 0

# Calibration is a step function, so blend in this fraction of the raw score to break ties within a step.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, each weighted by a lower bound on the toxic rate of documents containing it."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by ``train_toxicity``. ``trees`` is None if the training data had fewer than two classes."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5) per row."""
        if self.trees is None:
            scored = docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        else:
            featurized = with_features(
                docs.select("doc_id", text_or_empty().alias("text")), self.lexicon
            )
            calibrated = self.calibration.transform(
                _with_raw_score(self.trees, featurized)
            )
            blended_score = (1 - _RAW_SCORE_WEIGHT) * F.col(
                "calibrated"
            ) + _RAW_SCORE_WEIGHT * F.col("raw")
            scored = calibrated.select("doc_id", blended_score.alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    lexicon_terms: int = 500,
    n_trees: int = 25,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id`` and a 0/1 ``toxic``), sampling at most ``max_training_rows``.

    Examples are assigned to folds by text hash. Each fold's features use an out-of-fold lexicon to avoid
    target leakage, so the lexicon performs in training as it will on new text. One fold is held out from
    the classifier for calibration. A lexicon has at most ``lexicon_terms`` words, and as many stems.
    """
    examples = _sample_training_examples(docs, labels, max_training_rows)
    is_train = F.col("fold") != _CALIBRATION_FOLD
    base_rate, n_classes = examples.agg(
        F.avg("label"), F.count_distinct(F.when(is_train, F.col("label")))
    ).first()
    if n_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    *fold_lexicons, full_lexicon = _build_lexicons(examples, base_rate, lexicon_terms)
    folds = (
        with_features(examples.filter(F.col("fold") == fold), lexicon)
        for fold, lexicon in enumerate(fold_lexicons)
    )
    featurized = materialize(
        reduce(DataFrame.union, folds)
        .select("fold", "label", "features")
        .repartition(FOLDS)
    )
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=tree_depth,
        stepSize=0.2,
        minInstancesPerNode=2,
        seed=1,
    )
    gbt_model = gbt.setMaxBins(128).fit(featurized.filter(is_train))

    endpoints = create_literal_df(
        docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    calibration_data = (
        _with_raw_score(gbt_model, featurized.filter(~is_train))
        .select("raw", "label")
        .union(endpoints)
    )
    calibration_model = IsotonicRegression(
        featuresCol="raw", predictionCol="calibrated"
    ).fit(calibration_data)
    return ToxicityModel(base_rate, full_lexicon, gbt_model, calibration_model)


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``features`` vector computed from ``text``. Lexicon matches are found in one scan and then reused."""
    stem = f"left(word, {STEM_LETTERS})"
    in_lexicon = f"word IN ({_to_sql_literals([*INSULTS, *lexicon.words])}) OR {stem} IN ({_to_sql_literals(['', *lexicon.stems])})"
    context_words = f"slice(words, greatest(place - {PROXIMITY_WINDOW_WORDS - 1}, 1), {2 * PROXIMITY_WINDOW_WORDS + 1})"
    deobfuscated = f"translate(word, '{DISGUISES}', '{UNDISGUISED}')"
    counts = [
        f"size(filter(hits, word -> word IN ({_to_sql_literals(INSULTS)})))",
        f"size(filter(places, place -> arrays_overlap({context_words}, array({_to_sql_literals(SECOND_PERSON)}))))",
        f"size(filter(transform(disguised, word -> {deobfuscated}), word -> {in_lexicon}))",
    ]
    max_weights = []
    for term_expr, weights in (("word", lexicon.words), (stem, lexicon.stems)):
        map_entries = ", ".join(
            f"'{term}', {weight}D" for term, weight in {"": 0.0, **weights}.items()
        )
        hit_weights = f"transform(array_distinct(hits), word -> coalesce(map({map_entries})[{term_expr}], 0D))"
        counts.append(
            f"aggregate({hit_weights}, 0D, (total, weight) -> total + weight * weight)"
        )
        max_weights.append(f"coalesce(array_max({hit_weights}), 0D)")
    surface_counts = [
        "size(disguised)",
        *(
            f"regexp_count(text, r'{pattern}')"
            for pattern in _SURFACE_PATTERNS.values()
        ),
    ]
    features = [
        *counts,
        *max_weights,
        *(f"{count} / (size(words) + 1)" for count in [*counts, *surface_counts]),
        "size(words)",
    ]
    return (
        docs.withColumn("lowered", F.lower("text"))
        .withColumn("words", F.regexp_extract_all("lowered", F.lit(_LETTERS), 0))
        .withColumn(
            "disguised", F.regexp_extract_all("lowered", F.lit(_OBFUSCATED_WORD), 0)
        )
        .withColumn(
            "places",
            F.expr(
                f"array_compact(transform(words, (word, place) -> IF({in_lexicon}, place, NULL)))"
            ),
        )
        .withColumn("hits", F.expr("transform(places, place -> words[place])"))
        .select(
            *docs.columns,
            array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
        )
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents by lowest id hash. Returns ``text``, ``label`` and ``fold``, deduplicated by text."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    resolved_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).cast("double").alias("label")
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("text").agg(F.max("label").alias("label"))
    return materialize(
        deduplicated.withColumn("fold", F.pmod(F.hash("text"), F.lit(FOLDS)))
    )


def _build_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Build one out-of-fold lexicon per fold, followed by one from all folds.

    A term's weight is the Wilson lower bound (z = 2) on the toxic rate of documents containing it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), 0))
    stems = f"array_distinct(transform(words, word -> left(word, {STEM_LETTERS})))"
    terms = (
        examples.select("fold", "label", words.alias("words"))
        .selectExpr(
            "fold",
            "label",
            f"stack(2, 'words', words, 'stems', {stems}) AS (kind, terms)",
        )
        .selectExpr("fold", "label", "kind", "explode(terms) AS term")
    )
    count_exprs = (
        f"struct({fold} AS left_out, count_if(fold <> {fold}) AS seen, count_if(fold <> {fold} AND label = 1) AS toxic)"
        for fold in range(FOLDS + 1)
    )
    rank_window = Window.partitionBy("left_out", "kind").orderBy(
        F.desc("weight"), "term"
    )
    top_terms = (
        terms.groupBy("kind", "term")
        .agg(F.array(*map(F.expr, count_exprs)).alias("tallies"))
        .select("kind", "term", F.inline("tallies"))
        .filter("toxic >= 2")
        .withColumn(
            "weight",
            F.expr(
                "(toxic + 2 - 2 * sqrt(toxic * (seen - toxic) / seen + 1)) / (seen + 4)"
            ),
        )
        .filter(F.col("weight") > min(2 * base_rate, (1 + base_rate) / 2))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_terms)
    )
    lexicons = [Lexicon() for _ in range(FOLDS + 1)]
    for row in top_terms.collect():
        getattr(lexicons[row.left_out], row.kind)[row.term] = row.weight
    return lexicons


def _with_raw_score(
    gbt_model: GBTClassificationModel, featurized: DataFrame
) -> DataFrame:
    return gbt_model.transform(featurized).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _to_sql_literals(terms: Iterable[str]) -> str:
    """Format terms as comma-separated SQL literals. Terms contain only letters, so they are not escaped."""
    return ", ".join(f"'{term}'" for term in terms)
