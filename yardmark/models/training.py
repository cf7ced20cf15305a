"""Shared utilities for the predictive models: stateless feature encoding, training and persistence."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of the two placeholder examples that allow fitting on an empty training set.
_BLANK_EXAMPLE_WEIGHT = 1e-6


@dataclass(frozen=True)
class Features:
    """A model's features, defined as named SQL expressions.

    Categorical features are hashed into a fixed number of ``buckets``, so no vocabulary is collected and
    unseen values need no special handling. Null or non-finite numeric features are replaced with zero.
    """

    numbers: Mapping[str, str] = field(default_factory=dict)
    categories: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 512

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        numeric_cols = {
            f"_{name}": F.expr(
                f"IF(abs({expr}) < double('Infinity'), double({expr}), 0)"
            )
            for name, expr in self.numbers.items()
        }
        categorical_cols = {
            f"_{name}": F.expr(f"string({expr})")
            for name, expr in self.categories.items()
        }
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=self.buckets,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol="features"
        )
        assembled = assembler.transform(
            hasher.transform(df.withColumns(numeric_cols | categorical_cols))
        )
        return assembled.select(*df.columns, "features")


def train_and_save(
    estimator: Estimator,
    features: Features,
    examples: DataFrame,
    label_expr: str,
    path: str,
) -> None:
    """Fit ``estimator`` to the SQL expression ``label_expr`` and save the model to ``path``, which must not exist."""
    labelled = examples.selectExpr(
        "*", f"double({label_expr}) AS label", "1D AS _weight"
    )
    valid_examples = labelled.filter("abs(label) < double('Infinity')")
    placeholders = examples.sparkSession.sql(
        f"VALUES (0D, {_BLANK_EXAMPLE_WEIGHT}D), (1D, {_BLANK_EXAMPLE_WEIGHT}D) blank(label, _weight)"
    )
    train_df = features.add_to(
        valid_examples.unionByName(placeholders, allowMissingColumns=True)
    )
    estimator.setWeightCol("_weight").fit(
        train_df.select("features", "label", "_weight")
    ).save(path)
