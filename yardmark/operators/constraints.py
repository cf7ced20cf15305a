"""Data quality checks for not-null, length and key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup

VIOLATIONS = "violations"


def flag_violations(
    df: DataFrame,
    required: Iterable[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    unique: Iterable[str] = (),
) -> DataFrame:
    """Add ``violations``, a comma-separated list of failed checks as ``column:rule``, or null if all pass.

    ``parents`` maps each foreign key column to a single-column DataFrame of its distinct allowed values.
    Nulls pass every rule except ``not_null``.
    """
    input_cols = df.columns
    violation_conditions = {
        f"{name}:not_null": f"`{name}` IS NULL" for name in required
    }
    violation_conditions |= {
        f"{name}:too_long": f"length(`{name}`) > {limit}"
        for name, limit in (max_lengths or {}).items()
    }
    for name, parent in (parents or {}).items():
        df = lookup(
            df,
            parent.toDF(name).withColumn(f"_known_{name}", F.lit(True)),
            name,
            "left",
        )
        violation_conditions[f"{name}:foreign_key"] = (
            f"`{name}` IS NOT NULL AND `_known_{name}` IS NULL"
        )
    for name in unique:
        duplicate_keys = (
            df.groupBy(name)
            .agg(F.count("*").alias(f"_uses_{name}"))
            .filter(f"`_uses_{name}` > 1")
        )
        df = lookup(df, duplicate_keys, name, "left")
        violation_conditions[f"{name}:primary_key"] = f"`_uses_{name}` IS NOT NULL"
    labels = [
        F.expr(f"CASE WHEN {condition} THEN '{label}' END")
        for label, condition in violation_conditions.items()
    ]
    return df.select(
        *input_cols, F.nullif(F.concat_ws(",", *labels), F.lit("")).alias(VIOLATIONS)
    )


def list_violations(flagged_df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    """Return violation counts by row id, column and rule."""
    return (
        flagged_df.select(
            F.col(id_col).alias("row_id"),
            F.explode(F.split(VIOLATIONS, ",")).alias("violation"),
        )
        .groupBy("row_id", "violation")
        .count()
        .select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            F.substring_index("violation", ":", 1).alias("column_name"),
            F.substring_index("violation", ":", -1).alias("rule_name"),
            F.col("count").alias("occurrences"),
        )
    )
