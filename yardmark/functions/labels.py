"""Format display labels and normalize names for matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(value: Column) -> Column:
    """Format a double in its shortest decimal form, without scientific notation: 250, 1.5, 0.0001."""
    text = value.cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$|[-.]", "")
    decimal_offset = F.substring_index(text, "E", -1).try_cast("int") + 1
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, 1 - decimal_offset),
        digits,
        F.repeat(zero, decimal_offset - F.length(digits)),
    )
    integer_length = F.greatest(decimal_offset, F.lit(1))
    unsigned = F.concat_ws(
        ".",
        F.left(padded, integer_length),
        F.nullif(F.substr(padded, integer_length + 1), F.lit("")),
    )
    return (
        F.when(value == 0, zero)
        .when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .when(
            text.contains("E"), F.concat(F.when(value < 0, "-").otherwise(""), unsigned)
        )
        .otherwise(text)
    )


def stat_label(stat_type: Column, value: Column) -> Column:
    """Format a stat as ``passing_yards: 250``, returning null if either input is null."""
    return F.concat(stat_type, F.lit(": "), plain_decimal(value))


def player_label(name: Column, position: Column, team: Column) -> Column:
    """Format a player picker label as ``Name (QB - KC)``. A null position or team is shown as None."""
    missing = F.lit("None")
    return F.format_string(
        "%s (%s - %s)", name, F.coalesce(position, missing), F.coalesce(team, missing)
    )


def extract_label_name(label: Column) -> Column:
    """Extract the name from a player picker label: the text before the first opening parenthesis."""
    return F.substring_index(label, " (", 1)


def injury_note(injury_type: Column, body_part: Column) -> Column:
    """Build the standard note for a batch-loaded injury report, returning null if either input is null."""
    return F.concat(
        F.lit("Player reported "),
        F.lower(injury_type),
        F.lit(" in "),
        F.lower(body_part),
        F.lit(" during practice."),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, trim the name and collapse repeated spaces. Accented characters are unchanged."""
    return F.regexp_replace(
        F.trim(F.translate(name, string.ascii_uppercase, string.ascii_lowercase)),
        " +",
        " ",
    )
