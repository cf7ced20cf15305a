from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.functions import documents, labels
from yardmark.functions.scoring import fantasy_points
from yardmark.functions.values import time_literal
from yardmark.schemas import STAT_LINES


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def evaluate_on_documents(spark, texts, *expressions):
    parsed_df = documents.with_parsed_json(
        create_df(spark, "text string", [(text,) for text in texts]), "text", "document"
    )
    return collect_tuples(parsed_df.select(*expressions))


def test_parsing_requires_single_complete_json_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        "heartbeat",
        '{"a": 1',
        '{"a": 1} tail',
        '{"a": 1}]',
        "1, 2",
        "{'a': 1}",
        "<html>",
    ]
    malformed += [
        '{"a":1},{"b":2}]',
        '{"a":"g"},2] junk',
        '1],"x":[2',
        '1]},"sealed":{"x":[2',
    ]
    malformed += ["NaN", '{"a": [1,], "b": 2}']
    valid = ['{"a": 1}', " [1,\n 2] ", "null", "0", '"text"']
    parse_checks = (
        F.isnotnull(documents.parse_single_json_value("text", schema))
        for schema in ("string", "map<string,variant>")
    )
    actual = evaluate_on_documents(
        spark, malformed + valid, F.isnotnull("document"), *parse_checks
    )
    assert actual == [(False,) * 3] * len(malformed) + [
        (True, True, text[0] in "{n") for text in valid
    ]


def test_get_field_type_mismatch_returns_json_text_for_string_and_null_otherwise(spark):
    cases = {
        "12": ("12", 12, 12.0, None),
        '"12"': ("12", None, None, None),
        "1.5": ("1.5", None, 1.5, None),
        "3000000000": ("3000000000", None, 3e9, None),
        "true": ("true", None, None, True),
        '"true"': ("true", None, None, None),
        '[1, "b"]': ('[1,"b"]', None, None, None),
        "null": (None, None, None, None),
    }
    expressions = (
        documents.get_field("document", "a", data_type)
        for data_type in ("string", "int", "double", "boolean")
    )
    assert evaluate_on_documents(
        spark, [f'{{"a": {value}}}' for value in cases], *expressions
    ) == list(cases.values())


def test_duplicate_json_key_uses_last_value(spark):
    expressions = documents.get_field("document", "a", "int"), documents.size(
        "document"
    )
    assert evaluate_on_documents(spark, ['{"a": 1, "b": 2, "a": 3}'], *expressions) == [
        (3, 2)
    ]


def test_is_empty_distinguishes_empty_values_from_their_string_forms(spark):
    empty = ["null", "[ ]", "{}", '""', "0", "0.0", "-0", "0e0", "false"]
    non_empty = [
        '"[]"',
        '"0"',
        '"false"',
        '" "',
        "[null]",
        '{"a": null}',
        "0.1",
        "true",
    ]
    actual = evaluate_on_documents(
        spark, empty + non_empty, documents.is_empty("document")
    )
    assert actual == [(True,)] * len(empty) + [(False,)] * len(non_empty)


def test_parse_local_timestamp_accepts_only_iso_8601_without_timezone(spark):
    texts = [
        "2023-03-12T02:30:00",
        "2023-11-05T01:30:00.25",
        "2023-13-01T00:00:00",
        "2023",
        "11/05/2023",
        "now",
        "",
    ]
    expected = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30, 0, 250000),
    ] + [None] * 5
    assert (
        evaluate(spark, "string", texts, documents.parse_local_timestamp(F.col("x")))
        == expected
    )


def test_time_literal_ignores_session_timezone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    tz_aware_time = datetime(2023, 3, 12, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    result_df = spark.range(1).select(
        time_literal(dst_gap_time), time_literal(tz_aware_time)
    )
    assert collect_tuples(result_df) == [(dst_gap_time, dst_gap_time)]


def test_plain_decimal_omits_trailing_zeros_and_exponent(spark):
    cases = {
        250.0: "250",
        1.5: "1.5",
        -3.0: "-3",
        -0.0: "0",
        1e7: "10000000",
        12345678.5: "12345678.5",
        -1.25e9: "-1250000000",
        1e-4: "0.0001",
        -2.5e-7: "-0.00000025",
        1e21: "1" + "0" * 21,
        float("inf"): "Infinity",
        None: None,
    }
    assert evaluate(spark, "double", cases, labels.plain_decimal(F.col("x"))) == list(
        cases.values()
    )


def test_labels_and_notes(spark):
    df = create_df(
        spark,
        "a string, b string, n double",
        [("Sprain", "Big Toe", 2.0), ("Sprain", None, None)],
    )
    a, b, n = map(F.col, "abn")
    assert collect_tuples(
        df.select(
            labels.stat_label(a, n),
            labels.player_label(a, b, b),
            labels.injury_note(a, b),
        )
    ) == [
        (
            "Sprain: 2",
            "Sprain (Big Toe - Big Toe)",
            "Player reported sprain in big toe during practice.",
        ),
        (None, "Sprain (None - None)", None),
    ]


def test_normalize_name_changes_only_ascii_letters_and_spaces(spark):
    assert evaluate(
        spark, "string", ["  Émile   O'DAY\t "], labels.normalize_name("x")
    ) == ["Émile o'day\t"]


@pytest.mark.parametrize("per_reception", [0.0, 0.5, 1.0])
def test_fantasy_points_use_only_position_specific_stats(spark, per_reception):
    stat_lines_df = create_df(
        spark,
        STAT_LINES,
        [
            (1, 7, "QB", 257.0, 2.0, 1.0, 17.0, 9.0, 9.0, 9.0, 9.0),
            (2, 8, "RB", 9.0, 9.0, 9.0, 68.0, 0.5, 2.0, 23.0, 9.0),
            (3, 9, "WR", 9.0, 9.0, 9.0, 9.0, 9.0, 6.0, 59.0, 0.3),
            (4, 10, "TE", None, None, None, None, None, None, 60.0, None),
            (5, 11, "K", 9.0),
        ],
    )
    expected = [
        (1, 17.98),
        (2, 12.1 + 2 * per_reception),
        (3, 7.7 + 6 * per_reception),
        (4, 6.0),
        (5, None),
    ]
    assert_same_rows(
        stat_lines_df.select("seq", fantasy_points(per_reception)), expected
    )
