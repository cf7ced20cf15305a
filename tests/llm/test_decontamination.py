"""Test that benchmark items are detected verbatim and with substituted values, without false positives."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from yardmark.llm import queries
from yardmark.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    build_template,
    tokenize,
)

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = "{0} runs {2} {4} while {1} runs {3} {4} along the river. How much farther does {5} run than {6} in the end?"
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7, "miles", "Alice", "Bob")
SHORT_QUESTION = "Who painted the violet lighthouse?"


def create_benchmark_df(spark, *extra_rows):
    return create_df(
        spark,
        "item_id long, text string",
        [(1, QUESTION), (2, SHORT_QUESTION), *extra_rows],
    )


def test_template_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    text = F.lit("Then Zoë paid him $1,250.50 for three KG, at 5%.")
    assert spark.range(1).select(build_template(tokenize(text))).first()[0] == (
        "then <name> paid <pronoun> <unit> <number> for <number> <unit> at <number> <unit>".split()
    )


def test_flags_copies_and_consistent_substitutions(spark):
    cases = [
        (QUESTION, [1], False),
        (QUESTION.upper(), [1], False),
        (QUESTION.lower().replace(" ", " |\n"), [1], False),
        (" ".join(QUESTION.split()[:14]), [1], False),
        (
            QUESTION_TEMPLATE.format(
                "Chen", "Dara", "3.5", "two", "km", "Chen", "Dara"
            ),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "Alice", 12, 7, "miles", "Bob", "Alice"),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Chen", "Dara", 9, 4, "km", "Dara", "Emil"),
            [],
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Chen", "Chen", 9, 4, "km", "Chen", "Chen"),
            [],
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7, "miles", "Alice", "Emil"),
            [1],
            False,
        ),
        (" ".join(QUESTION.split()[6:15]), [], False),
        (f"{SHORT_QUESTION} {QUESTION}", [1, 2], False),
        ("Who painted the violet barn?", [], False),
    ]
    docs = create_numbered_documents_df(
        spark,
        [
            f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}"
            for n, (text, *_) in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(docs, create_benchmark_df(spark)).drop("coverage")
    assert_same_rows(
        flagged_df,
        [
            (n, bool(item_ids), item_ids, is_variant)
            for n, (_, item_ids, is_variant) in enumerate(cases)
        ],
    )


def test_number_substitution_matches_formulas_but_not_date_tables(spark):
    def generate_dates(year: int) -> str:
        return " ".join(f"{year}-03-{day}" for day in range(10, 30))

    benchmark_df = create_benchmark_df(
        spark,
        (3, "What is 12 + 7 * 3 - 4 / 2 + 9?"),
        (4, generate_dates(2021)),
        (5, "1 + 2 = 3"),
    )
    cases = [
        ("What is 12 + 7 * 3 - 4 / 2 + 9?", [3], False),
        ("what is 12 7 3 4 2 9", [3], False),
        ("What is 15 + 8 * 6 - 10 / 5 + 1?", [3], True),
        ("What is 15+8×6−10÷5+1?", [3], True),
        ("What is 15 - 8 / 6 + 10 * 5 - 1?", [], False),
        ("What is 15 8 6 10 5 1?", [], False),
        (generate_dates(2021), [4], False),
        (generate_dates(1999), [], False),
        ("4 + 5 = 9", [], False),
    ]
    docs = create_numbered_documents_df(
        spark,
        [
            f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}"
            for n, (text, *_) in enumerate(cases)
        ],
    )
    flagged_df = flag_contamination(docs, benchmark_df).drop("coverage")
    assert_same_rows(
        flagged_df,
        [
            (n, bool(item_ids), item_ids, is_variant)
            for n, (_, item_ids, is_variant) in enumerate(cases)
        ],
    )


def test_matches_brute_force_13_gram_overlap_on_sample_data(spark, data_root):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W\d_]+", text.casefold())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    ngrams_by_item = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_sample_rows(data_root, "benchmark")
    }
    expected = []
    for row in read_sample_rows(data_root, "documents"):
        doc_ngrams = extract_ngrams(row["text"])
        expected.append(
            (
                row["doc_id"],
                [
                    item_id
                    for item_id in sorted(ngrams_by_item)
                    if doc_ngrams & ngrams_by_item[item_id]
                ],
            )
        )
    assert sum(bool(item_ids) for _, item_ids in expected) > 10
    assert_same_rows(
        queries.benchmark_leaks(spark, f"{data_root}/sf0.01").select(
            "doc_id", "item_ids"
        ),
        expected,
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    numeric_text = " ".join(map(str, range(20)))
    benchmark_df = create_benchmark_df(
        spark,
        (1, QUESTION),
        (3, None),
        (4, ""),
        (5, "a b"),
        (6, numeric_text),
        (None, generate_text(5, 20)),
    )
    clean_rows = [
        (None, generate_text(1, 30)),
        (1, " ".join(map(str, range(500, 900)))),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    contaminated_rows = [
        (None, QUESTION),
        (2, numeric_text),
        (2, numeric_text),
        (3, generate_text(5, 20)),
        (4, f"{generate_text(2, 40_000)} {SHORT_QUESTION}"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows),
        "tokens",
        "coverage",
        "start",
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_numeric_tables_only_match_verbatim(spark):
    """Joining these n-grams on the template alone would produce two billion candidate pairs."""
    numbers = [str(number) for number in range(110_000)]
    benchmark_df = create_benchmark_df(spark, (3, " ".join(numbers[:20_000])))
    docs = create_numbered_documents_df(
        spark, [" ".join(numbers[:9_999:-1]), " ".join(numbers[500:520])]
    )
    assert_same_rows(
        flag_contamination(docs, benchmark_df).select("doc_id", "item_ids"),
        [(0, []), (1, [3])],
    )


def test_reports_all_ids_of_duplicate_benchmark_items(spark):
    benchmark_df = create_benchmark_df(
        spark, *((item_id, QUESTION) for item_id in range(10, 500))
    )
    assert collect_tuples(
        flag_contamination(
            create_numbered_documents_df(spark, [QUESTION]), benchmark_df
        ),
        "item_ids",
    ) == [([1, *range(10, 500)],)]


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    flagged_df = flag_contamination(
        create_numbered_documents_df(spark, [QUESTION]),
        create_benchmark_df(spark).limit(0),
    )
    assert collect_tuples(flagged_df) == [(0, False, [], 0, False)]
