"""Test quality rules and line deduplication against brute-force results and handwritten cases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples
from yardmark.llm import queries
from yardmark.llm.line_dedup import (
    LineDedupRule,
    apply_line_dedup,
    dedup_lines,
    find_boilerplate_lines,
)
from yardmark.llm.lines import hash_lines
from yardmark.llm.quality import QualityRules, apply_quality_rules, assess_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def normalise_line(line: str) -> str:
    return " ".join(words(line.lower()))


def compute_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "b\n", "#\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        generate_text(1, 19),
        generate_text(2, 20),
        f"{generate_text(3, 30_000)}\n{generate_text(3, 9_000)}",
    ]
    texts += [
        f"{generate_text(4, 9)} {generate_text(5, n_filler_words)} {generate_text(4, 9)}"
        for n_filler_words in (41, 42)
    ]
    expected = [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-2:]] == [True, False]
    assert_same_rows(
        assess_quality(create_numbered_documents_df(spark, texts)).select(BASE_COLUMNS),
        expected,
    )


def test_quality_rules_match_brute_force_on_sample_data(spark, data_root):
    rows = read_sample_rows(data_root, "documents")
    texts_by_source_line = defaultdict(set)
    texts_by_source = defaultdict(set)
    for row in rows:
        texts_by_source[row["source"]].add(row["text"])
        for line in row["text"].split("\n"):
            texts_by_source_line[row["source"], normalise_line(line)].add(row["text"])
    expected = []
    for row in rows:
        threshold, metrics = max(
            3, len(texts_by_source[row["source"]]) / 100
        ), compute_base_metrics(row["text"])
        boilerplate_lines = [
            line
            for line in row["text"].split("\n")
            if len(texts_by_source_line[row["source"], normalise_line(line)])
            > threshold
        ]
        n_remaining_words = metrics[0] - len(words(" ".join(boilerplate_lines)))
        expected.append(
            (
                row["doc_id"],
                *metrics,
                not metrics[-1] and n_remaining_words >= max(20, 0.3 * metrics[0]),
                metrics[0] - n_remaining_words,
            )
        )
    assert any(not row[-2] and not row[-3] for row in expected)
    result_df = queries.quality_rules(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        result_df.select(*BASE_COLUMNS, "kept", "n_boilerplate_words"), expected
    )


def test_removes_per_host_boilerplate_and_drops_documents_left_too_short(spark):
    footer = generate_text(0, 15)
    page = generate_text(99, 40)
    rows = [
        (n, f"{generate_text(n, 30)}\n  {footer.upper() if n % 2 else footer}\r", "a")
        for n in (1, 2, 3)
    ]
    rows += [(4, f"{generate_text(4, 19)}\n{footer}", "a"), (5, None, "a")]
    rows += [(n, f"{generate_text(n, 30)}\n{footer}", None) for n in (6, 7, 8)]
    rows += [(doc_id, page, "a") for doc_id in (9, 9, 10, 11, 12, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows).selectExpr("*", "0L AS n_chars"),
        "cut_lines",
        "base",
        "site",
    )
    filtered_df = apply_quality_rules(docs)
    expected = [(n, generate_text(n, 30)) for n in (1, 2, 3)] + [
        row[:2] for row in rows[5:]
    ]
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
    assert collect_tuples(
        assess_quality(docs).filter("depleted"), "doc_id", "n_boilerplate_lines"
    ) == [(4, 1)]
    assert (
        assess_quality(docs, rules=QualityRules(max_line_share=0.8))
        .filter("n_boilerplate_lines > 0")
        .count()
        == 0
    )


def test_removes_same_boilerplate_from_large_hosts_as_from_small_hosts(spark):
    passage = generate_text(5001, 120)
    footer = generate_text(5002, 3)
    quotation = generate_text(5003, 15)
    suffixes = [passage] * 30 + [footer] * 4 + [quotation] * 3 + [""] * 3963
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 25)}\n{suffix}", "hot")
            for n, suffix in enumerate(suffixes)
        ],
    )
    result_df = (
        assess_quality(docs)
        .filter("n_boilerplate_lines > 0")
        .select("doc_id", "n_boilerplate_words", "kept")
    )
    assert_same_rows(
        result_df,
        [(n, 120, False) for n in range(30)] + [(n, 3, True) for n in range(30, 34)],
    )
    expected = [(n, generate_text(n, 25)) for n in range(30, 34)] + [
        (n, f"{generate_text(n, 25)}\n{quotation}") for n in range(34, 37)
    ]
    assert_same_rows(
        apply_quality_rules(docs).filter("doc_id < 37").select("doc_id", "text"),
        expected,
    )


def test_line_dedup_matches_brute_force_on_sample_data(spark, data_root):
    rows = read_sample_rows(data_root, "documents")
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in filter(words, row["text"].split("\n")):
            sites_by_line[normalise_line(line)].add(row["source"])
    expected = [
        (
            row["doc_id"],
            "\n".join(
                line
                for line in row["text"].split("\n")
                if len(sites_by_line[normalise_line(line)]) < 8
            ),
        )
        for row in rows
    ]
    assert sum(text != row["text"] for (_, text), row in zip(expected, rows)) > 100
    assert_same_rows(
        queries.line_dedup(spark, f"{data_root}/sf0.01").select("doc_id", "text"),
        expected,
    )


def test_site_counts_are_exact_near_threshold_and_approximate_otherwise(spark):
    site_counts = [20, *range(290, 311), 1500]
    rows = [
        (site, "\n".join(f"line {n}" for n in site_counts if site < n), f"site{site}")
        for site in range(1500)
    ]
    boilerplate_df = find_boilerplate_lines(
        hash_lines(create_documents_df(spark, rows), "source"),
        LineDedupRule(min_sites=300, sketch_bits=7),
    )
    assert sorted(
        row.n_sites for row in boilerplate_df.filter("is_exact").collect()
    ) == list(range(300, 311))
    assert boilerplate_df.filter("NOT is_exact").count() == 1


def test_removes_only_lines_shared_by_enough_distinct_sites(spark):
    rows = [
        (1, "own\n\nShared  line\nlocal", "a"),
        (2, "shared line", "b"),
        (2, "shared line", "b"),
        (3, None, "c"),
    ]
    rows += [
        (None, "x\nSHARED LINE\ny\nshared line", None),
        (None, "local\nlocal", "a"),
    ]
    rows += [(6, "local", "a"), (7, "", "d")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "line_hash", "cut_lines"
    )
    rule = LineDedupRule(min_sites=3)
    unchanged_rows = [(3, None), (None, "local\nlocal"), (6, "local"), (7, "")]
    cleaned_rows = [
        (1, "own\n\nlocal", 1, 2),
        (2, "", 1, 2),
        (2, "", 1, 2),
        (None, "x\ny", 2, 4),
    ]
    assert_same_rows(
        dedup_lines(docs, rule=rule),
        cleaned_rows + [(*row, 0, 0) for row in unchanged_rows],
    )

    keep_first_df = apply_line_dedup(
        docs, rule=LineDedupRule(min_sites=3, spare_first=True)
    )
    assert keep_first_df.columns == docs.columns
    assert_same_rows(
        keep_first_df.select("doc_id", "text"),
        [rows[0][:2], (None, "x\ny"), *unchanged_rows],
    )


def test_handles_empty_input(spark):
    assert (
        assess_quality(create_documents_df(spark, [])).count()
        == dedup_lines(create_documents_df(spark, [])).count()
        == 0
    )
