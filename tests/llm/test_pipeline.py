"""Test that every corpus pipeline stage takes effect and that the built-in operators run entirely in the JVM."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, create_df
from yardmark.llm import queries
from yardmark.llm.__main__ import main
from yardmark.session import get_shared_dir


def write_data_folder(spark, data_dir, rows) -> str:
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(
        spark, "item_id long, text string", [(1, generate_text(900, 25))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    licence = generate_text(901, 9)
    footer = generate_text(902, 9)
    duplicate_text = generate_text(903, 80)
    clean_rows = [(n, generate_text(n, 60)) for n in range(20)]
    rows = [(n, f"{text}\n{licence}", f"site{n}") for n, text in clean_rows[:10]]
    rows += [(n, f"{text}\n{footer}", "blog") for n, text in clean_rows[10:]]
    rows += [(30 + n, duplicate_text, f"site{n}") for n in range(9)]
    rows += [
        (40, generate_text(3, 60) + " more", None),
        (41, f"{generate_text(41, 40)} {generate_text(900, 25)}", None),
        rows[5],
    ]
    rows += [(None, generate_text(42, 30), None), (43, "again and " * 50, None)]
    rows += [(50 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    shared_dir = Path(get_shared_dir(spark))
    existing_step_dirs = set(shared_dir.glob("step-*"))
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert len(set(shared_dir.glob("step-*")) - existing_step_dirs) == 1
    expected = [
        (0, f"{clean_rows[0][1]}\n{licence}"),
        *clean_rows[1:],
        (30, duplicate_text),
        (None, generate_text(42, 30)),
    ]
    assert_same_rows(result_df.where("n_tokens > 0").select("doc_id", "text"), expected)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.line_dedup,
        queries.benchmark_leaks,
        queries.chat_transcripts,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data_root, query
):
    plan = get_executed_plan(query(spark, f"{data_root}/sf0.001"))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_cli_runs_query_and_writes_output(spark, data_root, tmp_path):
    main(
        [
            "token_counts",
            "--data",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 200
