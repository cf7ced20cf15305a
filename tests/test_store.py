from __future__ import annotations

import re
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from yardmark.functions.values import time_literal
from yardmark.schemas import AUDIT_COLUMNS, Table
from yardmark.session import (
    materialize,
    materialize_job,
    settings,
    get_shared_dir,
    new_scratch_path,
)
from yardmark.sources.files import HadoopDirectory, scan_parquet_prefix
from yardmark.sources.keyed_writes import (
    stage_aggregate_merge,
    stage_key_replacement,
    stage_upsert,
)
from yardmark.sources.store import ConcurrentChangeError, TableStore

SCORES = Table(
    "scores",
    {
        "id": "bigint",
        "name": "string",
        "season": "int",
        "points": "bigint",
        **AUDIT_COLUMNS,
    },
    id_column="id",
    natural_key=("name",),
    partition_by=("season",),
)
ROWS = [(1, "a", 2021, 10), (2, "b", 2022, 20), (3, "c", None, 30)]


def read_scores(store):
    return store.read(SCORES.name).drop(*AUDIT_COLUMNS)


@pytest.fixture
def filled(spark, store):
    store.replace(SCORES, create_df(spark, SCORES, ROWS))
    return store


def test_staged_rows_are_invisible_until_committed(spark, filled):
    change = filled.stage(SCORES, create_df(spark, SCORES, [(4, "d", 2022, 40)]))
    before_commit = read_scores(filled)
    filled.commit(change, progress={"reader": 7})
    assert_same_rows(before_commit, ROWS)
    reopened = TableStore(spark, filled.root)
    assert_same_rows(read_scores(reopened), [*ROWS, (4, "d", 2022, 40)])
    assert reopened.progress("reader") == 7


def test_table_can_be_replaced_by_query_on_itself(filled):
    filled.replace(SCORES, filled.read(SCORES.name).filter("points > 10"))
    assert_same_rows(read_scores(filled), ROWS[1:])


def test_log_version_stores_write_ranges_and_skips_uncommitted_write(spark, store):
    for n in range(5):
        change = TableStore(spark, store.root).stage("log", spark.range(n, n + 1))
        store.commit(*[change] * (n != 1))
    assert store.version("log").partitions == {"": [[1, 1], [3, 5]]}
    assert_same_rows(store.read("log"), [(0,), (2,), (3,), (4,)])


def test_failed_write_leaves_table_intact(filled):
    failing_df = filled.read(SCORES.name).withColumn(
        "points", F.expr("IF(id = 2, raise_error('lost'), points)")
    )
    with pytest.raises(Exception, match="lost"):
        filled.replace(SCORES, failing_df)
    assert_same_rows(read_scores(filled), ROWS)


def test_rewrite_of_stale_version_fails_entire_commit(spark, filled):
    rewrite = filled.stage_replacement(SCORES, create_df(spark, SCORES))
    filled.commit(filled.stage(SCORES, create_df(spark, SCORES, [(4, "d", 2022, 40)])))
    with pytest.raises(ConcurrentChangeError):
        filled.commit(filled.stage("other", spark.range(1)), rewrite)
    assert filled.tables() == [SCORES.name] and read_scores(filled).count() == 4


def test_empty_table_keeps_schema_and_missing_table_raises(store):
    store.create(SCORES)
    assert (
        dict(store.read(SCORES.name).dtypes) == SCORES.types
        and store.read(SCORES.name).isEmpty()
    )
    with pytest.raises(LookupError):
        store.read("missing")


def test_season_filter_prunes_partitions(filled):
    plan = get_executed_plan(filled.read(SCORES.name).filter("season = 2022"))
    assert "= 2022" in plan.split("PartitionFilters")[1].split("]")[0]


def test_store_can_be_copied_to_another_path(spark, filled, tmp_path):
    copied_store = TableStore(
        spark, str(shutil.copytree(filled.root, tmp_path / "copy"))
    )
    assert_same_rows(read_scores(copied_store), ROWS)
    assert all("/copy/" in path for path in copied_store.read(SCORES.name).inputFiles())


@pytest.mark.parametrize("partition_by", [[], ["season"]])
def test_upsert_does_not_modify_adopted_external_files(
    spark, store, tmp_path, partition_by
):
    export_dir = tmp_path / "an export"
    create_df(spark, SCORES, ROWS).write.partitionBy(*partition_by).parquet(
        str(export_dir)
    )
    original_files = {path: path.read_bytes() for path in export_dir.rglob("*.parquet")}
    store.commit(store.stage_adoption(SCORES, str(export_dir)))
    updates = create_df(spark, "name string, points bigint", [("a", 11)])
    store.commit(
        stage_upsert(
            store, SCORES, updates, ["points"], ["points"], time_literal(NOW)
        ).change
    )
    assert_same_rows(read_scores(store), [(1, "a", 2021, 11), *ROWS[1:]])
    assert {
        path: path.read_bytes() for path in export_dir.rglob("*.parquet")
    } == original_files


def test_keyed_writes_rewrite_only_affected_partitions(spark, filled):
    unaffected_files = {
        path for path in read_scores(filled).inputFiles() if "season=2022" not in path
    }
    updates = create_df(spark, SCORES, [(None, "b", 2022, 5)]).drop("id")

    def sum_points(df):
        return df.groupBy("name", "season").agg(
            F.max("id").alias("id"), F.sum("points").alias("points")
        )

    cases = [
        (
            lambda: stage_aggregate_merge(filled, SCORES, updates, sum_points),
            (2, "b", 2022, 25),
        ),
        (
            lambda: stage_upsert(
                filled, SCORES, updates, ["points"], ["points"], time_literal(NOW)
            ).change,
            (2, "b", 2022, 5),
        ),
        (
            lambda: stage_key_replacement(
                filled, SCORES, updates.select("name", "season"), updates
            ),
            (None, "b", 2022, 5),
        ),
    ]
    for stage_write, expected_row in cases:
        change = stage_write()
        filled.commit(change)
        assert change.replaced == {"season=2022"} and unaffected_files < set(
            read_scores(filled).inputFiles()
        )
        assert_same_rows(read_scores(filled), [ROWS[0], expected_row, ROWS[2]])


@pytest.mark.parametrize("broadcasts, shuffles", [("10m", 0), ("-1", 1)])
def test_upsert_matches_across_partitions_with_at_most_one_shuffle(
    spark, filled, monkeypatch, broadcasts, shuffles
):
    plans, original_stage = [], TableStore.stage

    def spy_stage(store, table, rows, clustered=False):
        plans.append((rows._jdf.queryExecution().executedPlan().toString(), clustered))
        return original_stage(store, table, rows, clustered)

    monkeypatch.setattr(TableStore, "stage", spy_stage)
    updates = create_df(
        spark, "name string, season int, points bigint", [("a", 2022, 11)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        change = stage_upsert(
            filled, SCORES, updates, ["points"], ["points"], time_literal(NOW)
        ).change
    ((plan, clustered),) = plans
    assert (
        clustered
        and len(re.findall(r"\bExchange", plan.split("FileScan parquet")[0]))
        == shuffles
    )
    assert change.replaced == set(change.added.partitions) == {"season=2021"}


def test_ids_increase_across_successive_upserts(spark, filled):
    for name in ("d", "a", None, None):
        updates = create_df(spark, "name string, points bigint", [(name, 1)])
        filled.commit(
            stage_upsert(
                filled, SCORES, updates, ["points"], ["points"], time_literal(NOW)
            ).change
        )
    ids = dict(collect_tuples(read_scores(filled), "name", "id"))
    assert (
        read_scores(filled).count() == 5 and ids["a"] == 1 and 3 < ids["d"] < ids[None]
    )


def test_prefix_scan_recursively_reads_only_parquet_files(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "feed" / "monday"))
    spark.range(2, 3).write.parquet(str(tmp_path / "feed" / "late" / "tuesday"))
    (tmp_path / "feed" / "notes.txt").write_text("not Parquet")
    (tmp_path / "empty").mkdir()
    assert_same_rows(
        scan_parquet_prefix(spark, str(tmp_path / "feed"), "id bigint"),
        [(0,), (1,), (2,)],
    )
    for name in ("empty", "missing"):
        empty_df = scan_parquet_prefix(spark, str(tmp_path / name), "id bigint")
        assert empty_df.dtypes == [("id", "bigint")] and empty_df.isEmpty()


def test_scratch_paths_use_checkpoint_dir_and_cluster_requires_it(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_materialize_deletes_superseded_intermediate_but_not_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first = materialize(input_df, superseding=input_df)
    second = materialize(first, superseding=first)
    assert [
        HadoopDirectory(spark, df.inputFiles()[0]).exists()
        for df in (input_df, first, second)
    ] == [True, False, True]
    assert second.count() == 3


def test_materialize_job_deletes_only_its_own_intermediates(spark):
    upstream_df = materialize(spark.range(3))
    intermediates = []

    def run_job():
        intermediates.append(materialize(upstream_df.filter("id > 0")))
        intermediates.append(materialize_job(lambda: intermediates[0].filter("id > 1")))
        return intermediates[0].union(intermediates[1])

    result = materialize_job(run_job)
    files_exist = [
        HadoopDirectory(spark, df.inputFiles()[0]).exists()
        for df in (upstream_df, *intermediates, result)
    ]
    assert files_exist == [True, False, False, True]
    assert sorted(row.id for row in result.collect()) == [1, 2, 2]
