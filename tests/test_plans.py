"""Test physical plan properties that determine cost on a cluster but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrame
from reelmart.jobs import JOB_GROUPS
from reelmart.models.facts import actors_of, shares_of
from reelmart.models.lineage import (
    ACTORS,
    CREDITS,
    DETAILS,
    POPULARITY,
    SCORES,
    STAGE_MODELS,
)
from reelmart.operators.merge import classify_merge
from reelmart.plans.layers import stage_export, build_unique_source
from reelmart.quality.declarations import CATALOGUE_TESTS
from reelmart.quality.testing import failure_counts
from reelmart.reports.rankings import top_titles_per_genre
from reelmart.sources.tables import read_current_export, read_table
from reelmart.storage.scratch import materialize_as_parquet
from tests.support import settings


@pytest.fixture
def plan_of(spark):
    """Return a function that renders a DataFrame's physical plan as if all of its inputs were large."""

    def get_physical_plan(df: DataFrame) -> str:
        large_input_conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1000,
        }
        with settings(spark, large_input_conf):
            return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan: str) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_title_stage_models_need_no_shuffle(spark, odd_dir, plan_of):
    export = read_current_export(spark, odd_dir)
    plans = {
        model: plan_of(model.build(export.raw_tables.get, export.run_at))
        for model in STAGE_MODELS
    }
    assert {model: count_shuffles(plan) for model, plan in plans.items()} == {
        DETAILS: 0,
        SCORES: 0,
        CREDITS: 1,
    }
    assert "In(role, [ACTOR,DIRECTOR])" in plans[CREDITS]


def test_share_fact_scans_four_columns_and_shuffles_only_partial_aggregates(
    spark, odd_dir, plan_of
):
    plan = plan_of(shares_of(read_current_export(spark, odd_dir)))
    assert get_scanned_columns(plan) == [["id", "title", "type", "genres"]]
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


def test_merge_adds_only_target_shuffle(spark, odd_dir, plan_of):
    source_df = actors_of(read_current_export(spark, odd_dir))
    merged_df = classify_merge(materialize_as_parquet(source_df), source_df, ACTORS.key)
    # Each input of the fact is pre-aggregated and then shuffled for the join. Counting the joined rows adds one more shuffle.
    assert (count_shuffles(plan_of(source_df)), count_shuffles(plan_of(merged_df))) == (
        5,
        6,
    )


@pytest.mark.parametrize("model", [ACTORS, POPULARITY], ids=lambda model: model.name)
def test_facts_do_not_broadcast_stage_tables_regardless_of_file_size(
    spark, warehouse, odd_dir, model
):
    export = read_current_export(spark, odd_dir)
    with warehouse.transaction() as tx:
        stage_export(tx, export)
        for df in (
            model.source_keys(tx.read, export.run_at),
            build_unique_source(tx, model, export.run_at),
        ):
            assert df.collect()
            assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_data_tests_scan_each_table_once_with_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(
        failure_counts(read_current_export(spark, odd_dir).raw_tables, CATALOGUE_TESTS)
    )
    assert get_scanned_columns(plan) == [
        ["id", "name", "role"],
        ["id", "title", "type", "release_year"],
    ]


def test_top_titles_apply_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(top_titles_per_genre(spark, odd_dir)),
    )


@pytest.mark.parametrize("job", JOB_GROUPS["Reports"] + JOB_GROUPS["Estimates"])
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin", plan_of(job(spark, odd_dir))
    )
