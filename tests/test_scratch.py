"""Tests that intermediate tables are deleted only after the dependent result is written."""

import pytest

from tallyhouse.scratch import releasing_scratch, get_shared_folder, stage, stage_result
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder
from tests.support import assert_rows


@pytest.fixture
def shared(spark):
    return Folder(spark, get_shared_folder(spark))


def test_nested_staging_keeps_only_final_result_and_existing_tables(spark, shared):
    existing = stage(spark.range(3))
    names_before = shared.names()

    def stage_doubled(df):
        return stage(df.selectExpr("id * 2 AS id"))

    result = stage_result(
        lambda: stage_doubled(stage_result(lambda: stage_doubled(existing)))
    )
    assert len(shared.names() ^ names_before) == 1
    assert_rows(result, [(0,), (4,), (8,)])
    assert_rows(existing, [(0,), (1,), (2,)])


def test_scratch_scope_deletes_tables_from_its_threads_and_keeps_existing_tables(
    spark, shared
):
    existing = stage(spark.range(1))
    names_before = shared.names()
    with releasing_scratch(spark):
        run_concurrently(
            spark,
            lambda: stage(existing),
            lambda: stage_result(lambda: stage(existing)),
        )
        assert len(shared.names() - names_before) == 2
    assert shared.names() == names_before
    assert_rows(existing, [(0,)])


def test_scratch_scope_keeps_tables_on_failure(spark):
    with pytest.raises(KeyError), releasing_scratch(spark):
        staged = stage(spark.range(1))
        raise KeyError
    with releasing_scratch(spark):
        stage(staged)
    assert_rows(staged, [(0,)])


def test_stage_result_keeps_intermediate_tables_on_failure(spark):
    staged = []

    def build_failing_query():
        staged.append(stage(spark.range(1)))
        return staged[0].selectExpr("1 DIV id AS quotient")

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        stage_result(build_failing_query)
    stage_result(lambda: spark.range(1))
    assert_rows(staged[0], [(0,)])
