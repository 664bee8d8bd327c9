"""Physical plan checks: native evaluation, pushed-down filters, pruned partitions."""

from __future__ import annotations

import os
import uuid

import pytest

from helpers import DATA_DIR
from quarry.jobs import JOBS
from quarry.plans import students
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInArrow", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_parse_reads_one_column_and_splits_once(spark):
    plan = plan_of(JOBS["state_monthly_means"](spark, os.path.join(DATA_DIR, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("split(value") == 1
    assert "PushedFilters: [IsNotNull(ctry), EqualTo(ctry,US), IsNotNull(state)" in plan


def test_post_lines_are_parsed_once(spark):
    plan = plan_of(JOBS["top_countries"](spark, os.path.join(DATA_DIR, "sf0.001")))
    assert plan.count("parseJson") == 1


def test_search_prunes_partitions_and_pushes_name_filters(spark, tables_small):
    table = students.read_student_table(spark, students.publish_from_tables(spark, tables_small))
    plan = plan_of(students.search_students(table, lname="Smith", sex="f"))
    assert "PartitionFilters: [isnotnull(sex" in plan and "(sex#" in plan
    assert "EqualTo(llname,smith)" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_terms_limit_rows_before_the_exchange(spark):
    plan = plan_of(JOBS["sentiment_top_terms_by_label"](spark,
                                                         os.path.join(DATA_DIR, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_readings_are_aggregated_before_the_catalog_join(spark):
    plan = plan_of(JOBS["state_monthly_means"](spark, os.path.join(DATA_DIR, "sf0.001")))
    join = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    first_partial = plan.rfind("partial_sum(UnscaledValue(temp")
    # Plans print from the root down: the per-station partial sum sits below the join.
    assert 0 <= join < first_partial
