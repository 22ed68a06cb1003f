"""Test the structure of physical plans, which determines query cost at scale."""

import re

import pytest

from undersold.catalog import all_queries
from undersold.operators.joins import Dimension
from undersold.session import MAX_BROADCAST_BYTES, stage
from undersold.sources import html_tables

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_summary_shuffles_all_sales_once_without_python_udfs(
    spark, small_tables, plan_of
):
    plan = plan_of(QUERIES["regional_discount_summary"](spark, small_tables))
    history_window_subplan = plan.rpartition("Window [")[2]
    assert history_window_subplan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|Python|SinglePartition", plan
    )


def test_slicing_adds_no_scan_or_shuffle_of_all_sales(
    spark, small_tables, tiny_slices, plan_of
):
    plan = plan_of(QUERIES["regional_discount_summary"](spark, small_tables))
    history_window_subplan = plan.rpartition("Window [")[2]
    assert "_cut_points" in history_window_subplan
    assert history_window_subplan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet [transaction_id") == 1


def test_scan_prunes_unused_columns(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["sales_with_region"](spark, small_tables))
    assert "ReadSchema: struct<transaction_id:string,postcode:string>" in plan
    assert "Exchange hashpartitioning" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["deepest_discounts"](spark, small_tables))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize("name", ["hpi_index_slice", "html_first_table"])
def test_documents_are_parsed_once(spark, small_tables, plan_of, name, monkeypatch):
    def explain_and_stage(df, label):
        df.explain()
        return stage(df, label)

    monkeypatch.setattr(html_tables, "stage", explain_and_stage)
    assert plan_of(QUERIES[name](spark, small_tables)).count("MapInArrow") == 1


def test_dimension_over_broadcast_limit_uses_salted_join(
    spark, configure, tiny_slices, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = spark.range(300).selectExpr("least(id, 200) AS id")
    dimension = Dimension.measured(spark.range(300), ["id"])
    assert "SortMergeJoin" not in plan_of(dimension.join(fact_df))
    configure(MAX_BROADCAST_BYTES, dimension.size_bytes - 1)
    assert re.search(r"SortMergeJoin \[id#\w+, _salt", plan_of(dimension.join(fact_df)))
