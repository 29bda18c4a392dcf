"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from riskframe.operators.history import customer_history
from riskframe.operators.repeats import with_duplicate_index
from riskframe.plans import (
    audit_trail,
    audits,
    datasets,
    evaluation,
    features,
    history,
    scoring,
)
from riskframe.session import temporary_settings
from riskframe.sources.inputs import Inputs


@pytest.fixture
def plan_of(spark, tiny, capsys):
    def explain_job(job, **options):
        job(spark, tiny, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        history.attach_history_features,
        history.customer_history_point_in_time,
        history.history_leakage_audit,
        evaluation.threshold_curve,
        evaluation.merchant_review_queue,
        audit_trail.review_budget_curve,
        audits.broken_link_report,
        scoring.case_contributing_factors,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    plan_of, as_if_large, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", plan_of(job)
    )


def test_scans_prune_unused_columns(plan_of):
    schemas = set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of(audits.merchant_dispute_rates))
    )
    assert schemas == {
        "transaction_id:bigint,canonical_order_id:bigint",
        "transaction_id:bigint",
        "order_id:bigint,merchant_id:bigint",
    }


def test_salting_preserves_column_pruning(plan_of, as_if_large):
    plan = plan_of(features.order_grouped_split)
    assert "_left_piece" in plan
    assert not re.search("ReadSchema:.*(string|double|timestamp)", plan)


def test_case_lookup_filter_is_pushed_down(plan_of):
    assert "EqualTo(case_id,5)" in plan_of(audit_trail.look_up_case, case_id=5)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (datasets.order_values, 2),
        (scoring.case_contributing_factors, 2),
        (evaluation.merchant_review_queue, 1),
        (features.order_grouped_split, 4),
    ],
)
def test_shuffles_only_for_joins_and_windows(spark, plan_of, job, shuffles):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(re.findall(r"\(\d+\) Exchange", plan_of(job))) == shuffles


def test_skew_handling_does_not_recompute_upstream_join(
    spark, tiny, as_if_large, capsys
):
    transactions_df, orders_df, _ = Inputs(spark, tiny).raw_tables()
    customer_history(orders_df, transactions_df).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" not in plan and len(re.findall(r"\(\d+\) Exchange", plan)) == 3
    )


def test_duplicate_index_shuffles_only_duplicate_rows(spark, capsys):
    df = spark.range(100).selectExpr("least(id, 97) as key")
    indexed_df = with_duplicate_index(df, "copy", df.key)
    indexed_df.explain()
    unique_plan, duplicate_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unique_plan and "LeftSemi" in duplicate_plan
    assert sorted(row.copy for row in indexed_df.collect()) == [0] * 98 + [1, 2]
