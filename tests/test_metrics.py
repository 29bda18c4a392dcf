"""Test decisions and metrics against hand-computed values, and approximations against NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskframe.errors import InputError
from riskframe.operators import bootstrap, cases, classification, ranking, review
from riskframe.operators.estimates import (
    NAMED_QUANTILES,
    estimate_distinct_keys,
    estimate_ranking_quality,
)
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.sketches import sketch_quantiles
from riskframe.plans import estimates, evaluation
from riskframe.session import temporary_settings
from riskframe.sources.schemas import HOLDOUT_SCORES, RAW_TABLES
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    run_reference_sql,
    read_arrow_table,
)

SCORES = [0.9, 0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.3, 0.2, 0.1]
LABELS = [1, 0, 1, 0, 0, 1, 0, 0, 0, 0]
MODEL = "model_name"


def make_scores_df(spark, labels, **scores_by_model):
    model_pdfs = [
        pd.DataFrame({MODEL: name, "actual_disputed": labels, "risk_score": scores})
        for name, scores in scores_by_model.items()
    ]
    return spark.createDataFrame(pd.concat(model_pdfs).reset_index(names="case_id"))


def reference_bootstrap_aucs(labels, scores, num_resamples=3_000):
    """Return n-out-of-n bootstrap AUCs. Inputs of equal length use the same resamples."""
    size = len(labels)
    weights = np.random.default_rng(5).multinomial(
        size, [1 / size] * size, num_resamples
    )
    positives = weights[:, labels == 1]
    negatives = weights[:, labels == 0]
    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    return (
        ((positives @ concordance) * negatives).sum(1)
        / positives.sum(1)
        / negatives.sum(1)
    )


def test_ties_at_cutoff_are_escalated_and_get_half_credit_in_auc(spark):
    decisions_df = review.decide_by_budget(
        make_scores_df(spark, LABELS, A=SCORES), [MODEL]
    )
    assert {row.cutoff for row in decisions_df.collect()} == {0.9}
    assert_same_rows(
        review.review_metrics(decisions_df),
        [(10, 3, 2, 1, 0.3, 1 / 2, 1 / 3, 5 / 3, 16 / 21, 67 / 126)],
    )


def test_cutoff_separates_adjacent_doubles(spark):
    scores_df = make_scores_df(spark, [0, 0], A=[0.5, math.nextafter(0.5, 1)])
    decisions_df = review.decide_by_budget(scores_df, [MODEL], Fraction(9, 10))
    assert_same_rows(
        decisions_df.select("case_id", "decision"), [(0, "resolve"), (1, "escalate")]
    )
    assert review.review_queues(scores_df, [MODEL], Fraction(9, 10)).count() == 1


@pytest.mark.parametrize("share", [0.1, Fraction(1, 1_000), 1])
def test_cutoff_is_exact_for_large_input(spark, as_if_large, share):
    scores = np.random.default_rng(6).random(20_000)
    model_scores = {"distinct": scores, "tied": scores.round(1)}
    decisions_pdf = review.decide_by_budget(
        make_scores_df(spark, 0, **model_scores), [MODEL], share
    ).toPandas()
    for name, model_pdf in decisions_pdf.groupby(MODEL):
        cutoff = np.quantile(model_scores[name], float(1 - share))
        assert list(set(model_pdf.cutoff)) == pytest.approx([cutoff], rel=1e-12)
        assert (
            (model_pdf.decision == "escalate") == (model_pdf.risk_score >= cutoff)
        ).all()


@pytest.mark.parametrize("share", [0, 10])
def test_rejects_out_of_range_review_share(spark, share):
    with pytest.raises(InputError, match="review share"):
        review.review_queues(make_scores_df(spark, LABELS, A=SCORES), [MODEL], share)


def test_score_at_classification_threshold_predicts_no_dispute(spark):
    confusion_df = classification.confusion_matrix(
        make_scores_df(spark, LABELS, A=SCORES)
    )
    assert_same_rows(confusion_df, [(0, 0, 4), (0, 1, 3), (1, 0, 1), (1, 1, 2)])


def test_empty_audit_trail_yields_zero_counts_and_null_metrics(spark):
    schema = "case_id long, risk_score double, actual_disputed long, decision string"
    empty_df = create_small_dataframe(spark, [], schema)
    assert_same_rows(
        review.review_metrics(empty_df),
        [(0, 0, 0, 0, None, 0.0, 0.0, None, None, None)],
    )
    assert review.budget_curve(empty_df).isEmpty()
    assert review.review_metrics_by_flag(empty_df).isEmpty()
    assert cases.get_first_cases(empty_df).isEmpty()
    report_df = classification.classification_report(empty_df).drop("report_line")
    assert_same_rows(report_df, [(0.0, 0.0, 0.0, 0, 0.0)] * 4)


def test_single_case_is_reviewed_at_every_budget(spark):
    curve_df = review.budget_curve(make_scores_df(spark, [1], A=[0.3]))
    assert_same_rows(
        curve_df, [(budget, 0.3, 1, 1, 1.0, 1.0, 1.0) for budget in range(1, 101)]
    )


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(2)
    labels = (rng.random(500) < 0.25).astype(int)
    weak = rng.normal(labels * 0.3)
    return labels, {
        "A": weak,
        "tied": weak.round(),
        "strong": weak + labels,
        "copy": weak,
    }


def test_bootstrap_matches_reference_resampling(spark, sample):
    labels, model_scores = sample
    for row in bootstrap.auc_interval(
        make_scores_df(spark, labels, **model_scores), MODEL
    ).collect():
        aucs = reference_bootstrap_aucs(labels, model_scores[row.model_name])
        assert (row.cases, row.resamples_used) == (500, 1_000)
        assert row.roc_auc == pytest.approx(
            pairwise_auc(labels, model_scores[row.model_name])
        )
        assert row.auc_mean == pytest.approx(aucs.mean(), abs=0.2 * aucs.std())
        bounds = np.percentile(aucs, [2.5, 97.5])
        assert [row.auc_lower, row.auc_upper] == pytest.approx(
            bounds, abs=0.5 * aucs.std()
        )


def test_bootstrap_is_unchanged_when_ties_span_arrow_batches(spark, sample):
    scores_df = make_scores_df(spark, sample[0], **sample[1])
    expected = bootstrap.bootstrap_aucs(scores_df, [MODEL], resamples=20).toArrow()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual = bootstrap.bootstrap_aucs(
            scores_df.repartition(3), [MODEL], resamples=20
        ).toArrow()
    assert_same_rows(actual, expected, tolerance=0)


def test_paired_auc_gain_uses_same_resamples_for_both_models(spark, sample):
    labels, model_scores = sample
    rows = bootstrap.auc_gain_interval(
        make_scores_df(spark, labels, **model_scores), MODEL, "A"
    ).collect()
    by_model = {row.model_name: row for row in rows}
    assert by_model["copy"][-3:] == (0.0, 0.0, "same")
    assert by_model["strong"].verdict == "better"
    gains = reference_bootstrap_aucs(
        labels, model_scores["tied"]
    ) - reference_bootstrap_aucs(labels, model_scores["A"])
    bounds = np.percentile(gains, [2.5, 97.5])
    assert by_model["tied"][-3:-1] == pytest.approx(bounds, abs=0.5 * gains.std())


def test_confidence_interval_is_null_for_single_class_labels(spark, odd):
    rows = evaluation.bootstrap_auc_interval(spark, odd).collect()
    intervals = {row.model_name: row for row in rows}
    assert intervals["no disputes"][1:] == (11, None, 0, None, None, None)
    gains = {
        row.model_name: row
        for row in evaluation.paired_auc_difference(spark, odd).collect()
    }
    assert set(gains) == set(intervals) - {"A"}
    assert gains["single"][1:] == (1, None, None, None, None, None)


def test_approx_ranking_metrics_handle_tied_clustered_and_well_separated_scores(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(60_000) < 0.3).astype(int)
    signal = rng.normal(labels * 0.5)
    model_scores = {
        "tied": np.where(rng.random(60_000) < 0.45, 0.0, signal),
        "crowded": 0.5 + signal * 1e-12,
        "sharp": signal + 3 * labels,
    }
    scores_df = make_scores_df(spark, labels, **model_scores)
    exact_by_model = {
        row.model_name: row
        for row in ranking.ranking_quality(scores_df, [MODEL]).collect()
    }
    for actual in estimate_ranking_quality(scores_df, [MODEL]).collect():
        expected = exact_by_model.pop(actual.model_name)
        assert actual[:4] == expected[:4]
        assert actual.roc_auc == pytest.approx(expected.roc_auc, abs=0.001)
        assert actual.average_precision == pytest.approx(
            expected.average_precision, abs=0.005
        )
    assert not exact_by_model


def test_approx_ranking_metrics_are_exact_for_few_positives(spark, odd, as_if_large):
    expected = run_reference_sql("rank_models", odd).drop_columns("position")
    assert_same_rows(estimates.approx_roc_auc(spark, odd), expected)


def is_near_quantile(estimate, values, share):
    tolerance = 0.001 + 2 / len(values)
    lower, upper = np.quantile(
        values, np.clip([share - tolerance, share + tolerance], 0, 1)
    )
    return lower <= estimate <= upper


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approx_quantiles_and_cutoffs_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    joined_pdf = run_reference_sql("build_joined_dataset", input_dir).to_pandas()
    rows = estimates.approx_feature_quantiles(spark, input_dir).collect()
    assert len(rows) == 30
    for feature, quantile_name, count, estimate in rows:
        values = joined_pdf[feature].dropna()
        assert count == len(values)
        probability = NAMED_QUANTILES[quantile_name]
        assert (
            is_near_quantile(estimate, values, probability)
            if count
            else estimate is None
        )

    scores_by_model = (
        read_arrow_table(input_dir, HOLDOUT_SCORES).to_pandas().groupby(MODEL)
    )
    for row in estimates.approx_review_cutoff(spark, input_dir).collect():
        model_pdf = scores_by_model.get_group(row.model_name)
        escalated_labels = model_pdf.actual_disputed[model_pdf.risk_score >= row.cutoff]
        assert is_near_quantile(row.cutoff, model_pdf.risk_score, 0.9)
        assert row.cases == len(model_pdf)
        assert (row.escalated, row.caught) == (
            len(escalated_labels),
            sum(escalated_labels),
        )


def test_sketch_merge_is_weighted_by_shard_size(spark):
    skewed_df = spark.range(200_000, numPartitions=130).where(
        "id < 100000 or id % 10 = 0"
    )
    values_df = skewed_df.selectExpr("'all' as part", "double(id) as value")
    (row,) = sketch_quantiles(values_df, ["part"], "value", [0.5, 0.95]).collect()
    assert row.value_count == 110_000
    values = values_df.toPandas().value
    assert all(map(is_near_quantile, row.quantiles, [values] * 2, [0.5, 0.95]))


def test_approx_key_counts_are_within_tolerance(spark, small):
    tables = {
        spec.name: read_arrow_table(small, spec).to_pandas() for spec in RAW_TABLES
    }
    rows = estimates.approx_key_counts(spark, small).collect()
    assert len(rows) == 8
    for key_name, row_count, null_count, estimate in rows:
        table, column = key_name.split(".")
        values = tables[table][column]
        assert (row_count, null_count) == (len(values), values.isna().sum())
        assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_approx_distinct_count_ignores_duplicates(spark):
    ids_df = spark.range(50_000)
    tables = {
        "once": ids_df,
        "twice": ids_df.union(ids_df).repartition(3),
        "none": ids_df.limit(0),
    }
    distinct_counts = {
        row[0]: row[-1] for row in estimate_distinct_keys(tables).collect()
    }
    assert distinct_counts["once.id"] == distinct_counts["twice.id"]
    assert distinct_counts["none.id"] == 0
