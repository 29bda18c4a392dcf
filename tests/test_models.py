"""Test fitted models with a reference solver, synthetic signals and save/load round trips."""

import numpy as np
import pandas as pd
import pytest

from riskframe.errors import FitError
from riskframe.models.claims import ClaimModel
from riskframe.models.logistic import LogisticTrainer
from riskframe.models.risk_model import RiskModel
from riskframe.models.training import train
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.splits import is_test, is_training, stratified_split
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans import experiments, features, flows, scoring, training
from riskframe.session import temporary_settings
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import (
    CATEGORICAL_FEATURES,
    DISPUTES,
    ORDERS,
    RAW_NUMERIC_FEATURES,
    ROW_IDS,
    TRANSACTIONS,
)
from riskframe.sources.workspace import Workspace
from tests.support import assert_same_rows, pairwise_auc, run_reference_sql, write_table


def fit_reference_logistic(feature_matrix, labels):
    """Minimise class-balanced log loss + 0.5 * ||w||^2 and return [*coefficients, intercept]."""
    design = np.column_stack([np.asarray(feature_matrix, float), np.ones(len(labels))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ solution
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + penalty
        solution -= np.linalg.solve(hessian, gradient)
    return solution


@pytest.fixture(scope="module")
def trained(spark, tiny, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")))
    return workspace, training.train_risk_model(spark, tiny, workspace)


def test_production_fit_matches_reference_solver(spark, odd):
    joined_df, encoding = training.prepare_training_data(
        *Inputs(spark, odd).raw_tables()
    )
    result = train(encoding.index(joined_df), encoding)
    train_pdf = encoding.vocabulary.expand(result.rows.where(is_training())).toPandas()
    fit = result.fit
    feature_cols = [*result.fill_values, *encoding.vocabulary.columns]
    expected = fit_reference_logistic(
        train_pdf[feature_cols], train_pdf.actual_disputed.to_numpy()
    )
    assert [*fit.coefficients.values(), fit.intercept] == pytest.approx(
        expected, abs=1e-5
    )
    assert fit.converged and fit.iterations < 15


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_standardised_coefficients_match_reference_solver(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    joined_pdf = run_reference_sql("build_joined_dataset", input_dir).to_pandas()
    numeric_pdf = joined_pdf[list(RAW_NUMERIC_FEATURES)]
    categorical_pdf = joined_pdf[list(CATEGORICAL_FEATURES)]
    one_hot_pdf = pd.get_dummies(
        categorical_pdf.mask(categorical_pdf == "nan"), dummy_na=True
    )
    matrix = pd.concat(
        [numeric_pdf.fillna(numeric_pdf.median()).fillna(0), one_hot_pdf], axis=1
    ).astype(float)
    scales = matrix.std(ddof=0).mask(matrix.nunique() == 1, 1)
    solution = fit_reference_logistic(
        (matrix - matrix.mean()) / scales, joined_pdf.is_disputed.to_numpy()
    )
    expected = zip(
        [*matrix, "intercept"],
        [*matrix.mean(), None],
        [*scales, None],
        solution,
        np.exp(solution),
    )
    result_df = experiments.fit_logistic_coefficients(spark, input_dir, str(tmp_path))
    assert_same_rows(result_df, expected, tolerance=1e-5)
    report_df = Workspace(spark, str(tmp_path)).report(
        "logistic_coefficients", "convergence"
    )
    assert report_df.first().converged


@pytest.mark.parametrize(
    "column",
    [
        "label * 2.0 - 1",
        "if(id = 0, 1e9, id % 7)",
        "1e7 + id % 5",
        "id % 3 * 1e-9",
        "5.0",
    ],
    ids=["separable", "outlier", "far from zero", "tiny", "constant"],
)
def test_fit_converges_on_ill_conditioned_features(spark, column):
    labelled_df = spark.range(400).selectExpr("id", "int(id % 10 < 2) as label")
    df = labelled_df.selectExpr("label", f"double({column}) as x")
    fit = LogisticTrainer(df, ["x"], "label").fit(standardize=False, max_iterations=100)
    pdf = df.withColumn("chance", fit.probability()).toPandas()
    centred_pdf = pdf[["x"]] - pdf.x.median()
    slope, intercept = fit_reference_logistic(centred_pdf, pdf.label.to_numpy())
    assert fit.converged
    expected = 1 / (1 + np.exp(-slope * centred_pdf.x - intercept))
    assert list(pdf.chance) == pytest.approx(list(expected), abs=1e-4)


def test_fit_converges_with_extreme_class_imbalance(spark):
    rng = np.random.default_rng(3)
    labels = (np.arange(100_000) < 5).astype(int)
    columns = {"x": rng.normal(labels), "z": rng.random(len(labels))}
    pdf = pd.DataFrame({"label": labels, **columns})
    fit = LogisticTrainer(spark.createDataFrame(pdf), ["x", "z"], "label").fit(
        False, 25
    )
    expected = fit_reference_logistic(pdf[["x", "z"]], labels)
    assert [*fit.coefficients.values(), fit.intercept] == pytest.approx(
        expected, abs=1e-5
    )


def test_fit_falls_back_to_line_search_when_newton_steps_overshoot(spark):
    rows = [(1644, 382, 1), (22, 0, 1), (7, 53, 0), (0, 24, 0), (27, 60, 0), (0, 1, 0)]
    df = create_small_dataframe(spark, rows, "a int, b int, is_disputed int")
    fit = LogisticTrainer(df, ["a", "b"]).fit(standardize=False, max_iterations=1_000)
    pdf = df.withColumn("chance", fit.probability()).toPandas()
    residuals = (pdf.chance - pdf.is_disputed) * pdf.is_disputed.map({1: 1.5, 0: 0.75})
    gradient = [
        residuals.sum(),
        *(residuals @ pdf[name] + fit.coefficients[name] for name in "ab"),
    ]
    assert fit.converged
    assert gradient == pytest.approx([0, 0, 0], abs=1e-4)


def test_fit_together_matches_reference_solver_for_each_model(spark):
    df = spark.range(600).selectExpr(
        "double(id % 7) as a",
        "double(id % 11) as b",
        "string(id % 3) as kind",
        "int(id % 7 + id % 3 + id % 5 > 8) as is_disputed",
    )
    vocabulary = Vocabulary({"kind": ["0", "1", "2"]})
    trainer = LogisticTrainer(vocabulary.index(df), ["a", "b"], vocabulary=vocabulary)
    model_specs = [(["a"], True), (["b"], False), (["b", "a"], True)]
    encoded_pdf = vocabulary.encode(df).toPandas()
    for (numeric_cols, use_one_hot), fit in zip(
        model_specs, trainer.fit_together(False, 50, model_specs)
    ):
        feature_cols = numeric_cols + (vocabulary.names if use_one_hot else [])
        expected = fit_reference_logistic(
            encoded_pdf[feature_cols], encoded_pdf.is_disputed.to_numpy()
        )
        assert fit.converged and list(fit.coefficients) == feature_cols
        assert [*fit.coefficients.values(), fit.intercept] == pytest.approx(
            expected, abs=1e-6
        )


def test_rejects_single_class_training_data(spark):
    with pytest.raises(FitError, match="is_disputed = 1"):
        LogisticTrainer(spark.range(9).selectExpr("id", "0 as is_disputed"), ["id"])


def test_top_risk_decile_of_holdout_is_escalated_and_logged(trained):
    workspace, result_df = trained
    pdf = result_df.toPandas()
    holdout_pdf = pdf[pdf.split == "test"]
    assert (
        pdf[pdf.split == "train"][["risk_score", "cutoff", "decision"]]
        .isna()
        .all(axis=None)
    )
    assert list(set(holdout_pdf.cutoff)) == pytest.approx(
        [holdout_pdf.risk_score.quantile(0.9)]
    )
    assert (
        (holdout_pdf.decision == "escalate")
        == (holdout_pdf.risk_score >= holdout_pdf.cutoff)
    ).all()

    audit_df = workspace.load("audit_trail")
    expected_df = result_df.where(is_test()).drop("split")
    assert_same_rows(audit_df.select(expected_df.columns), expected_df)
    cases_pdf = audit_df.drop(*ROW_IDS).toPandas()
    assert cases_pdf.case_id.is_unique and cases_pdf.notna().all(axis=None)
    auc = pairwise_auc(holdout_pdf.actual_disputed, holdout_pdf.risk_score)
    assert workspace.report("training", "ranking").first().roc_auc == pytest.approx(auc)


def test_training_reports_are_computed_on_holdout(trained):
    workspace, result_df = trained
    holdout_pdf = result_df.where(is_test()).toPandas()
    actual = holdout_pdf.actual_disputed == 1
    predicted = holdout_pdf.risk_score > 0.5
    expected_counts = [
        int(((actual == a) & (predicted == p)).sum()) for a in (0, 1) for p in (0, 1)
    ]
    confusion_rows = sorted(workspace.report("training", "confusion").collect())
    assert [row.cases for row in confusion_rows] == expected_counts
    class_rows = workspace.report("training", "classes").collect()
    (disputed_row,) = (row for row in class_rows if row.report_line == "disputed")
    assert disputed_row[1:3] == pytest.approx(
        (expected_counts[3] / predicted.sum(), expected_counts[3] / actual.sum())
    )


def test_case_ids_are_independent_of_partitioning(spark, tiny, trained, tmp_path):
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": "9k",
        "spark.sql.shuffle.partitions": "3",
    }
    with temporary_settings(
        spark, {**partition_settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        training.train_risk_model(spark, tiny, str(tmp_path))
    audit_dfs = (
        workspace.load("audit_trail")
        for workspace in (trained[0], Workspace(spark, str(tmp_path)))
    )
    assert_same_rows(
        *(df.select("case_id", *ROW_IDS, "payment_value") for df in audit_dfs)
    )


def test_high_cardinality_categorical_feature_end_to_end(spark, tmp_path):
    # The categories are synthetic, and every seventh one is always disputed.
    join_keys = [
        {"transaction_id": index, "canonical_order_id": index} for index in range(5_000)
    ]
    values = [
        {"payment_type": f"kind {n}", "payment_value": n % 50 + 0.5}
        for n in range(5_000)
    ]
    write_table(
        tmp_path,
        TRANSACTIONS,
        [keys | fields for keys, fields in zip(join_keys, values)],
    )
    write_table(tmp_path, ORDERS, [{"order_id": 1}])
    write_table(tmp_path, DISPUTES, join_keys[::7])
    workspace = Workspace(spark, str(tmp_path / "out"))
    result_pdf = training.train_risk_model(spark, str(tmp_path), workspace).toPandas()
    columns = workspace.load("features").columns
    assert sum(name.startswith("payment_type_") for name in columns) == 5_001

    inputs = Inputs(spark, str(tmp_path))
    model, payments_df = scoring.load_model_and_payments(
        inputs, workspace.location("model")
    )
    scores_pdf = (
        model.score(payments_df).select("transaction_id", "risk_score").toPandas()
    )
    joined_pdf = result_pdf.merge(
        scores_pdf, on="transaction_id", suffixes=("", "_again")
    )
    holdout_pdf = joined_pdf[joined_pdf.split == "test"]
    train_pdf = joined_pdf[joined_pdf.split == "train"]
    assert len(holdout_pdf) == 1_000 and list(holdout_pdf.risk_score) == list(
        holdout_pdf.risk_score_again
    )
    # At the optimum, a one-hot feature set in only one row has coefficient weight * (label - score).
    weights = len(train_pdf) / (
        2 * train_pdf.groupby("actual_disputed").split.transform("size")
    )
    actual = [
        model.coefficients[f"payment_type_kind {index}"]
        for index in train_pdf.transaction_id
    ]
    expected = weights * (train_pdf.actual_disputed - train_pdf.risk_score_again)
    assert actual == pytest.approx(list(expected), abs=1e-6)


def test_reloaded_model_reproduces_scores_and_decisions(spark, tiny, trained):
    rescored_pdf = training.reload_and_rescore(spark, tiny).toPandas()
    assert (rescored_pdf.trained_score == rescored_pdf.reloaded_score).all()
    holdout_pdf = trained[1].where(is_test()).toPandas()
    unique_pdf = rescored_pdf.drop_duplicates(list(ROW_IDS), keep=False)
    joined_pdf = holdout_pdf.merge(unique_pdf, on=list(ROW_IDS))
    assert len(joined_pdf) > 0.9 * len(holdout_pdf)
    assert list(joined_pdf.reloaded_score) == pytest.approx(
        list(joined_pdf.risk_score), abs=1e-9
    )
    assert list(joined_pdf.decision_x) == list(joined_pdf.decision_y)


def test_model_with_unusual_category_names_round_trips(spark, odd):
    rescored_pdf = training.reload_and_rescore(spark, odd).toPandas()
    assert len(rescored_pdf) == run_reference_sql("build_joined_dataset", odd).num_rows
    assert (rescored_pdf.trained_score == rescored_pdf.reloaded_score).all()


def test_scores_raw_payments_from_saved_model_path(spark, tiny, trained):
    workspace, result_df = trained
    decisions_df = scoring.score_transactions(
        spark, tiny, model=workspace.location("model")
    )
    columns = ["transaction_id", "order_id", "risk_score", "decision"]
    assert (
        result_df.where(is_test())
        .select(columns)
        .subtract(decisions_df.select(columns))
        .isEmpty()
    )


def test_top_coefficients_match_largest_signed_values_in_saved_model(
    spark, tiny, trained
):
    coefficients = RiskModel.load(spark, trained[0].location("model")).coefficients
    top_rows = training.top_risk_coefficients(spark, tiny).collect()
    assert [row.position for row in top_rows] == list(range(1, 11))
    expected = sorted(coefficients.values(), reverse=True)[:10]
    assert [row.coefficient for row in top_rows] == pytest.approx(expected, abs=1e-7)
    assert [coefficients[row.feature] for row in top_rows] == pytest.approx(
        expected, abs=1e-7
    )


def test_leakage_counts_match_stratified_and_grouped_split_jobs(spark, tiny):
    by_scheme = {
        row.scheme: row for row in training.split_leakage_check(spark, tiny).collect()
    }
    joined_pdf = run_reference_sql("build_joined_dataset", tiny).to_pandas()
    order_id_lookup = joined_pdf.groupby("transaction_id").canonical_order_id.first()
    split_jobs = {
        "by_row": features.stratified_split,
        "by_order": features.order_grouped_split,
    }
    for scheme, job in split_jobs.items():
        pdf = job(spark, tiny).toPandas()
        split_counts = pdf.split.value_counts()
        shared_orders = (
            pdf.groupby(pdf.transaction_id.map(order_id_lookup)).split.nunique() > 1
        ).sum()
        assert by_scheme[scheme][1:5] == (
            len(pdf),
            split_counts["train"],
            split_counts["test"],
            shared_orders,
        )
    assert by_scheme["by_row"].shared_orders > by_scheme["by_order"].shared_orders == 0


def test_logistic_fit_encodes_input_once_across_iterations(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(600).selectExpr(
        "double(id % 7) as a", "int(id % 7 > id % 5) as is_disputed"
    )
    trainer = LogisticTrainer(df.mapInArrow(count_rows, df.schema), ["a"])
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rows_read_before = rows_read.value
    rdd_ids_before = set(get_cached_rdds())
    fit = trainer.fit(False, 100)
    assert fit.iterations > 2 and rows_read.value - rows_read_before == 600
    assert set(get_cached_rdds()) <= rdd_ids_before
    pdf = df.toPandas()
    expected = fit_reference_logistic(pdf[["a"]], pdf.is_disputed.to_numpy())
    assert [fit.coefficients["a"], fit.intercept] == pytest.approx(
        list(expected), abs=1e-6
    )


def test_random_forest_balances_classes_and_scores_only_holdout(spark, small):
    result_pdf = experiments.train_risk_forest(spark, small, trees=20).toPandas()
    assert (
        len(result_pdf) == run_reference_sql("attach_history_features", small).num_rows
    )
    assert (result_pdf.risk_score.notna() == (result_pdf.split == "test")).all()
    assert 0.4 < result_pdf.risk_score.mean() < 0.6


def test_claim_model_uses_full_text_and_is_case_insensitive(
    spark, data_folder, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    input_dir = str(data_folder / "sf0.1")
    result_pdf = experiments.classify_claim_outcome(
        spark, input_dir, workspace
    ).toPandas()
    assert result_pdf.loss_score.between(0, 1).all()
    assert ((result_pdf.split == "unlabelled") == result_pdf.lost.isna()).all()
    holdout_pdf = result_pdf[result_pdf.split == "test"]
    auc = pairwise_auc(holdout_pdf.lost, holdout_pdf.loss_score)
    assert auc > 0.75
    assert workspace.report(
        "claim_outcome", "ranking"
    ).first().roc_auc == pytest.approx(auc)
    assert workspace.report("claim_outcome", "convergence").first().converged

    # These claims are synthetic test data.
    filler = "the box " * 5_000
    evidence = "I have the stamped return receipt."
    texts = [evidence, f"  {evidence.upper()} ", None, "", filler, filler + evidence]
    model = ClaimModel.load(spark, workspace.location("claim_model"))
    scores = (
        model.score(create_small_dataframe(spark, zip(texts), "claim_text string"))
        .toPandas()
        .loss_score
    )
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert scores[5] > scores[4]


@pytest.mark.parametrize(
    ("outcomes", "expected"), [([], 0.5), ([1, 1], 1.0), ([0], 0.0)]
)
def test_claim_model_is_constant_without_both_classes(
    spark, tmp_path, outcomes, expected
):
    rows = [("text", lost) for lost in outcomes]
    claims_df = create_small_dataframe(spark, rows, "claim_text string, lost int")
    ClaimModel.fit(claims_df).save(spark, str(tmp_path))
    new_claims_df = create_small_dataframe(spark, [(None,)], "claim_text string")
    assert (
        ClaimModel.load(spark, str(tmp_path)).score(new_claims_df).first().loss_score
        == expected
    )


def test_model_metrics_are_in_expected_range_on_largest_dataset(
    spark, data_folder, tmp_path
):
    input_dir = str(data_folder / "sf0.1")
    summary = flows.run_core_flow(spark, input_dir, str(tmp_path)).first()
    assert (
        summary.test_rows >= 15_000
        and 0.56 < summary.roc_auc < 0.66
        and summary.review_lift > 1.2
    )
    for row in experiments.compare_risk_models(
        spark, input_dir, str(tmp_path)
    ).collect():
        assert (
            0.56 < row.roc_auc < 0.66
            if row.model_name in "ACEF"
            else row.roc_auc < 0.58
        )
