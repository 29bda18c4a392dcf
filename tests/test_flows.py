"""Tests for the end-to-end jobs: saved outputs and resuming after a failure."""

import pytest
from pyspark.sql.functions import concat, lit

from riskframe.errors import InputError
from riskframe.models.risk_model import RiskModel
from riskframe.operators.labels import flag_disputed_transactions
from riskframe.plans import flows
from riskframe.plans.audit_trail import browse_audit_cases
from riskframe.plans.datasets import joined_stage
from riskframe.plans.scoring import case_contributing_factors
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import DISPUTES, ENTITY_IDS, RAW_TABLES, TRANSACTIONS
from riskframe.sources.tables import present_columns, write_files
from riskframe.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    list_files_recursive,
    append_table_file,
    run_reference_sql,
    stopped_before_finishing,
    read_arrow_table,
)

OUTPUTS = ("joined", "features", "model", "audit_trail")


def saved_versions(workspace, names=OUTPUTS):
    return [workspace.saved(name).location for name in names]


@pytest.fixture(scope="module")
def finished_flow(spark, tiny, tmp_path_factory):
    source = tmp_path_factory.mktemp("source")
    for spec in RAW_TABLES:
        append_table_file(source, spec.name, read_arrow_table(tiny, spec))
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("flow")))
    return (
        source,
        workspace,
        flows.run_core_flow(spark, str(source), workspace).toArrow(),
    )


def test_core_flow_reports_holdout_metrics(tiny, finished_flow):
    (row,) = finished_flow[2].to_pylist()
    classes = (
        run_reference_sql("class_weights", tiny).to_pandas().set_index("is_disputed")
    )
    assert row["joined_rows"] == classes.class_rows.sum()
    assert row["test_rows"] == classes.test_rows.sum()
    assert row["test_disputed"] == classes.test_rows[1]
    assert (
        row["feature_count"]
        == 10 + run_reference_sql("category_vocabulary", tiny).num_rows
    )
    assert row["reviewed"] >= row["test_rows"] // 10


def test_completed_flow_is_not_recomputed(spark, finished_flow):
    source, workspace, result = finished_flow
    files_before = list_files_recursive(workspace.folder)
    assert_same_rows(flows.run_core_flow(spark, str(source), workspace), result)
    assert list_files_recursive(workspace.folder) == files_before


def test_failed_flow_resumes_and_fresh_run_rebuilds_outputs(
    spark, tiny, finished_flow, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    expected = finished_flow[2]
    with stopped_before_finishing("reports/features"):
        flows.run_core_flow(spark, tiny, workspace)
    joined_version, incomplete_features_version = saved_versions(
        workspace, ["joined", "features"]
    )
    assert_same_rows(flows.run_core_flow(spark, tiny, workspace), expected)
    resumed_versions = saved_versions(workspace)
    assert (
        joined_version in resumed_versions
        and incomplete_features_version not in resumed_versions
    )

    assert_same_rows(flows.run_core_flow(spark, tiny, workspace, fresh=True), expected)
    assert not set(resumed_versions) & set(saved_versions(workspace))
    assert RiskModel.load(spark, workspace.location("model")).model_id == 2


def test_flow_supports_csv_with_string_ids_and_undeclared_numeric_features(
    spark, odd, tmp_path
):
    for spec, df in zip(RAW_TABLES, Inputs(spark, odd).raw_tables()):
        if spec is TRANSACTIONS:
            df = flag_disputed_transactions(df, Inputs(spark, odd).disputes())
            df = df.withColumnRenamed("is_disputed", "fraud.signal")
        ids = {
            name: concat(lit("id-"), name) for name in present_columns(df, ENTITY_IDS)
        }
        write_files(df.withColumns(ids), str(tmp_path / spec.export_name), "csv")
    inputs = Inputs(spark, str(tmp_path), text_ids=True)
    workspace = Workspace(spark, str(tmp_path / "out"), "csv")
    assert flows.run_core_flow(spark, inputs, workspace).first().roc_auc > 0.99
    factors = case_contributing_factors(
        spark, inputs, model=workspace.location("model"), count=1
    )
    assert set(factors.toPandas().feature) == {"fraud.signal"}
    assert not browse_audit_cases(spark, workspace.folder).isEmpty()


def test_invalid_input_fails_before_any_stage_runs(spark, tiny, tmp_path):
    inputs = Inputs(spark, tiny, {DISPUTES.name: f"{tiny}/risk_models.parquet"})
    with pytest.raises(InputError, match="payment_disputes lacks"):
        flows.run_core_flow(spark, inputs, str(tmp_path))
    assert not list_files_recursive(tmp_path)


def test_stage_is_recomputed_when_input_changes(spark, tiny, tmp_path):
    disputes = read_arrow_table(tiny, DISPUTES)
    inputs = Inputs(spark, tiny, {DISPUTES.name: str(tmp_path / "disputes.parquet")})
    workspace = Workspace(spark, str(tmp_path / "out"))
    counts = []
    for _ in range(2):
        append_table_file(tmp_path, "disputes", disputes)
        counts.append(
            joined_stage(inputs, workspace).read().where("is_disputed = 1").count()
        )
    assert counts[1] == 2 * counts[0]


def test_investigation_resumes_without_modifying_production_outputs(
    spark, tiny, finished_flow
):
    source, workspace, core_result = finished_flow
    production_versions = saved_versions(workspace)
    with stopped_before_finishing("merchant_history"):
        flows.run_investigation(spark, str(source), workspace)
    completed_outputs = [
        "reports/dispute_timing",
        "reports/dispute_target",
        "customer_history",
    ]
    versions_before_resume = saved_versions(workspace, completed_outputs)
    findings = flows.run_investigation(spark, str(source), workspace).first()
    assert saved_versions(workspace, completed_outputs) == versions_before_resume
    assert saved_versions(workspace) == production_versions

    def get_expected(name, column):
        return pytest.approx(run_reference_sql(name, tiny)[column][0].as_py())

    assert findings.after_share == get_expected("audit_dispute_timing", "after_share")
    assert findings.merchant_rate_std == get_expected(
        "audit_dispute_target", "merchant_rate_std"
    )
    assert findings.new_merchant_share == get_expected(
        "merchant_cold_start", "cold_start_share"
    )
    assert findings.review_lift == core_result["review_lift"][0].as_py()
    assert findings.auc_lower < findings.auc_forest < findings.auc_upper

    models = (
        workspace.report("model_comparison", "summary")
        .toPandas()
        .set_index("model_name")
    )
    base_count = 6 + run_reference_sql("category_vocabulary", tiny).num_rows - 4
    feature_counts = [
        base_count,
        8,
        base_count + 8,
        3,
        base_count + 11,
        base_count + 11,
    ]
    assert models.feature_count.to_dict() == dict(zip("ABCDEF", feature_counts))
    total_rows = run_reference_sql("attach_history_features", tiny).num_rows
    assert set(models.train_rows + models.test_rows) == {total_rows}
    assert list(models.dropna().index) == ["F"]
