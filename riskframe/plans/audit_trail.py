"""Jobs that read a saved audit trail without retraining models or modifying decisions."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import cases, review
from riskframe.operators.cases import PAGE_SIZE
from riskframe.operators.classification import classification_report
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import DECISION_TRAIL
from riskframe.sources.workspace import Output, Workspace

BUSINESS_METRICS = "business_metrics"


def _read_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    return Inputs.of(spark, source).read(DECISION_TRAIL)


def metrics_stage(
    inputs: Inputs, workspace: Workspace, reuse: bool = True
) -> DataFrame:
    """Return the audit trail's business metrics, computing and saving them if needed."""
    input_signatures = inputs.signatures(DECISION_TRAIL)
    if not (reuse and workspace.is_finished(BUSINESS_METRICS, input_signatures)):
        metrics = review.review_metrics(inputs.read(DECISION_TRAIL))
        summary = metrics.withColumnRenamed("cases", "total")
        workspace.finish(BUSINESS_METRICS, {"summary": summary}, input_signatures)
    return workspace.report(BUSINESS_METRICS, "summary")


def report_business_metrics(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report score ranking quality and the precision, recall and lift of review decisions."""
    return metrics_stage(
        Inputs.of(spark, source), Workspace.of(spark, output), reuse=False
    )


def decision_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the evaluated, escalated and automatically resolved cases."""
    return review.decision_counts(_read_audit_trail(spark, source))


def preview_audit_trail(
    spark: SparkSession, source: Source, *, count: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``count`` cases in wide format."""
    return cases.get_first_cases(_read_audit_trail(spark, source), count)


def browse_audit_cases(
    spark: SparkSession, source: Source, *, count: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``count`` cases in long format, with score, decision and actual outcome."""
    return cases.unpivot_case_features(preview_audit_trail(spark, source, count=count))


def look_up_case(
    spark: SparkSession,
    source: Source,
    *,
    case_id: int | None = None,
    transaction_id: str | None = None,
) -> DataFrame:
    """Look up cases by ``transaction_id`` or ``case_id`` and return them in long format.

    ``transaction_id`` takes precedence. If neither is given, returns the highest-risk case.
    """
    trail = _read_audit_trail(spark, source)
    if transaction_id is not None:
        return cases.unpivot_case_features(
            cases.find_payment_cases(trail, transaction_id)
        )
    case = (
        cases.find_riskiest_case(trail)
        if case_id is None
        else cases.find_case(trail, case_id)
    )
    return cases.unpivot_case_features(case)


def per_class_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report precision, recall, F1 and support per class at the 0.5 threshold, with averages."""
    return classification_report(_read_audit_trail(spark, source))


def review_budget_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Report the disputes captured at each review budget from 1% to 100% of cases."""
    return review.budget_curve(_read_audit_trail(spark, source))


def segment_review_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Report review metrics by payment, order and amount segment."""
    metrics = review.review_metrics_by_flag(_read_audit_trail(spark, source))
    return metrics.drop("dispute_rate", "average_precision")
