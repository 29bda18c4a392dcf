"""Jobs that apply a saved model to raw payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from riskframe.models.risk_model import TOP_FACTORS, RiskModel
from riskframe.operators.cases import assign_case_ids
from riskframe.operators.labels import flag_disputed_transactions, left_join_orders
from riskframe.operators.vocabulary import SLOTS
from riskframe.session import run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import ACTUAL, CUTOFF, DECISION, LABEL, SCORE
from riskframe.sources.scratch import scratch_scope
from riskframe.sources.workspace import Output, Workspace

DECISIONS = "decisions"


def resolve_model(inputs: Inputs, location: str | None) -> RiskModel:
    """Load the model from ``location`` if given, or the latest one from the input model tables."""
    return (
        RiskModel.load(inputs.spark, location)
        if location
        else RiskModel.from_tables(inputs)
    )


def load_model_and_payments(
    inputs: Inputs, location: str | None
) -> tuple[RiskModel, DataFrame]:
    """Return the resolved model and the payments joined with the order columns it requires."""
    model, transactions, orders = run_concurrently(
        inputs.spark,
        lambda: resolve_model(inputs, location),
        inputs.transactions,
        inputs.orders,
    )
    return model, left_join_orders(transactions, model.order_inputs(orders))


def score_transactions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score every payment with the saved model and its frozen cutoff, and save ``decisions``.

    The saved table includes the feature values used for scoring. A rerun overwrites it, so
    decisions are never duplicated.
    """
    risk_model, payments = load_model_and_payments(Inputs.of(spark, source), model)
    saved_df = Workspace.of(spark, output).save(DECISIONS, risk_model.decide(payments))
    return saved_df.select(
        "transaction_id", "order_id", "model_id", SCORE, "predicted", DECISION
    )


def case_contributing_factors(
    spark: SparkSession,
    source: Source,
    *,
    model: str | None = None,
    count: int = TOP_FACTORS,
) -> DataFrame:
    """Return the features that most increased the risk score of each escalated payment."""
    risk_model, payments = load_model_and_payments(Inputs.of(spark, source), model)
    return risk_model.explain(payments, count)


def review_payment_cases(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Build a case per scored payment with its outcome and top factors, and save ``review_cases``.

    The ``decisions`` table is rebuilt first and the cases are derived from it. Cases include the
    feature values used for scoring, and are numbered and stored by transaction id. They are the
    ``decision_trail`` input for ``look_up_case``, the reports and the review monitor.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    risk_model, payments = load_model_and_payments(inputs, model)
    decisions = workspace.save(DECISIONS, risk_model.decide(payments))
    factor_columns = {
        f"{prefix}_{index + 1}": get("_factors", index)[field]
        for index in range(TOP_FACTORS)
        for prefix, field in (("factor", "feature"), ("contribution", "contribution"))
    }
    with scratch_scope(spark):
        labelled_df = flag_disputed_transactions(decisions, inputs.disputes())
        cases = assign_case_ids(labelled_df.withColumnRenamed(LABEL, ACTUAL), decisions)
        cases = cases.withColumn(
            SLOTS, risk_model.encoding.vocabulary.slots_of(decisions)
        )
        explained_df = cases.withColumn("_factors", risk_model.factors()).withColumns(
            factor_columns
        )
        saved_df = workspace.save("review_cases", explained_df.drop(SLOTS, "_factors"))
    id_columns = ("case_id", "transaction_id", "order_id", "model_id")
    return saved_df.select(
        *id_columns,
        SCORE,
        col(CUTOFF).alias("review_cutoff"),
        DECISION,
        ACTUAL,
        *factor_columns,
    )
