"""Score payments as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.models.risk_model import RiskModel
from riskframe.operators.joins import prefilter_by_batch_keys
from riskframe.operators.labels import left_join_orders
from riskframe.plans.scoring import resolve_model
from riskframe.sources.inputs import Source
from riskframe.sources.schemas import CUTOFF, DECISION, SCORE, TRANSACTIONS
from riskframe.sources.workspace import Output
from riskframe.streaming.runner import StreamJob


def score_payment_batch(
    model: RiskModel, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Score a batch of payments and return its audit rows without shuffling unreferenced orders."""
    batch_orders = prefilter_by_batch_keys(
        model.order_inputs(orders), "order_id", payments, "canonical_order_id"
    )
    return model.decide(left_join_orders(payments, batch_orders))


def stream_score_transactions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    model: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Score incoming payments with the saved model, appending each decision to an audit trail."""
    job = StreamJob.of("scoring", spark, source, output, files_per_batch, poll_seconds)
    risk_model = resolve_model(job.inputs, model)
    audit_log = job.log("decisions")

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        audit_log.append(
            score_payment_batch(risk_model, payments, job.inputs.orders()), batch_id
        )

    job.run(process_batch, job.arrivals(TRANSACTIONS))
    cutoff = col(CUTOFF).alias("review_cutoff")
    return audit_log.read().select(
        "transaction_id", "order_id", "model_id", SCORE, cutoff, DECISION
    )
