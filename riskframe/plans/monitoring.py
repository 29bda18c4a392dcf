"""Model monitoring jobs: out-of-time validation, backtesting and feature drift."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from riskframe.functions.columns import (
    double_array_literal,
    timestamp_ntz_literal,
    quoted,
)
from riskframe.models.risk_model import RiskModel
from riskframe.models.training import train
from riskframe.operators.drift import population_stability
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.labels import (
    flag_disputed_transactions,
    join_and_label,
    left_join_orders,
)
from riskframe.operators.ranking import is_positive
from riskframe.operators.review import (
    ESCALATE,
    REVIEW_SHARE,
    decide_by_budget,
    decision_at,
    review_metrics,
)
from riskframe.operators.splits import SPLIT, TRAIN
from riskframe.plans.scoring import load_model_and_payments
from riskframe.plans.training import prepare_training_data
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    ACTUAL,
    CUTOFF,
    DECISION,
    LABEL,
    OPENED_AT,
    PURCHASED_AT,
    SCORE,
)
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Output, Workspace

PERIOD_END = "2025-01-01"

_MONTH = "purchase_month"
_REVIEW_METRIC_COLUMNS = (
    "reviewed",
    "caught",
    "review_precision",
    "review_recall",
    "review_lift",
    "roc_auc",
)


def _purchase_month() -> Column:
    return trunc(col(PURCHASED_AT).cast("date"), "month")


def _mark_all_as_training(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SPLIT, lit(TRAIN))


def out_of_time_validation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    train_before: str = PERIOD_END,
    review_share: Fraction = REVIEW_SHARE,
) -> DataFrame:
    """Train as of ``train_before``, and evaluate ranking and review lift for each later month.

    The model, medians, buckets and vocabulary are fitted only on earlier purchases, labelled by
    the disputes opened by then. Each month has its own cutoff. Saves ``out_of_time_validation``.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    transactions, orders, disputes = inputs.raw_tables()
    in_train_period = col(PURCHASED_AT) < timestamp_ntz_literal(train_before)
    with scratch_scope(spark):
        known_disputes = disputes.filter(
            col(OPENED_AT) < timestamp_ntz_literal(train_before)
        )
        train_df, encoding = prepare_training_data(
            transactions, orders, known_disputes, in_train_period
        )
        training = train(
            encoding.index(train_df), encoding, split=_mark_all_as_training
        )
        train_counts = training.rows.agg(count("*"), count_if(is_positive())).first()

        test_df = join_and_label(
            transactions, orders, disputes, train_df.columns
        ).filter(~in_train_period)
        scored = training.with_cutoff(model_id=0, cutoff=1.0).score(test_df)
        cases = scored.select(
            _purchase_month().alias(_MONTH), col(LABEL).alias(ACTUAL), SCORE
        )
        decisions = decide_by_budget(materialize(cases), [_MONTH], review_share)
        monthly_metrics = review_metrics(decisions, [_MONTH, CUTOFF]).select(
            _MONTH,
            lit(train_counts[0]).cast("bigint").alias("train_rows"),
            lit(train_counts[1]).cast("bigint").alias("train_disputed"),
            col("cases").alias("total"),
            "disputed",
            "dispute_rate",
            CUTOFF,
            *_REVIEW_METRIC_COLUMNS,
            "average_precision",
        )
        return workspace.save("out_of_time_validation", monthly_metrics).orderBy(_MONTH)


def backtest_saved_models(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest every saved model on all payments, evaluating its decisions against actual disputes.

    The last four columns count the rows, and the disputed ones among them, that a model swaps
    into or out of review relative to the active model. Nothing is refitted or saved.
    """
    inputs = Inputs.of(spark, source)
    models = RiskModel.all_from_tables(inputs)
    transactions, orders, disputes = inputs.raw_tables()
    payments = left_join_orders(
        flag_disputed_transactions(transactions, disputes), orders, transactions
    )
    score_columns = [f"score_{index}" for index in range(len(models))]
    for model, name in zip(models, score_columns):
        payments = model.with_score(payments, name)
    scores = materialize(payments.select(col(LABEL).alias(ACTUAL), *score_columns))

    baseline_reviewed = (col(score_columns[-1]) >= models[-1].cutoff).alias(
        "was_reviewed"
    )
    cases = scores.select(
        ACTUAL,
        baseline_reviewed,
        posexplode(array(*score_columns)).alias("index", SCORE),
    )
    cutoff = double_array_literal(model.cutoff for model in models)[col("index")]
    cases = cases.withColumn(DECISION, decision_at(cutoff))
    is_reviewed = col(DECISION) == ESCALATE
    was_reviewed = col("was_reviewed")
    is_added = is_reviewed & ~was_reviewed
    is_dropped = ~is_reviewed & was_reviewed
    swaps = {
        "swapped_in": is_added,
        "swapped_out": is_dropped,
        "disputes_gained": is_added & is_positive(),
        "disputes_lost": is_dropped & is_positive(),
    }
    swap_counts = cases.groupBy("index").agg(
        *(count_if(swaps[name]).alias(name) for name in swaps)
    )
    rows = [
        (index, model.model_id, model is models[-1])
        for index, model in enumerate(models)
    ]
    models_df = create_small_dataframe(
        spark, rows, "index int, model_id bigint, in_use boolean"
    )
    metrics = models_df.join(
        review_metrics(cases, ["index"]).join(swap_counts, "index"), "index", "left"
    )
    total = col("cases").alias("total")
    report = metrics.select(
        "model_id", "in_use", total, "disputed", *_REVIEW_METRIC_COLUMNS, *swaps
    )
    return report.fillna(
        0, ["total", "disputed", *_REVIEW_METRIC_COLUMNS[:-2], *swaps]
    ).orderBy("model_id")


def monitor_feature_drift(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    baseline_before: str = PERIOD_END,
    model: str | None = None,
) -> DataFrame:
    """Measure monthly feature and score drift against a baseline period.

    No dispute labels are needed, so drift is detected long before outcomes arrive. A population
    stability index (PSI) above 0.25 is commonly considered significant. Saves ``feature_drift``.
    """
    active_model, payments = load_model_and_payments(Inputs.of(spark, source), model)
    numeric = [SCORE, *active_model.fill_values]
    categorical = list(active_model.encoding.vocabulary.levels)
    features = active_model.features(payments.filter(isnotnull(PURCHASED_AT)))
    scored = active_model.score_features(
        features.withColumn("_categories", struct(*categorical))
    )
    month = when(
        col(PURCHASED_AT) >= timestamp_ntz_literal(baseline_before), _purchase_month()
    )
    workspace = Workspace.of(spark, output)
    with scratch_scope(spark):
        df = scored.select(month.alias(_MONTH), *map(quoted, numeric), "_categories.*")
        drift = population_stability(materialize(df), _MONTH, numeric, categorical)
        report = drift.withColumnRenamed("period_rows", "month_rows")
        return workspace.save("feature_drift", report).orderBy(_MONTH, "feature")
