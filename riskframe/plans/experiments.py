"""Feature and model experiment jobs. None of them modifies the production model."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.models.claims import LOSS_SCORE, LOST, ClaimModel, is_lost
from riskframe.models.comparison import STANDARDIZED_MAX_ITERATIONS, Comparison
from riskframe.models.forest import MAX_TRAINING_ROWS, TREES, Forest
from riskframe.models.logistic import LogisticTrainer
from riskframe.operators.bootstrap import RESAMPLES
from riskframe.operators.features import nullify_nan_categories
from riskframe.operators.frames import create_small_dataframe, union_all
from riskframe.operators.history import (
    CUSTOMER_INPUTS,
    MERCHANT_INPUTS,
    attach_histories,
    with_customer_history,
    with_merchant_history,
)
from riskframe.operators.labels import join_and_label
from riskframe.operators.point_in_time import (
    KNOWN_CUSTOMER_FEATURES,
    KNOWN_MERCHANT_FEATURES,
    customer_events,
    merchant_events,
    with_known_history,
)
from riskframe.operators.ranking import ranking_quality
from riskframe.operators.scaling import fill_missing, fill_values
from riskframe.operators.splits import SPLIT, is_test, is_training, stratified_split
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.datasets import joined_rows, joined_stage
from riskframe.plans.history import (
    CURRENT_COLUMNS,
    history_stage,
    payments_with_history,
)
from riskframe.session import limit_codegen_method_size, run_concurrently
from riskframe.sources.inputs import Inputs, Source
from riskframe.sources.schemas import (
    ACTUAL,
    ALL_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_HISTORY,
    DELIVERED_AT,
    LABEL,
    MERCHANT_HISTORY,
    MODEL_NAME,
    RAW_NUMERIC_FEATURES,
    ROW_IDS,
    SCORE,
)
from riskframe.sources.scratch import materialize, scratch_scope
from riskframe.sources.workspace import Output, Workspace

COMPARISON = "model_comparison"
POINT_IN_TIME_COMPARISON = "point_in_time_comparison"


def comparison_stage(
    inputs: Inputs,
    workspace: Workspace,
    forest: Forest,
    resamples: int,
    reuse: bool = True,
) -> DataFrame:
    """Build or reuse the model comparison report, building any missing upstream tables."""
    tables = run_concurrently(
        inputs.spark,
        partial(joined_stage, inputs, workspace),
        partial(history_stage, CUSTOMER_HISTORY.name, inputs, workspace),
        partial(history_stage, MERCHANT_HISTORY.name, inputs, workspace),
    )
    lineage = [
        *(table.location for table in tables),
        f"{forest}, {resamples} resamples",
    ]
    if not (reuse and workspace.is_finished(COMPARISON, lineage)):
        joined, *histories = (table.read() for table in tables)
        with scratch_scope(inputs.spark), limit_codegen_method_size(inputs.spark):
            enriched = attach_histories(joined.select(*CURRENT_COLUMNS), *histories)
            summary = Comparison.prepare(enriched).run(forest, resamples)
        workspace.finish(COMPARISON, {"summary": summary}, lineage)
    return workspace.report(COMPARISON, "summary")


def compare_risk_models(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    trees: int = TREES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Compare six models on the same split to find predictive feature sets and model families.

    A uses the payment's own features, B customer history, C both, D merchant history and E all
    of them. F is a random forest on all features, with a bootstrap confidence interval. Only F
    is limited to ``max_training_rows``; all models are evaluated on the full test set.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    forest = Forest(trees, max_training_rows)
    return comparison_stage(inputs, workspace, forest, resamples, reuse=False)


def compare_point_in_time_models(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    trees: int = TREES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Measure look-ahead bias in the history features by running the six-model comparison twice.

    One run uses the original history and the other point-in-time history, on the same split.
    Each payment takes its history from its own order row, so adding history causes no fan-out.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    with scratch_scope(spark), limit_codegen_method_size(spark):
        transactions, orders, disputes = inputs.raw_tables(strict=True)
        required_columns = {
            *CURRENT_COLUMNS,
            *CUSTOMER_INPUTS,
            *MERCHANT_INPUTS,
            DELIVERED_AT,
        }
        orders = orders.select(
            [name for name in orders.columns if name in required_columns]
        )
        events = customer_events(orders, transactions), merchant_events(
            orders, disputes
        )
        # Each step rereads only the previous step's keys, which need no window function, so
        # materializing the increasingly wide intermediate rows would cost more than it saves.
        orders = with_customer_history(orders, transactions)
        orders = with_merchant_history(orders, disputes).drop(LABEL)
        orders = with_known_history(orders, *events)
        features = (
            *ALL_NUMERIC_FEATURES,
            *KNOWN_CUSTOMER_FEATURES,
            *KNOWN_MERCHANT_FEATURES,
        )
        columns = list(dict.fromkeys((*CURRENT_COLUMNS, *features)))
        joined = join_and_label(transactions, orders, disputes, columns)
        run = partial(
            Comparison.prepare(joined, features).run, Forest(trees, max_training_rows)
        )
        original, point_in_time = run_concurrently(
            spark,
            partial(run, resamples=0),
            partial(run, resamples, KNOWN_CUSTOMER_FEATURES, KNOWN_MERCHANT_FEATURES),
        )
    comparison = original.alias("original").join(
        point_in_time.alias("known"), MODEL_NAME
    )
    summary = comparison.orderBy(MODEL_NAME).select(
        MODEL_NAME,
        "known.train_rows",
        "known.test_rows",
        col("original.feature_count").alias("original_feature_count"),
        col("known.feature_count").alias("known_feature_count"),
        col("original.roc_auc").alias("original_auc"),
        col("known.roc_auc").alias("known_auc"),
        (col("original.roc_auc") - col("known.roc_auc")).alias("look_ahead"),
        *(f"known.auc_{name}" for name in ("mean", "lower", "upper")),
    )
    workspace.finish(POINT_IN_TIME_COMPARISON, {"summary": summary})
    return workspace.report(POINT_IN_TIME_COMPARISON, "summary")


def train_risk_forest(
    spark: SparkSession,
    source: Source,
    *,
    trees: int = TREES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the random forest on current and history features, and score the held-out payments.

    Trains on a stratified sample of at most ``max_training_rows`` and scores the full test set.
    """
    prepared = Comparison.prepare(payments_with_history(Inputs.of(spark, source)))
    forest = Forest(trees, max_training_rows)
    test_scores = forest.score_held_out(
        prepared.rows, ALL_NUMERIC_FEATURES, prepared.vocabulary
    )
    combined = union_all([prepared.rows.filter(is_training()), test_scores])
    return combined.select(*ROW_IDS, col(LABEL).alias(ACTUAL), SPLIT, SCORE)


def fit_logistic_coefficients(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit a logistic regression on all rows to compare the standardized current features.

    A coefficient is the change in log odds per standard deviation of its feature.
    """
    inputs = Inputs.of(spark, source)
    workspace = Workspace.of(spark, output)
    with scratch_scope(spark):
        joined = joined_rows(
            inputs, [LABEL, *RAW_NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
        )
        df = materialize(nullify_nan_categories(joined))
        imputation_values, vocabulary = run_concurrently(
            spark,
            lambda: fill_values(df, RAW_NUMERIC_FEATURES),
            lambda: Vocabulary.fit(df, CATEGORICAL_FEATURES),
        )
        encoded = vocabulary.index(fill_missing(df, imputation_values))
        trainer = LogisticTrainer(encoded, RAW_NUMERIC_FEATURES, vocabulary=vocabulary)
        fit = trainer.fit(standardize=True, max_iterations=STANDARDIZED_MAX_ITERATIONS)
    workspace.finish("logistic_coefficients", {"convergence": fit.convergence(spark)})

    means = trainer.scaler.means
    scale = trainer.scaler.scale
    intercept = fit.intercept + sum(
        coef * means[name] for name, coef in fit.coefficients.items()
    )
    rows = [
        (name, means[name], scale(name), coef * scale(name))
        for name, coef in fit.coefficients.items()
    ]
    return create_small_dataframe(
        spark,
        [
            (*row, math.exp(row[-1]))
            for row in [("intercept", None, None, intercept), *rows]
        ],
        "feature string, feature_mean double, feature_scale double, coefficient double, "
        "odds_ratio double",
    )


def classify_claim_outcome(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Train a claim text classifier to predict merchant losses, and score every dispute.

    Saves ``claim_model`` and ``claim_scores``, and reports the held-out ROC-AUC and convergence.
    """
    workspace = Workspace.of(spark, output)
    ids = ("dispute_id", "transaction_id")
    claims = (
        Inputs.of(spark, source)
        .disputes()
        .select(*ids, is_lost().alias(LOST), "claim_text")
    )
    with scratch_scope(spark):
        df = stratified_split(claims, LOST, ids)
        model = ClaimModel.fit(df.filter(is_training()))
        scored = model.score(df).select(*ids, LOST, SPLIT, LOSS_SCORE)
        scores, _ = run_concurrently(
            spark,
            partial(workspace.save, "claim_scores", scored),
            partial(model.save, spark, workspace.location("claim_model")),
        )
    test_scores = scores.filter(is_test()).withColumnsRenamed(
        {LOST: ACTUAL, LOSS_SCORE: SCORE}
    )
    reports = {
        "ranking": ranking_quality(test_scores),
        "convergence": model.convergence(spark),
    }
    workspace.finish("claim_outcome", reports)
    return scores
