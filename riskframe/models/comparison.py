"""Feature group ablation: compare six models on the same train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from riskframe.models.forest import Forest
from riskframe.models.logistic import LogisticTrainer
from riskframe.operators.bootstrap import RESAMPLES, auc_interval
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.ranking import ranking_quality
from riskframe.operators.scaling import fill_missing, fill_values
from riskframe.operators.splits import DRAW, is_test, is_training, model_split
from riskframe.operators.vocabulary import Vocabulary
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    ACTUAL,
    ALL_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    LABEL,
    MERCHANT_FEATURES,
    MODEL_NAME,
    RAW_NUMERIC_FEATURES,
    SCORE,
)
from riskframe.sources.scratch import materialize

STANDARDIZED_MAX_ITERATIONS = 2_000

# Feature groups per model. "current" covers the raw numeric features and all one-hot features.
LOGISTIC_MODELS = {
    "A": ("current",),
    "B": ("customer",),
    "C": ("current", "customer"),
    "D": ("merchant",),
    "E": ("current", "customer", "merchant"),
}
FOREST_MODEL = "F"


@dataclass(frozen=True)
class Comparison:
    """Split and imputed payments with history features, plus their categorical vocabulary."""

    rows: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def prepare(
        cls, payments_df: DataFrame, numeric_cols: Sequence[str] = ALL_NUMERIC_FEATURES
    ) -> "Comparison":
        materialized_df = materialize(payments_df)
        split_df, medians, vocabulary = run_concurrently(
            materialized_df.sparkSession,
            lambda: model_split(materialized_df),
            lambda: fill_values(materialized_df, numeric_cols),
            lambda: Vocabulary.fit(materialized_df, CATEGORICAL_FEATURES),
        )
        return cls(vocabulary.index(fill_missing(split_df, medians)), vocabulary)

    def run(
        self,
        forest: Forest = Forest(),
        resamples: int = RESAMPLES,
        customer_cols: Sequence[str] = CUSTOMER_FEATURES,
        merchant_cols: Sequence[str] = MERCHANT_FEATURES,
    ) -> DataFrame:
        """Compute the held-out ROC-AUC of five standardised logistic models and a random forest.

        The forest also gets a bootstrap confidence interval, unless ``resamples`` is 0.
        """
        groups = {
            "current": RAW_NUMERIC_FEATURES,
            "customer": customer_cols,
            "merchant": merchant_cols,
        }
        cols_by_model = {
            model: [name for group in group_names for name in groups[group]]
            for model, group_names in LOGISTIC_MODELS.items()
        }
        numeric_cols = [name for names in groups.values() for name in names]
        forest_metrics, logistic_results, split_sizes = run_concurrently(
            self.rows.sparkSession,
            lambda: self._forest_interval(forest, numeric_cols, resamples),
            lambda: self._logistic_results(cols_by_model, numeric_cols),
            self.rows.agg(count_if(is_training()), count_if(is_test())).first,
        )
        results = [
            (model, count, *split_sizes, auc, None, None, None)
            for model, count, auc in logistic_results
        ]
        feature_count = len(numeric_cols) + len(self.vocabulary.flags)
        results.append((FOREST_MODEL, feature_count, *split_sizes, *forest_metrics))
        return create_small_dataframe(
            self.rows.sparkSession,
            results,
            "model_name string, feature_count int, train_rows bigint, test_rows bigint, "
            "roc_auc double, auc_mean double, auc_lower double, auc_upper double",
        )

    def _logistic_results(
        self, cols_by_model: dict[str, list[str]], numeric_cols: list[str]
    ) -> list:
        """Return the name, feature count and held-out ROC-AUC of each logistic model."""
        train_df = self.rows.filter(is_training())
        test_df = self.rows.filter(is_test())
        trainer = LogisticTrainer(train_df, numeric_cols, vocabulary=self.vocabulary)
        model_specs = [
            (cols_by_model[model], "current" in LOGISTIC_MODELS[model])
            for model in cols_by_model
        ]
        fits = dict(
            zip(
                cols_by_model,
                trainer.fit_together(True, STANDARDIZED_MAX_ITERATIONS, model_specs),
            )
        )
        scores = (fit.probability().alias(model) for model, fit in fits.items())
        wide_scores_df = materialize(test_df.select(col(LABEL).alias(ACTUAL), *scores))
        scores_df = wide_scores_df.unpivot(ACTUAL, list(fits), MODEL_NAME, SCORE)
        aucs = dict(
            ranking_quality(scores_df, [MODEL_NAME])
            .select(MODEL_NAME, "roc_auc")
            .collect()
        )
        return [
            (model, len(fit.coefficients), aucs.get(model))
            for model, fit in fits.items()
        ]

    def _forest_interval(
        self, forest: Forest, numeric_cols: Sequence[str], resamples: int
    ) -> list:
        scores_df = forest.score_held_out(
            self.rows, numeric_cols, self.vocabulary
        ).select(
            lit(FOREST_MODEL).alias(MODEL_NAME),
            col(DRAW).alias("case_id"),
            col(LABEL).alias(ACTUAL),
            SCORE,
        )
        scores_df = materialize(scores_df)
        if resamples:
            metrics_df = auc_interval(scores_df, MODEL_NAME, resamples)
        else:
            metrics_df = ranking_quality(scores_df)
        metrics = row.asDict() if (row := metrics_df.first()) else {}
        return [
            metrics.get(name)
            for name in ("roc_auc", "auc_mean", "auc_lower", "auc_upper")
        ]
