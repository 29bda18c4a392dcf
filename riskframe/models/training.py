"""Train the production model on a feature table and evaluate it on the held-out rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from riskframe.errors import FitError
from riskframe.functions.columns import quoted
from riskframe.models.logistic import LogisticFit, LogisticTrainer
from riskframe.models.risk_model import RiskModel
from riskframe.operators.features import FeatureEncoding, feature_columns
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.review import REVIEW_SHARE, parse_review_share, decision_at
from riskframe.operators.scaling import fill_missing, fill_values
from riskframe.operators.splits import (
    DRAW,
    SPLIT_IDS,
    is_test,
    is_training,
    model_split,
)
from riskframe.operators.vocabulary import SLOTS
from riskframe.session import run_concurrently
from riskframe.sources.schemas import ACTUAL, CUTOFF, DECISION, LABEL, ROW_IDS, SCORE
from riskframe.sources.tables import present_columns

MAX_ITERATIONS = 1_000
TOP_COEFFICIENTS = 10

# Round off solver noise so that identical features tie instead of swapping order between runs.
_REPORTED_DECIMALS = 9


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, plus all rows with their split, imputed features, true label and score."""

    encoding: FeatureEncoding
    fill_values: Mapping[str, float]
    fit: LogisticFit
    rows: DataFrame

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(is_test())

    def freeze(self, model_id: int, review_share: Fraction = REVIEW_SHARE) -> RiskModel:
        """Build a deployable model whose cutoff escalates ``review_share`` of the held-out rows."""
        quantiles = exact_quantiles(
            self.held_out, [SCORE], [1 - parse_review_share(review_share)]
        )
        if not quantiles:
            raise FitError(
                "There are too few rows to hold any out and set a review cutoff."
            )
        return self.with_cutoff(model_id, quantiles[SCORE][0].as_minimum)

    def with_cutoff(self, model_id: int, cutoff: float) -> RiskModel:
        """Build a deployable model with the given cutoff."""
        fit, medians = self.fit, self.fill_values
        return RiskModel(
            model_id, self.encoding, medians, fit.intercept, fit.coefficients, cutoff
        )

    def audit_trail(self, cutoff: float) -> DataFrame:
        """Return one audit case per held-out row: IDs, features, score, label, cutoff and decision.

        ``case_id`` is a hash of the row's IDs and ``DRAW``, which distinguishes duplicate rows. It
        therefore identifies the same payment regardless of storage layout or partitioning.
        """
        id_cols = present_columns(self.rows, ROW_IDS)
        cases_df = self.held_out.select(
            shiftrightunsigned(xxhash64(*id_cols, DRAW), 1).alias("case_id"),
            *id_cols,
            *map(quoted, self.fill_values),
            SLOTS,
            SCORE,
            ACTUAL,
            lit(cutoff).alias(CUTOFF),
            decision_at(cutoff).alias(DECISION),
        )
        return self.encoding.vocabulary.expand(cases_df)

    def top_coefficients(self, top_n: int = TOP_COEFFICIENTS) -> DataFrame:
        """Return the features with the largest signed coefficients, which increase risk most."""
        rounded = {
            n: round(coef, _REPORTED_DECIMALS)
            for n, coef in self.fit.coefficients.items()
        }
        ranked = sorted(rounded, key=lambda name: (-rounded[name], name))[:top_n]
        return create_small_dataframe(
            self.rows.sparkSession,
            [
                (position, name, rounded[name])
                for position, name in enumerate(ranked, start=1)
            ],
            "position int, feature string, coefficient double",
        )


def train(
    features: DataFrame,
    encoding: FeatureEncoding,
    split: Callable[[DataFrame], DataFrame] = model_split,
) -> TrainingResult:
    """Fit the unscaled logistic model on all eligible numeric and boolean feature columns.

    ``features`` must have index-encoded categories and is scanned several times. Missing numeric
    values are imputed with the column median over all rows.
    """
    numeric_cols = feature_columns(features)
    id_cols = present_columns(features, dict.fromkeys((*ROW_IDS, *SPLIT_IDS)))
    split_df, medians = run_concurrently(
        features.sparkSession,
        lambda: split(
            features.select(*id_cols, LABEL, *map(quoted, numeric_cols), SLOTS)
        ),
        lambda: fill_values(features, numeric_cols),
    )
    imputed_df = fill_missing(split_df, medians)
    trainer = LogisticTrainer(
        imputed_df.filter(is_training()), numeric_cols, vocabulary=encoding.vocabulary
    )
    fit = trainer.fit(standardize=False, max_iterations=MAX_ITERATIONS)
    scored_df = imputed_df.withColumn(SCORE, fit.probability()).withColumnRenamed(
        LABEL, ACTUAL
    )
    return TrainingResult(encoding, medians, fit, scored_df)
