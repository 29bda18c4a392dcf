"""Predict whether the merchant will lose a filed dispute, using only the buyer's claim text.

The text exists only once a dispute is open, so this model is separate from the risk model.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import quoted
from riskframe.models.logistic import convergence_report
from riskframe.sources.versions import VersionStore

LOST, LOSS_SCORE = "lost", "loss_score"

_WORD = r"[\p{L}\p{M}\p{N}]+"
_HASHED_TERMS = 2**16
_REGULARIZATION = 0.01
_MAX_ITERATIONS = 1_000


def is_lost() -> Column:
    """Return 1 if the merchant lost the dispute, 0 if they won, and null if it is undecided."""
    status = col("dispute_status")
    return when(status == "lost", 1).when(status == "won", 0)


def _with_term_features(claims_df: DataFrame) -> DataFrame:
    """Add ``features``, a binary vector of the claim's hashed unigrams and bigrams."""
    text = lower(coalesce("claim_text", lit("")))
    tokenized_df = claims_df.withColumn(
        "words", regexp_extract_all(text, lit(_WORD), 0)
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        numFeatures=_HASHED_TERMS, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", concat("words", "pairs"))
    )


@dataclass(frozen=True)
class ClaimModel:
    """Logistic regression on hashed unigrams and bigrams, which needs no stored vocabulary.

    Unless the training data has both classes, ``regression`` is None and every claim is scored as
    ``lost_share``.
    """

    regression: LogisticRegressionModel | None
    lost_share: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ClaimModel":
        """Fit on ``claim_text`` and the ``lost`` label. Empty input gives a constant 0.5 score."""
        (loss_rate,) = train_df.agg(avg(LOST)).first()
        if loss_rate in (None, 0, 1):
            return cls(None, 0.5 if loss_rate is None else loss_rate)
        estimator = LogisticRegression(
            labelCol=LOST,
            regParam=_REGULARIZATION,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return cls(
            estimator.fit(_with_term_features(train_df.select("claim_text", LOST))),
            loss_rate,
        )

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return the convergence report. Only valid for a newly fitted model."""
        iterations = self.regression.summary.totalIterations if self.regression else 0
        return convergence_report(spark, iterations, iterations < _MAX_ITERATIONS)

    def score(self, claims_df: DataFrame) -> DataFrame:
        """Add ``loss_score``, the probability that the merchant loses the dispute."""
        if self.regression is None:
            return claims_df.withColumn(LOSS_SCORE, lit(self.lost_share))
        scored_df = self.regression.transform(_with_term_features(claims_df))
        loss_probability = vector_to_array("probability")[1].alias(LOSS_SCORE)
        return scored_df.select(*map(quoted, claims_df.columns), loss_probability)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to ``location``, replacing the current version."""
        metadata = {
            "lost_share": self.lost_share,
            "is_constant": self.regression is None,
        }
        with VersionStore(spark, location).add(**metadata) as version_dir:
            if self.regression:
                self.regression.save(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ClaimModel":
        if (version := VersionStore(spark, location).latest()) is None:
            raise InputError(f"No claim model has been saved at {location}.")
        is_constant = version.details.get("is_constant")
        regression = (
            None if is_constant else LogisticRegressionModel.load(version.location)
        )
        return cls(regression, version.details.get("lost_share", 0.5))
