"""The deployable dispute model, which scores raw payments and makes review decisions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from riskframe.errors import InputError
from riskframe.functions.columns import (
    column,
    double_array_literal,
    quoted,
    string_array_literal,
)
from riskframe.models.logistic import logistic_probability
from riskframe.operators.classification import predicted_label
from riskframe.operators.features import (
    AMOUNT,
    AMOUNT_BUCKET,
    FEATURE_INPUTS,
    AmountBuckets,
    FeatureEncoding,
)
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.review import ESCALATE, decision_at
from riskframe.operators.scaling import fill_missing
from riskframe.operators.vocabulary import MISSING_LEVEL, SLOTS, Vocabulary
from riskframe.session import run_concurrently
from riskframe.sources import storage
from riskframe.sources.inputs import Inputs
from riskframe.sources.schemas import (
    BOOLEAN,
    CATEGORICAL_FEATURES,
    CUTOFF,
    DECISION,
    DOUBLE,
    JOINED,
    MODEL_NUMERIC_FEATURES,
    MODEL_TERMS,
    RISK_MODELS,
    SCORE,
)
from riskframe.sources.tables import present_columns
from riskframe.sources.versions import VersionStore

TOP_FACTORS = 3

_TERMS_SCHEMA = MODEL_TERMS.schema.add("is_number", BOOLEAN)


@dataclass(frozen=True)
class RiskModel:
    """A logistic model with its frozen encoding, fill values and review cutoff.

    ``coefficients`` are keyed by feature name. Nothing is refitted when scoring, so a payment's
    score never depends on which other payments are scored with it.
    """

    model_id: int
    encoding: FeatureEncoding
    fill_values: Mapping[str, float]
    intercept: float
    coefficients: Mapping[str, float]
    cutoff: float

    def order_inputs(self, orders_df: DataFrame) -> DataFrame:
        """Select only the order columns needed for scoring."""
        input_cols = dict.fromkeys(("order_id", *FEATURE_INPUTS, *self.fill_values))
        return orders_df.select(*map(quoted, present_columns(orders_df, input_cols)))

    def features(self, payments_df: DataFrame) -> DataFrame:
        """Derive categorical and imputed numeric features from payments joined to their orders.

        Missing input columns are treated as all null.
        """
        missing_cols = {
            name: lit(None).cast(JOINED.types.get(name, DOUBLE))
            for name in (*FEATURE_INPUTS, *self.fill_values)
            if name not in payments_df.columns
        }
        return fill_missing(
            self.encoding.derive(payments_df.withColumns(missing_cols)),
            self.fill_values,
        )

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Add ``risk_score`` to the output of ``features``, leaving categories index-encoded."""
        vocabulary = self.encoding.vocabulary
        probability = logistic_probability(
            self.intercept, self.coefficients, vocabulary
        )
        return vocabulary.index(features_df).withColumn(SCORE, probability)

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Return the model features and ``risk_score`` for each payment."""
        return self.score_features(self.features(payments_df))

    def with_score(self, payments_df: DataFrame, output_col: str) -> DataFrame:
        """Add the score as ``output_col``, keeping the input columns intact for other models."""
        scored_df = self.score(payments_df.withColumn("_raw", struct("*")))
        return scored_df.select("_raw.*", col(SCORE).alias(output_col))

    def decide(self, payments_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one audit row per payment: IDs, model ID, features, score, cutoff and decision."""
        vocabulary = self.encoding.vocabulary
        decisions_df = self.score(payments_df).select(
            "transaction_id",
            "order_id",
            lit(self.model_id).cast("bigint").alias("model_id"),
            *map(quoted, self.fill_values),
            SLOTS,
            SCORE,
            predicted_label().alias("predicted"),
            lit(self.cutoff).alias(CUTOFF),
            decision_at(self.cutoff).alias(DECISION),
            *passthrough_cols,
        )
        unused_cols = [
            flag.column
            for flag in vocabulary.flags
            if flag.name not in self.coefficients
        ]
        return vocabulary.expand(decisions_df).drop(*unused_cols)

    def factors(self, top_n: int = TOP_FACTORS) -> Column:
        """Return the top positive feature contributions for a row of ``score``, largest first.

        Each is a struct of ``feature``, ``feature_value`` and ``contribution``. Ranking happens
        within each row, so there is no shuffle and IDs need not be unique.
        """

        def build_term(
            name: Column, value: Column, coefficient: Column | float
        ) -> Column:
            # Negate so an ascending sort puts the largest contribution first, breaking ties by name.
            negated = (-value * coefficient).alias("negated")
            return struct(negated, name.alias("feature"), value.alias("feature_value"))

        def to_factor(term: Column) -> Column:
            fields = (term[name].alias(name) for name in ("feature", "feature_value"))
            return struct(*fields, (-term["negated"]).alias("contribution"))

        vocabulary = self.encoding.vocabulary
        slot_names = string_array_literal(vocabulary.names)
        slot_coefs = double_array_literal(
            self.coefficients.get(name, 0.0) for name in vocabulary.names
        )
        slots = (col(SLOTS)[i] for i in range(len(vocabulary.levels)))
        terms = array(
            *(
                build_term(lit(n), column(n), self.coefficients[n])
                for n in self.fill_values
            ),
            *(
                build_term(slot_names[slot], lit(1.0), slot_coefs[slot])
                for slot in slots
            ),
        )
        positive_terms = sort_array(F.filter(terms, lambda term: term["negated"] < 0))
        return transform(F.slice(positive_terms, 1, top_n), to_factor)

    def explain(self, payments_df: DataFrame, top_n: int = TOP_FACTORS) -> DataFrame:
        """Explode the ``factors`` of each escalated payment into one row per factor."""
        top_factors = when(decision_at(self.cutoff) == ESCALATE, self.factors(top_n))
        base_cols = ("transaction_id", "order_id", SCORE)
        factors_df = self.score(payments_df).select(
            *base_cols, posexplode(top_factors).alias("place", "term")
        )
        return factors_df.select(
            *base_cols, (col("place") + 1).alias("position"), "term.*"
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as ``risk_models`` and ``model_terms``, replacing the current version."""
        buckets = self.encoding.buckets
        fill_values = self.fill_values
        edges = (buckets.low_edge, buckets.high_edge) if buckets else (None, None)
        model_rows = [(self.model_id, self.intercept, self.cutoff, *edges)]
        term_rows = [
            (
                self.model_id,
                name,
                value,
                fill_values.get(name, 0.0),
                name in fill_values,
            )
            for name, value in self.coefficients.items()
        ]
        tables = {
            RISK_MODELS.name: create_small_dataframe(
                spark, model_rows, RISK_MODELS.schema
            ),
            MODEL_TERMS.name: create_small_dataframe(spark, term_rows, _TERMS_SCHEMA),
        }
        with VersionStore(spark, location).add(model_id=self.model_id) as version_dir:
            writes = (
                partial(tables[n].write.parquet, storage.join_path(version_dir, n))
                for n in tables
            )
            run_concurrently(spark, *writes)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RiskModel":
        """Load the latest saved version, or read both tables from an unversioned directory."""
        version = VersionStore(spark, location).latest()
        return cls.from_tables(Inputs(spark, version.location if version else location))

    @classmethod
    def from_tables(cls, inputs: Inputs) -> "RiskModel":
        """Load the model with the highest ID from ``risk_models`` and ``model_terms``."""
        model_row, terms_df = run_concurrently(
            inputs.spark,
            lambda: inputs.read(RISK_MODELS).orderBy(desc("model_id")).first(),
            lambda: inputs.read(MODEL_TERMS),
        )
        if model_row is None:
            raise InputError(f"{RISK_MODELS.name} holds no model.")
        return cls._from_terms(model_row, terms_df)

    @classmethod
    def all_from_tables(cls, inputs: Inputs) -> list["RiskModel"]:
        """Load every model from ``risk_models`` and ``model_terms``, in ascending ID order."""
        model_rows = inputs.read(RISK_MODELS).orderBy("model_id").collect()
        if not model_rows:
            raise InputError(f"{RISK_MODELS.name} holds no model.")
        terms_df = inputs.read(MODEL_TERMS)
        return [cls._from_terms(model_row, terms_df) for model_row in model_rows]

    @classmethod
    def _from_terms(cls, model_row: Row, terms_df: DataFrame) -> "RiskModel":
        if "is_number" not in terms_df.columns:
            terms_df = terms_df.withColumn(
                "is_number", col("feature").isin(*MODEL_NUMERIC_FEATURES)
            )
        terms = terms_df.filter(col("model_id") == model_row.model_id).collect()

        fill_values = {
            term.feature: term.fill_value for term in terms if term.is_number
        }
        buckets = None
        if AMOUNT in fill_values:
            buckets = AmountBuckets(
                model_row.low_edge, model_row.high_edge, fill_values[AMOUNT]
            )
        one_hot_names = sorted(term.feature for term in terms if not term.is_number)
        vocabulary = Vocabulary(
            {
                category: [
                    name.removeprefix(f"{category}_")
                    for name in one_hot_names
                    if name.startswith(f"{category}_")
                    and name != f"{category}_{MISSING_LEVEL}"
                ]
                for category in (
                    *CATEGORICAL_FEATURES,
                    *([AMOUNT_BUCKET] if buckets else []),
                )
            }
        )
        known_features = {*fill_values, *(flag.name for flag in vocabulary.flags)}
        return cls(
            model_id=model_row.model_id,
            encoding=FeatureEncoding(buckets, vocabulary),
            fill_values=fill_values,
            intercept=model_row.intercept,
            coefficients={
                t.feature: t.coefficient for t in terms if t.feature in known_features
            },
            cutoff=model_row.review_cutoff,
        )
