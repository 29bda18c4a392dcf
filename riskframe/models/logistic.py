"""Class-balanced, L2-regularised logistic regression fitted in a few passes over the data.

The objective is the summed weighted log loss plus half the sum of the squared coefficients,
excluding the intercept. One-hot features are collinear, so MLlib's L-BFGS needs well over a hundred
passes to approach the minimum, and MLlib's Newton solver is limited to 4,096 features. Here each
Newton iteration is a single aggregation of the loss, gradient and Hessian. Each row has one active
one-hot feature per categorical column, so the Hessian is sparse and there is no limit on the number
of one-hot features. Models trained on the same data share each pass, and the data is encoded once.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from riskframe.functions.columns import double_array_literal, null_to_zero, quoted
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.scaling import Scaler
from riskframe.operators.splits import balanced_class_weight, class_sizes
from riskframe.operators.vocabulary import EMPTY_VOCABULARY, SLOTS, Vocabulary
from riskframe.session import run_concurrently
from riskframe.sources.schemas import LABEL

logger = logging.getLogger(__name__)

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-8.
_STEP_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-12
# Starting a Python task takes about as long as aggregating this many rows.
_MIN_ROWS_PER_TASK = 50_000
# Sentinel index: gradient entries use it as their row, and the loss entry as its row and column.
_NONE = -1
_BLOCK = "numbers binary, number_bytes long, flags binary, sizes binary"
_CODEC = "zstd"


def logistic_probability(
    intercept: float,
    coefficients: Mapping[str, float],
    vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> Column:
    """Return the predicted probability from numeric columns and one-hot indices in ``SLOTS``."""
    numeric_cols = sorted(set(coefficients) - set(vocabulary.names))
    terms = [
        f"{intercept!r}D",
        *(f"{coefficients[n]!r}D * double({quoted(n)})" for n in numeric_cols),
    ]
    while len(terms) > 1:
        # Pairwise summation keeps the expression tree shallow, even with many terms.
        terms = [
            f"({' + '.join(terms[index : index + 2])})"
            for index in range(0, len(terms), 2)
        ]
    slot_coefs = double_array_literal(
        coefficients.get(name, 0.0) for name in vocabulary.names
    )
    one_hot_terms = (
        null_to_zero(slot_coefs[F.col(SLOTS)[i]]) for i in range(len(vocabulary.levels))
    )
    return 1 / (1 + exp(-sum(one_hot_terms, expr(terms[0]))))


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model. Coefficients are keyed by feature name and apply to unscaled features."""

    intercept: float
    coefficients: Mapping[str, float]
    vocabulary: Vocabulary
    iterations: int
    converged: bool

    def probability(self) -> Column:
        return logistic_probability(self.intercept, self.coefficients, self.vocabulary)

    def convergence(self, spark: SparkSession) -> DataFrame:
        return convergence_report(spark, self.iterations, self.converged)


def convergence_report(
    spark: SparkSession, iterations: int, converged: bool
) -> DataFrame:
    """Return a single-row DataFrame with the iteration count and convergence status."""
    return create_small_dataframe(
        spark, [(iterations, converged)], "iterations int, converged boolean"
    )


class LogisticTrainer:
    """Fits models on one materialized training set, which must have no missing numeric values.

    Categorical features must already be index-encoded with ``Vocabulary.index``.
    """

    def __init__(
        self,
        train_df: DataFrame,
        numbers: Sequence[str],
        label: str = LABEL,
        vocabulary: Vocabulary = EMPTY_VOCABULARY,
    ):
        self._training = train_df
        self._numbers = numbers
        self._label = label
        self._vocabulary = vocabulary
        self._class_sizes, scaler, counts = run_concurrently(
            train_df.sparkSession,
            lambda: class_sizes(train_df, label),
            lambda: Scaler.fit(train_df, numbers),
            lambda: vocabulary.count_flags(train_df),
        )
        row_count = sum(self._class_sizes.values())
        self.scaler = scaler.with_flags(
            {name: count / row_count for name, count in counts.items()}
        )

    def fit(
        self,
        standardize: bool,
        max_iterations: int,
        numbers: Sequence[str] | None = None,
        use_one_hot: bool = True,
    ) -> LogisticFit:
        """Fit on all features or a subset. Constant features get a coefficient of 0.

        With ``standardize`` the penalty applies to the coefficients of the z-scores.
        """
        numbers = self._numbers if numbers is None else numbers
        return self.fit_together(standardize, max_iterations, [(numbers, use_one_hot)])[
            0
        ]

    def fit_together(
        self,
        standardize: bool,
        max_iterations: int,
        model_specs: Sequence[tuple[Sequence[str], bool]],
    ) -> list[LogisticFit]:
        """Fit one model per ``(numbers, use_one_hot)`` pair, sharing each pass over the data."""
        scaler = self.scaler
        numeric_cols = dict.fromkeys(name for cols, _ in model_specs for name in cols)
        vocabulary = (
            self._vocabulary
            if any(use_one_hot for _, use_one_hot in model_specs)
            else EMPTY_VOCABULARY
        )
        feature_sets = [
            (cols, vocabulary if use_one_hot else EMPTY_VOCABULARY)
            for cols, use_one_hot in model_specs
        ]
        non_constant_cols = [name for name in numeric_cols if name in scaler.deviations]
        names = [*non_constant_cols, *vocabulary.names]
        # Scale numeric features for the solver. Centre only those with a mean far from zero,
        # so that an outlier does not shift all other rows.
        scales = {name: scaler.scale(name) for name in non_constant_cols}
        centres = {
            n: scaler.means[n] if abs(scaler.means[n]) > scales[n] else 0.0
            for n in scales
        }
        penalty_scales = [
            (scaler.scale(n) if standardize else 1.0) / scales.get(n, 1.0)
            for n in names
        ]
        trainable_sets = [
            scaler.deviations.keys() & {*cols, *vocab.names}
            for cols, vocab in feature_sets
        ]

        optimizers = _minimise(
            self._observations(centres, scales, vocabulary),
            penalties=np.square([0.0, *penalty_scales]),
            is_free=np.array(
                [[True, *(name in cols for name in names)] for cols in trainable_sets]
            ),
            max_iterations=max_iterations,
        )
        fits = []
        for (cols, vocab), optimizer in zip(feature_sets, optimizers):
            if not optimizer.converged:
                logger.warning(
                    "The logistic fit did not converge in %d iterations.",
                    optimizer.passes,
                )
            centred_intercept, *scaled_coefs = optimizer.best.tolist()
            unscaled_coefs = {
                name: coef / scales.get(name, 1.0)
                for name, coef in zip(names, scaled_coefs)
            }
            intercept = centred_intercept - sum(
                unscaled_coefs[name] * centres[name] for name in centres
            )
            coefficients = {
                name: unscaled_coefs.get(name, 0.0) for name in (*cols, *vocab.names)
            }
            fits.append(
                LogisticFit(
                    intercept,
                    coefficients,
                    vocab,
                    optimizer.passes,
                    optimizer.converged,
                )
            )
        return fits

    def _observations(
        self,
        centres: Mapping[str, float],
        scales: Mapping[str, float],
        vocabulary: Vocabulary,
    ) -> DataFrame:
        """Select scaled ``values`` (with a leading intercept of 1), ``slots``, label and weight."""
        value_exprs = [
            f"(double({quoted(n)}) - {centres[n]!r}D) / {scales[n]!r}D" for n in scales
        ]
        num_partitions = math.ceil(sum(self._class_sizes.values()) / _MIN_ROWS_PER_TASK)
        return self._training.coalesce(num_partitions).select(
            expr(f"array({', '.join(['1D', *value_exprs])})").alias("values"),
            (F.col(SLOTS) if vocabulary.levels else F.array().cast("array<int>")).alias(
                "slots"
            ),
            F.col(self._label).cast("double").alias("label"),
            balanced_class_weight(self._class_sizes, self._label).alias("weight"),
        )


class _NewtonOptimizer:
    """Newton's method with backtracking for a single model.

    Halves any step that increases the objective and converges once the Newton step is negligible.
    """

    def __init__(self, penalties: np.ndarray, is_free: np.ndarray):
        self._penalties = penalties
        self._is_free = is_free
        self._lowest = np.inf
        self.best = np.zeros(len(penalties))
        self._step = np.zeros(len(penalties))
        self.passes, self.converged = 0, False

    @property
    def trial(self) -> np.ndarray:
        return self.best + self._step

    def advance(self, rows: np.ndarray, columns: np.ndarray, sums: np.ndarray) -> None:
        """Run one iteration using the loss, gradient and Hessian entries evaluated at ``trial``."""
        trial, penalties = self.trial, self._penalties
        self.passes += 1
        objective = sums[columns == _NONE].sum() + penalties @ trial**2 / 2
        if not objective <= self._lowest * (1 + _LOSS_TOLERANCE):
            self._step /= 2
            return
        self.best, self._lowest = trial, objective
        is_gradient = (rows == _NONE) & (columns != _NONE)
        is_hessian = rows != _NONE
        gradient = (
            np.bincount(columns[is_gradient], sums[is_gradient], len(trial))
            + penalties * trial
        )
        hessian = rows[is_hessian], columns[is_hessian], sums[is_hessian]
        self._step = _solve_conjugate_gradient(
            hessian, penalties, -gradient, self._is_free
        )
        if np.abs(self._step).max() < _STEP_TOLERANCE:
            self.best, self.converged = self.trial, True


def _minimise(
    observations_df: DataFrame,
    penalties: np.ndarray,
    is_free: np.ndarray,
    max_iterations: int,
) -> list[_NewtonOptimizer]:
    """Run one optimizer per row of ``is_free``. Unconverged optimizers share each data pass."""
    optimizers = [_NewtonOptimizer(penalties, mask) for mask in is_free]
    blocks_df = _pack_observations(observations_df, len(penalties)).persist()
    try:
        for _ in range(max_iterations):
            if not (
                active := [
                    optimizer for optimizer in optimizers if not optimizer.converged
                ]
            ):
                break
            model_indices, *entries = _aggregate_loss_terms(
                blocks_df, np.array([opt.trial for opt in active])
            )
            for model_index, optimizer in enumerate(active):
                optimizer.advance(
                    *(array[model_indices == model_index] for array in entries)
                )
    finally:
        blocks_df.unpersist()
    return optimizers


def _pack_observations(observations_df: DataFrame, num_terms: int) -> DataFrame:
    """Pack each batch into a compressed block, grouping rows with identical one-hot features.

    ``numbers`` holds the labels, weights and numeric values in columnar order. ``flags`` holds each
    group's active one-hot indices, out of ``num_terms``, and ``sizes`` holds its row count.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            slots = batch["slots"].flatten().to_numpy().astype(np.int64)
            one_hot_indices = (
                slots.reshape(len(batch), len(slots) // len(batch)) + values.shape[1]
            )
            group_ids = np.zeros(len(batch), np.int64)
            for indices in one_hot_indices.T:
                group_ids[:] = (
                    pa.array(group_ids * num_terms + indices)
                    .dictionary_encode()
                    .indices.to_numpy()
                )
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
            )
            sizes = np.bincount(group_ids)
            numeric_data = np.vstack([batch["label"], batch["weight"], values.T]).take(
                order, 1
            )
            yield pa.record_batch(
                {
                    "numbers": [
                        pa.compress(numeric_data.tobytes(), _CODEC, asbytes=True)
                    ],
                    "number_bytes": [numeric_data.nbytes],
                    "flags": [one_hot_indices[order[sizes.cumsum() - sizes]].tobytes()],
                    "sizes": [sizes.astype(np.int64).tobytes()],
                }
            )

    return observations_df.mapInArrow(pack_batches, _BLOCK)


def _aggregate_loss_terms(
    blocks_df: DataFrame, coefficients: np.ndarray
) -> list[np.ndarray]:
    """Compute the loss, gradient and upper triangle of the Hessian in a single pass.

    Each row of ``coefficients`` is one model. Returns sparse entries as parallel arrays of model
    index, row, column and sum.
    """
    num_models, num_terms = coefficients.shape

    def build_entries(
        rows: np.ndarray | int, columns: np.ndarray | int, sums: np.ndarray
    ) -> pa.Table:
        model_indices = np.arange(num_models).reshape(-1, *[1] * (sums.ndim - 1))
        arrays = np.broadcast_arrays(
            model_indices, np.int64(rows), np.int64(columns), sums
        )
        return pa.table(
            [array.ravel() for array in arrays], ["model", "row", "column", "sum"]
        )

    def merge_entries(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["model", "row", "column"], use_threads=False
        )
        return grouped.aggregate([("sum", "sum")]).rename_columns({"sum_sum": "sum"})

    def sum_by_key(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[starts]], np.add.reduceat(sums.take(order, -1), starts, -1)

    def compute_block_entries(block: Mapping) -> Iterator[pa.Table]:
        # Pre-aggregate rows with identical one-hot features to reduce the work per feature.
        sizes = np.frombuffer(block["sizes"], np.int64)
        one_hot_indices = np.frombuffer(block["flags"], np.int64).reshape(
            len(sizes), -1
        )
        decompressed = pa.decompress(block["numbers"], block["number_bytes"], _CODEC)
        numeric_data = np.frombuffer(decompressed).reshape(-1, sizes.sum())
        labels = numeric_data[0]
        weights = numeric_data[1]
        values = numeric_data[2:]
        dense_indices = np.arange(len(values))
        starts = sizes.cumsum() - sizes

        one_hot_margins = coefficients[:, one_hot_indices].sum(2).repeat(sizes, 1)
        margins = coefficients[:, dense_indices] @ values + one_hot_margins
        odds = np.exp(-np.abs(margins))
        losses = weights * (np.log1p(odds) + np.maximum(margins * (1 - 2 * labels), 0))
        gradients = weights * (np.maximum(odds, margins >= 0) / (1 + odds) - labels)
        hessians = weights * odds / (1 + odds) ** 2
        dense_sums, group_sums = [], []
        for gradient, hessian in zip(gradients, hessians):
            # The dot product with a feature gives its gradient and its Hessian entry per dense term.
            factors = np.vstack([gradient, values * hessian])
            dense_sums.append(np.triu(factors @ values.T, -1))
            group_sums.append(np.add.reduceat(factors, starts, 1))
        row_indices = np.r_[_NONE, dense_indices][:, None]
        group_sums = np.array(group_sums)
        yield build_entries(_NONE, _NONE, losses.sum(1))
        yield build_entries(row_indices, dense_indices, np.array(dense_sums))
        for indices in one_hot_indices.T:
            yield build_entries(row_indices, *sum_by_key(indices, group_sums))
        for left, right in combinations_with_replacement(one_hot_indices.T, 2):
            # The first value is the intercept's 1, so its factor is just the second derivative.
            pair_keys, sums = sum_by_key(left * num_terms + right, group_sums[:, 1])
            yield build_entries(*np.divmod(pair_keys, num_terms), sums)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for block in (block for batch in batches for block in batch.to_pylist()):
            totals = [merge_entries([*totals, *compute_block_entries(block)])]
        yield from (batch for table in totals for batch in table.to_batches())

    partial_df = blocks_df.mapInArrow(
        aggregate_partition, "model long, row long, column long, sum double"
    )
    aggregated = (
        partial_df.groupBy("model", "row", "column").agg(F.sum("sum")).toArrow()
    )
    return [col.to_numpy() for col in aggregated.columns]


def _solve_conjugate_gradient(
    upper_triangle: tuple[np.ndarray, ...],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve ``(A + diag(diagonal)) x = rhs`` by Jacobi-preconditioned conjugate gradients.

    ``A`` is a sparse symmetric matrix given by its upper triangle. Terms not in ``is_free`` stay 0.
    """
    rows, columns, values = upper_triangle
    size, is_off_diag = len(rhs), rows != columns
    diagonal = diagonal + np.bincount(rows[~is_off_diag], values[~is_off_diag], size)
    rows, columns, values = rows[is_off_diag], columns[is_off_diag], values[is_off_diag]

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper_product = np.bincount(rows, values * vector[columns], size)
        return (
            diagonal * vector
            + upper_product
            + np.bincount(columns, values * vector[rows], size)
        )

    solution = np.zeros(size)
    residual = rhs
    preconditioner = is_free / diagonal
    direction = preconditioner * residual
    initial_error = error = residual @ direction
    for _ in range(20 * size):
        if error <= initial_error * _RESIDUAL_TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    return solution
