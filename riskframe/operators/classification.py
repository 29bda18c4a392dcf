"""Classification metrics, where a case is predicted as disputed if its score exceeds 0.5."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from riskframe.functions.columns import indicator, ratio_or_zero
from riskframe.operators.ranking import is_positive
from riskframe.sources.schemas import SCORE

LABEL_THRESHOLD = 0.5

_CONFUSION_CELLS = {
    cell: f"actual_{cell[0]}_predicted_{cell[1]}" for cell in product((0, 1), repeat=2)
}
_METRIC_COLUMNS = ("precision_value", "recall_value", "f1_value")


def predicted_label() -> Column:
    return indicator(col(SCORE) > LABEL_THRESHOLD)


def _compute_confusion_matrix(cases: DataFrame, groups: Sequence[str]) -> DataFrame:
    actual = indicator(is_positive())
    predicted = predicted_label()
    return cases.groupBy(*groups).agg(
        *(
            count_if((actual == true_label) & (predicted == pred_label)).alias(name)
            for (true_label, pred_label), name in _CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count cases by actual and predicted label: four rows per group, including zero counts."""
    cell_structs = [
        struct(
            lit(true_label).alias("actual"),
            lit(pred_label).alias("predicted"),
            col(name).alias("cases"),
        )
        for (true_label, pred_label), name in _CONFUSION_CELLS.items()
    ]
    return _compute_confusion_matrix(cases, groups).select(
        *groups, inline(array(*cell_structs))
    )


def classification_report(cases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, along with overall accuracy.

    Includes macro and weighted averages. Ratios with a zero denominator are reported as 0.
    """
    cells = {cell: col(name) for cell, name in _CONFUSION_CELLS.items()}
    total = sum(cells.values())

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            value.alias(metric) for metric, value in zip(_METRIC_COLUMNS, metrics)
        )
        return struct(
            lit(name).alias("report_line"), *metric_cols, support.alias("support")
        )

    def build_class_row(name: str, label: int) -> Column:
        correct = cells[label, label]
        support = correct + cells[label, 1 - label]
        predictions = correct + cells[1 - label, label]
        denominators = (predictions, support, (predictions + support) / 2)
        return build_row(
            name, [ratio_or_zero(correct, denom) for denom in denominators], support
        )

    per_class = _compute_confusion_matrix(cases, groups).withColumns(
        {"no": build_class_row("undisputed", 0), "yes": build_class_row("disputed", 1)}
    )
    negative, positive = col("no"), col("yes")
    macro_avg = [(negative[name] + positive[name]) / 2 for name in _METRIC_COLUMNS]
    weighted_avg = [
        ratio_or_zero(
            negative[name] * negative["support"] + positive[name] * positive["support"],
            total,
        )
        for name in _METRIC_COLUMNS
    ]
    report_rows = array(
        negative,
        positive,
        build_row("macro", macro_avg, total),
        build_row("weighted", weighted_avg, total),
    )
    accuracy = ratio_or_zero(cells[0, 0] + cells[1, 1], total)
    return per_class.select(*groups, inline(report_rows), accuracy.alias("accuracy"))
